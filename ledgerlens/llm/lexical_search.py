"""The best documents for each query by the words they share, with exact scores.

Documents stay where they are read. A task builds an index of a segment of its
documents: for every term of the queries, the documents that hold it, those to which it
adds most first. The lists of a query are read in this order, a stretch at a time, and
every document met has an interval for its score: what was read so far, and that plus
the most that its unread terms can still add. Reading goes on until it is settled which
documents belong to the best, ties included, and the scores of these are exact. A task
keeps the best of its segments, so later ones are mostly left after a short stretch."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text_hashing import IS_SYMBOL, text_pieces, word_hashes

SEGMENT_BYTES = 16 << 20  # text indexed at once; a longer text is a segment of its own
STRETCH = 256  # entries of each list read first; every further stretch doubles
MAX_QUERIES = 2000  # queries answered in one pass over the documents
LENGTH_WEIGHT = 90  # percent of a document's length that counts, as in BM25's b
_FILTER = 1 << 20


class Terms(NamedTuple):
    """Distinct terms of the queries."""
    hashes: np.ndarray  # sorted
    present: np.ndarray  # whether any term has these low bits; spares most words the search


class Segment(NamedTuple):
    """Documents with their terms: document ``docs[i]`` holds term ``terms[i]`` ``counts[i]`` times."""
    ids: np.ndarray
    lengths: np.ndarray  # all terms with repeats
    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class Statistics(NamedTuple):
    documents: int  # with at least one term
    length: int  # of all documents
    weights: np.ndarray  # per query term


class Best(NamedTuple):
    scores: np.ndarray  # descending, equal ones by ascending id
    ids: np.ndarray


def query_terms(texts: list[str | None]) -> tuple[Terms, list[np.ndarray]]:
    """The terms of all queries, and each query's places among them, once each."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for block in text_pieces(pa.array(texts, pa.string()), IS_SYMBOL):
        words, first = word_hashes(block, IS_SYMBOL)
        for i in range(len(first) - 1):
            found[block.first + i].append(words[first[i]:first[i + 1]])
    each = [np.unique(np.concatenate(f)) if f else np.zeros(0, np.uint64) for f in found]
    hashes = np.unique(np.concatenate(each)) if each else np.zeros(0, np.uint64)
    present = np.zeros(_FILTER, bool)
    present[(hashes % _FILTER).astype(np.int64)] = True
    return Terms(hashes, present), [np.searchsorted(hashes, e) for e in each]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def segments(batches: Iterable[pa.RecordBatch], terms: Terms, segment_bytes: int = SEGMENT_BYTES) -> Iterator[Segment]:
    """Indexes the rows (id, text) in segments of bounded text size."""
    size, ids, lengths, keys, counts = 0, [], [], [], []
    width = max(len(terms.hashes), 1)

    def finished() -> Segment:
        key, count = _merged(keys, counts)
        return Segment(np.array(ids, np.int64), np.array(lengths, np.int64), key // width, key % width, count)

    for batch in batches:
        rows, at = batch.column("id").to_pylist(), -1
        for block in text_pieces(batch.column("text"), IS_SYMBOL):
            if block.first != at:  # not a further piece of the same text
                if size >= segment_bytes:
                    yield finished()
                    size, ids, lengths, keys, counts = 0, [], [], [], []
                at, base = block.first, len(ids)
                ids += rows[at:at + len(block.starts) - 1]
                lengths += [0] * (len(ids) - base)
            words, first = word_hashes(block, IS_SYMBOL)
            for i, n in enumerate(np.diff(first).tolist()):
                lengths[base + i] += n
            maybe = np.flatnonzero(terms.present[(words % np.uint64(_FILTER)).astype(np.int64)])
            place = np.minimum(np.searchsorted(terms.hashes, words[maybe]), width - 1)
            hit = terms.hashes[place] == words[maybe] if len(terms.hashes) else np.zeros(len(maybe), bool)
            doc = base + np.searchsorted(first, maybe[hit], side="right") - 1
            key, count = np.unique(doc * width + place[hit], return_counts=True)
            keys.append(key)
            counts.append(count)
            size += len(block.data)
    if ids:
        yield finished()


def nearest_bounds(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best, k: int) -> Best:
    """The ``k`` best of ``best`` and of the documents in ``lists``.

    Each list belongs to a term: (documents, what the term adds to each), highest first.
    ``ids`` are the documents' ids."""
    lists = [x for x in lists if len(x[0])]
    low = np.zeros(len(ids), np.int64)
    seen = np.zeros((len(lists), len(ids)), bool)
    at, stretch = 0, STRETCH
    while True:
        for t, (docs, gains) in enumerate(lists):
            part = docs[at:at + stretch]
            low[part] += gains[at:at + stretch]  # a document is in a list once
            seen[t, part] = True
        at += stretch
        stretch *= 2
        left = np.array([gains[at] if at < len(gains) else 0 for _, gains in lists], np.int64)
        met = np.flatnonzero(low > 0)
        least = best.scores[k - 1] if len(best.scores) >= k else 0
        if len(met) + len(best.scores) >= k:
            known = np.concatenate([low[met], best.scores])
            least = max(least, np.partition(known, -k)[-k])
        high = low[met] + left.sum() - left @ seen[:, met]
        open_still = (high > low[met]) & (high >= least)
        if not open_still.any() and (left.sum() < least or not left.any()):
            break
    met = met[low[met] >= max(least, 1)]
    scores, found = np.concatenate([best.scores, low[met]]), np.concatenate([best.ids, ids[met]])
    order = np.lexsort((found, -scores))[:k]
    return Best(scores[order], found[order])


def search_segment(segment: Segment, queries: list[np.ndarray], statistics: Statistics, best: list[Best], k: int) -> None:
    """Brings the queries' best documents up to date with a segment's."""
    norm = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * segment.lengths * statistics.documents // max(statistics.length, 1)
    impact = 1_000_000_000 * segment.counts // (1000 * segment.counts + 8 * norm[segment.docs])
    order = np.lexsort((-impact, segment.terms))
    docs, gains = segment.docs[order], impact[order] * statistics.weights[segment.terms[order]]
    starts = np.searchsorted(segment.terms[order], np.arange(len(statistics.weights) + 1))
    for q, terms in enumerate(queries):
        lists = [(docs[starts[t]:starts[t + 1]], gains[starts[t]:starts[t + 1]]) for t in terms.tolist() if statistics.weights[t] > 0]
        best[q] = nearest_bounds(lists, segment.ids, best[q], k)


def _statistics(documents: DataFrame, terms: Terms) -> Statistics:
    n_terms = len(terms.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for segment in segments(batches, terms):
            total[:n_terms] += np.bincount(segment.terms, minlength=n_terms)
            total[n_terms:] += [np.count_nonzero(segment.lengths), segment.lengths.sum()]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    total = np.zeros(n_terms + 2, np.int64)
    for term, n in documents.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():  # a row per query term
        total[term] = n
    documents_, length = total[n_terms:].tolist()
    weights = [math.floor(1000 * math.log((2 * documents_ + 2) / (2 * df + 1))) for df in total[:n_terms].tolist()]
    return Statistics(documents_, length, np.array(weights, np.int64))


def _search(documents: DataFrame, items: list[tuple[int, str]], k: int, segment_bytes: int) -> DataFrame:
    terms, queries = query_terms([text for _, text in items])
    statistics = _statistics(documents, terms)
    shared = documents.sparkSession.sparkContext.broadcast((terms, queries, statistics))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, queries, statistics = shared.value
        best = [Best(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for segment in segments(batches, terms, segment_bytes):
            search_segment(segment, queries, statistics, best, k)
        query = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        columns = [np.concatenate([b[i] for b in best]) if best else np.zeros(0, np.int64) for i in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(query), *map(pa.array, columns)], ["query", "doc_id", "score"])

    found = documents.mapInArrow(run, "query long, doc_id long, score long")
    names = documents.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query long, item_id long")
    return found.join(F.broadcast(names), "query").drop("query")


def best_matches(documents: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                 segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` highest-scoring documents of every item.

    ``items`` has item_id and text. Terms are runs of letters and digits, A-Z lower-cased.
    A document's score grows with how rare the shared terms are and how often it has
    them, and falls with its length; equal scores go to the smaller id. Ids are integers.

    Null and empty texts have no terms: such an item has no rows and such a document is
    never found. Rows that repeat an item's id add their terms to it; a repeated document
    is ranked as often as it occurs. Documents without an id, and other columns, are
    ignored. Without items or documents the result is empty. A text of any length is
    indexed piece by piece; its query terms alone are held."""
    wanted = (items.where(F.col("item_id").isNotNull()).groupBy("item_id")
              .agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text")).orderBy("item_id").collect())  # the queries
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")
    found = None
    for i in range(0, max(len(wanted), 1), MAX_QUERIES):
        part = _search(rows, [(r.item_id, r.text) for r in wanted[i:i + MAX_QUERIES]], k, segment_bytes)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
