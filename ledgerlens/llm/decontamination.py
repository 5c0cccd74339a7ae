"""Benchmark passages in training documents, word for word or paraphrased.

A stretch that holds a given share of an item's words leaves out only so many of them,
so it has a known number at least of any choice of the item's words. Every item is
looked for by the choice that chance meets least, mostly its rarest words. This passes
over no occurrence. The stretches left are checked by longest common subsequence with
the item, and with its answer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_hashing import text_blocks, word_hashes

STEP = 4  # words between the places where an item's words are counted
SHORT = 1 << 16  # short word hashes; the next number stands for no word
PIECE_WORDS = 1 << 16  # places handled at once
_BLOCK_BYTES = 1 << 18
MAX_ITEMS = 2000  # benchmark items compared in one pass over the documents
ANSWER_WORDS = 8


class Rule(NamedTuple):
    """Shares of an item's words, and of its answer's, that make an occurrence."""
    copied: float
    paraphrased: float
    answered: float


class Item(NamedTuple):
    id: int
    length: int
    positions: dict[int, int]  # word -> bits of the places where the item has it
    answer: dict[int, int]


class Index(NamedTuple):
    items: list[Item]  # by length
    has: np.ndarray  # short word hashes x items: whether the word is among the item's chosen ones
    least: np.ndarray  # chosen words in a stretch with the item
    groups: list[tuple[int, int, int]]  # steps of a stretch, first item, end of the items


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SHORT, np.int64)
    for batch in batches:
        for block in text_blocks(batch.column("text"), _BLOCK_BYTES):
            total += np.bincount(_short(word_hashes(block)[0]), minlength=SHORT)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["word", "n"])


def word_shares(documents: DataFrame) -> np.ndarray:
    """The share of every short word hash among the words of ``documents`` (text)."""
    rows = documents.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(SHORT)
    counts[rows["word"].to_numpy()] += rows["n"].to_numpy()
    return counts / counts.sum()


def _bits(words: np.ndarray) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, w in enumerate(words.tolist()):
        out[w] = out.get(w, 0) | 1 << i
    return out


def common_subsequence(positions: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and a text of ``length``
    words given as the bits of each word's places."""
    full = (1 << length) - 1
    row = full
    for w in words:
        hit = row & positions.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    return length - row.bit_count()


def stretch_words(length: int) -> int:
    """Longest stretch in which an item of ``length`` words is looked for; leaves room for added words."""
    return length + length // 2 + STEP


def chosen_words(shares: np.ndarray, words: np.ndarray, share: float) -> tuple[np.ndarray, int]:
    """(short hashes, how many of them a stretch with ``share`` of the item's words has at least)."""
    n = len(words)
    lost = n - max(1, int(np.ceil(share * n - 1e-9)))
    short = _short(words)
    short = short[np.argsort(shares[short], kind="stable")]
    by_chance = stretch_words(n) * np.cumsum(shares[short])[lost:]
    least = np.arange(1, n - lost + 1)
    unlikely = np.where(least > by_chance, least * np.log(least / by_chance) - least + by_chance, 0)
    best = int(unlikely.argmax())
    return short[:lost + best + 1], best + 1


def build_index(shares: np.ndarray, ids: list[int], texts: pa.Array, rule: Rule) -> Index:
    """The benchmark's items in order of length; blank items are left out."""
    found = []
    for block in text_blocks(texts):
        words, first = word_hashes(block)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            if b > a:
                item = Item(ids[block.first + i], int(b - a), _bits(words[a:b]), _bits(words[a:b][-ANSWER_WORDS:]))
                found.append((item, *chosen_words(shares, words[a:b], min(rule.copied, rule.paraphrased))))
    found.sort(key=lambda f: f[0].length)
    has = np.zeros((SHORT + 1, len(found)), np.uint8)
    for i, (_, chosen, _) in enumerate(found):
        has[chosen, i] = 1
    steps = np.array([-(-(stretch_words(f[0].length) + STEP - 1) // STEP) for f in found], np.int64)
    sizes, begins = np.unique(steps, return_index=True)
    groups = list(zip(sizes.tolist(), begins.tolist(), [*begins[1:].tolist(), len(found)]))
    return Index([f[0] for f in found], has, np.array([f[2] for f in found], np.int64), groups)


def _short(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(48)).astype(np.int64)


def _sums_of(sums: dict[int, np.ndarray], length: int) -> np.ndarray:
    """Sums over ``length`` neighbouring steps, made of the sums over fewer."""
    if length not in sums:
        half = length // 2
        a, b = _sums_of(sums, length - half), _sums_of(sums, half)
        count = b.shape[1] - length + half
        sums[length] = a[:, :count] + b[:, length - half:]
    return sums[length]


def _candidates(index: Index, short: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(place, words, item) where stretches that begin within a step of the place may have the item."""
    longest = max((steps for steps, _, _ in index.groups), default=0)
    for begin in range(0, len(short), PIECE_WORDS):
        places = -(-min(PIECE_WORDS, len(short) - begin) // STEP)
        part = np.full((places + longest) * STEP, SHORT)
        seen = short[begin:begin + len(part)]
        part[:len(seen)] = seen
        hits = index.has[part[::STEP]]
        for i in range(1, STEP):
            hits += index.has[part[i::STEP]]
        hits = np.ascontiguousarray(hits.T)
        for steps, a, b in index.groups:
            kind = np.min_scalar_type(steps * STEP)
            counts = _sums_of({1: hits[a:b].astype(kind, copy=False)}, steps)[:, :places]
            which, at = np.divmod(np.flatnonzero(counts >= index.least[a:b, None].astype(kind)), places)
            yield from zip((begin + at * STEP).tolist(), [steps * STEP] * len(at), (a + which).tolist())


def _occurs(item: Item, stretch: list[int], rule: Rule) -> bool:
    least = min(rule.copied, rule.paraphrased) * item.length
    if sum([item.positions[w].bit_count() for w in item.positions.keys() & stretch]) < least - 1e-9:
        return False
    share = common_subsequence(item.positions, item.length, stretch) / item.length
    if share >= rule.copied or share < rule.paraphrased:
        return share >= rule.copied
    answer = min(item.length, ANSWER_WORDS)
    return common_subsequence(item.answer, answer, stretch) / answer >= rule.answered


def find_items(index: Index, words: np.ndarray, first: np.ndarray, rule: Rule) -> set[tuple[int, int]]:
    """(text, item id) of every occurrence."""
    found: set[tuple[int, int]] = set()
    for place, length, i in _candidates(index, _short(words)):
        item = index.items[i]
        if not _occurs(item, words[place:place + length].tolist(), rule):
            continue
        for begin in range(place, min(place + STEP, len(words))):
            text = int(np.searchsorted(first, begin, side="right")) - 1
            end = min(begin + stretch_words(item.length), int(first[text + 1]))
            if (text, item.id) not in found and _occurs(item, words[begin:end].tolist(), rule):
                found.add((text, item.id))
    return found


def _tagger(shared, rule: Rule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for block in text_blocks(batch.column("text"), _BLOCK_BYTES):
                words, first = word_hashes(block)
                found: list[list[int]] = [[] for _ in range(len(first) - 1)]
                for text, item in sorted(find_items(index, words, first, rule)):
                    found[text].append(item)
                kept = [batch.column(i).slice(block.first, len(found)) for i in range(batch.num_columns)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.list_(pa.int64()))],
                                                 [*batch.schema.names, "items"])
    return run


def tag_benchmark_items(documents: DataFrame, benchmark: DataFrame, copied: float = 0.8, paraphrased: float = 0.6,
                        answered: float = 0.75, text_column: str = "text") -> DataFrame:
    """The documents with benchmark_items, the ids of the items that occur in them.

    ``benchmark`` has item_id and text. An item occurs where a stretch of the document,
    up to half as long again as the item and four words, has ``copied`` of the item's
    words in order, or ``paraphrased`` of them and ``answered`` of the item's answer, its
    last eight words. Items can have any length. Words are runs without
    ASCII white space, A-Z lower-cased. Null and blank texts and items match nothing;
    repeated items are reported once. A column named benchmark_items is replaced, all
    others are kept; an empty table stays empty. A large benchmark is compared in
    several passes of ``MAX_ITEMS`` items."""
    spark, rule = documents.sparkSession, Rule(copied, paraphrased, answered)
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    parts = max(1, -(-items.count() // MAX_ITEMS))
    shares = word_shares(documents.select(F.col(text_column).cast("string").alias("text")))
    name = "benchmark_items"
    columns = [c for c in documents.columns if c != name]
    others = [c for c in columns if c != text_column] or [F.lit(None).alias("none")]
    tagged = documents.select(F.struct(*others).alias("row"), F.col(text_column).cast("string").alias("text"),
                              F.array().cast("array<long>").alias("before"))
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tagged.schema)
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        index = build_index(shares, some["item_id"].to_pylist(), some["text"].combine_chunks(), rule)
        tagged = (tagged.mapInArrow(_tagger(spark.sparkContext.broadcast(index), rule),
                                    f"{types}, items array<long>")
                  .select("row", "text", F.array_union("before", "items").alias("before")))
    return tagged.select(*[F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in columns],
                         F.col("before").alias(name))
