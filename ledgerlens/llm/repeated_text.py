"""Long strings that repeat anywhere in the corpus, found by prefix-free parsing.

Rolling-hash triggers cut every text into overlapping phrases. The dictionary holds
each distinct phrase once, with its number of occurrences; the parse is the list of a
text's phrases. All strings of a phrase that occurs twice repeat. Only the other
phrases that share a trigger with some phrase need a look inside: the suffixes of
those dictionary entries are brought into order, and equal neighbours repeat. Where very
many phrases share a trigger, their strings are counted one by one over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import sorted_runs, stored
from ledgerlens.llm.text_hashing import mix, running_hash, text_blocks

TRIGGER_BYTES = 32
TASK_PHRASES = 4096  # distinct phrases with one trigger that one task compares, about 100 MB
PIECE_BYTES = 1 << 20  # starts handled at once; longer texts are parsed in pieces
_PLACE = np.uint64(PIECE_BYTES * 2 - 1)


def _hashes(sums: np.ndarray, inverse: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[begin]) * inverse[begin])


def pieces(data: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(offset in the first text, data, text starts) of pieces in which every string of
    ``length`` bytes that lies in one text begins exactly once."""
    if len(data) <= PIECE_BYTES or len(starts) > 2:
        yield 0, data, starts
        return
    for at in range(0, max(1, len(data) - length + 1), PIECE_BYTES):
        part = data[at:at + PIECE_BYTES + length - 1]
        yield at, part, np.array([0, len(part)])


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``PIECE_BYTES`` of text, which bounds what is held as Python objects."""
    for batch in batches:
        for block in text_blocks(batch.column("text"), PIECE_BYTES):
            yield batch.slice(block.first, len(block.starts) - 1)


def phrases(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Parses texts into phrases: (text, first start, last start, trigger place, trigger hash, phrase hash).

    A trigger is a string of ``TRIGGER_BYTES`` whose hash is the least among those in
    some string of the full length. Every such string has exactly one trigger, chosen
    by its content alone. A phrase spans the neighbouring strings with one trigger, so
    equal strings lie at the same place of phrases with equal triggers."""
    n = len(data) - TRIGGER_BYTES + 1
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    sums, inverse = running_hash(data)
    hashes = mix((sums[TRIGGER_BYTES:] - sums[:-TRIGGER_BYTES]) * inverse[:n])
    least = (hashes & ~_PLACE) | np.arange(n, dtype=np.uint64)
    span, reach = 1, length - TRIGGER_BYTES + 1
    while span * 2 <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < reach:
        least = np.minimum(least[:span - reach], least[reach - span:])
    trigger = (least & _PLACE).astype(np.int64)
    ends = np.zeros(len(least) + 1, bool)  # the strings that cross into the next text are no strings
    text = np.searchsorted(starts, np.arange(len(least)), side="right") - 1
    inside = np.arange(len(least)) + length <= starts[text + 1]
    ends[1:-1] = (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    ends[[0, -1]] = True
    cuts = np.flatnonzero(ends)
    first, last = cuts[:-1], cuts[1:] - 1
    kept = inside[first]
    first, last = first[kept], last[kept]
    at = trigger[first]
    whole = _hashes(sums, inverse, first, last + length)
    return text[first], first, last, at, hashes[at], mix(whole + (at - first).astype(np.uint64))


def _parse(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sums = batch.column("id").to_numpy(), batch.column("crc").to_numpy()
            for block in text_blocks(batch.column("text"), PIECE_BYTES):
                for offset, data, starts in pieces(block.data, block.starts, length):
                    text, first, last, at, trigger, phrase = phrases(data, starts, length)
                    begin = offset - starts[text]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[block.first + text]), pa.array(sums[block.first + text]),
                         pa.array((first + begin).astype(np.int32)), pa.array((last + begin).astype(np.int32)),
                         pa.array((at - first).astype(np.int16)),
                         pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64))],
                        ["id", "crc", "first", "last", "lead", "trigger", "phrase"])
    return run


def _dictionary_entries(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bytes of the phrases whose suffixes have to be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_texts(batches):
            rows = []
            for key, crc, text, runs in zip(*[batch.column(c).to_pylist() for c in ("id", "crc", "text", "runs")]):
                data = text.encode()
                rows += [(key, crc, r["first"], r["lead"], r["trigger"], r["open"], data[r["first"]:r["last"] + length])
                         for r in runs]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(_ENTRY.names, zip(*rows))), _ENTRY)
    return run


_ENTRY = pa.schema([("id", pa.int64()), ("crc", pa.int64()), ("first", pa.int32()), ("lead", pa.int16()),
                    ("trigger", pa.int64()), ("open", pa.bool_()), ("bytes", pa.binary())])


def _suffixes(entries: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(entry, place in it, hash) of all strings of ``length`` bytes in dictionary entries.

    Strings are told apart by their place relative to the trigger and their content."""
    data = entries["bytes"].to_pylist()
    sizes = np.array([len(e) for e in data])
    begins = np.cumsum(sizes) - sizes
    sums, inverse = running_hash(np.frombuffer(b"".join(data), np.uint8))
    counts = sizes - length + 1
    entry = np.repeat(np.arange(len(data)), counts)
    within = np.arange(len(entry)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[entry] + within
    place = (within - entries["lead"].to_numpy()[entry]).astype(np.uint64)
    return entry, within, mix(_hashes(sums, inverse, at, at + length) + place)


def _strings(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every string of the entries with its hash and place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TASK_PHRASES):
                part = batch.slice(at, TASK_PHRASES)
                entry, within, key = _suffixes(part, length)
                first = part["first"].to_numpy()[entry] + within
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), part["id"].take(pa.array(entry)), part["crc"].take(pa.array(entry)),
                     pa.array(first.astype(np.int32)), part["open"].take(pa.array(entry))], ["string", "id", "crc", "first", "open"])
    return run


def _equal_suffixes(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of strings in open phrases that also occur in another phrase with the trigger."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_runs(batches, ["trigger"]):
            if group.num_rows < 2:
                continue
            entry, within, order_key = _suffixes(group, length)
            order = np.argsort(order_key, kind="stable")
            same = order_key[order][1:] == order_key[order][:-1]
            again = np.zeros(len(entry), bool)
            again[order[1:][same]] = True
            again[order[:-1][same]] = True
            again &= group["open"].to_numpy()[entry]
            if not again.any():
                continue
            hit = np.flatnonzero(again)
            new = np.ones(len(hit), bool)
            new[1:] = (np.diff(hit) > 1) | (np.diff(entry[hit]) > 0)
            a, b = hit[new], hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1]
            first = group["first"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(group["id"].to_numpy()[entry[a]]), pa.array(group["crc"].to_numpy()[entry[a]]),
                 pa.array((first[entry[a]] + within[a]).astype(np.int32)), pa.array((first[entry[a]] + within[b]).astype(np.int32))],
                ["id", "crc", "first", "last"])
    return run


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Removes the runs' bytes: (document, bytes, spans removed, what is left)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_texts(batches):
            out = []
            for key, text, runs in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "text", "runs")]):
                data, kept, spans, end = text.encode(), [], [], 0
                for first, last in sorted((r["first"], r["last"]) for r in runs):
                    if spans and first <= end:
                        end = max(end, last + length)
                        spans[-1] = (spans[-1][0], end)
                    else:
                        kept.append(data[end:first])
                        end = last + length
                        spans.append((first, end))
                kept.append(data[end:])
                out.append((key, len(data), [{"start": a, "end": b} for a, b in spans], b"".join(kept)))
            yield pa.RecordBatch.from_pydict(dict(zip(_RESULT.names, zip(*out))), _RESULT)
    return run


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                     ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("kept", pa.binary())])


def remove_repeated_text(documents: DataFrame, length: int = 200, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """(doc_id, n_bytes, removed, kept): every text without the bytes that lie in a string
    of ``length`` bytes which also starts anywhere else in the corpus.

    Texts are UTF-8 bytes; strings do not cross from one document into the next, and
    overlapping repeats within a document count. ``removed`` lists the maximal removed
    spans, ``kept`` is the rest, which may cut a character. Every copy is removed, the
    first one too. Null and short texts stay whole. Rows repeated in id and text repeat
    each other; other columns are ignored; an empty table gives an empty result."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"),
                            F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("id"),
                            F.crc32(text.cast("binary")).alias("crc"))
    parsed = docs.select("id", "crc", "text").mapInArrow(
        _parse(length), "id long, crc long, first int, last int, lead short, trigger long, phrase long")
    triggers = stored(parsed.groupBy("trigger").count().where("count > 1").select("trigger"), "triggers")
    parse = stored(parsed.join(triggers, "trigger"), "parse")

    dictionary = (parse.groupBy("trigger", "phrase")
                  .agg(F.count("*").alias("n"), F.min(F.struct("id", "crc", "first")).alias("place")))
    single = (dictionary.groupBy("trigger").agg(F.min("n").alias("fewest"), F.count("*").alias("phrases")).where("fewest = 1")
              .select("trigger", F.lit(True).alias("compare"), (F.col("phrases") > TASK_PHRASES).alias("spread")))
    dictionary = stored(dictionary.join(single, "trigger", "left"), "dictionary")
    # open: true for a phrase that occurs once, false for the one copy of a repeated phrase it is compared with
    is_place = F.struct("id", "crc", "first") == F.col("place")
    runs = (parse.join(dictionary, ["trigger", "phrase"])
            .withColumn("open", F.when(F.col("n") == 1, True).when(F.col("compare") & is_place, False))
            .groupBy("id", "crc").agg(F.collect_list(F.struct("first", "last", "lead", "trigger", "open", "spread")).alias("runs")))
    texts = stored(docs.join(runs, ["id", "crc"], "left")
                   .withColumn("runs", F.coalesce("runs", F.array()))
                   .withColumn("inexact", F.exists("runs", lambda r: F.coalesce(r.open, F.lit(False)))), "parsed_texts")

    def entries(spread: bool) -> DataFrame:
        wanted = F.filter("runs", lambda r: r.open.isNotNull() & (r.spread == spread))
        return (texts.select("id", "crc", "text", wanted.alias("runs")).where(F.size("runs") > 0)
                .mapInArrow(_dictionary_entries(length),
                            "id long, crc long, first int, lead short, trigger long, open boolean, bytes binary"))

    compared = (entries(False).repartition("trigger").sortWithinPartitions("trigger")
                .mapInArrow(_equal_suffixes(length), "id long, crc long, first int, last int"))
    strings = stored(entries(True).mapInArrow(_strings(length), "string long, id long, crc long, first int, open boolean"), "strings")
    repeated = strings.groupBy("string").count().where("count > 1").select("string")
    counted = strings.where("open").join(repeated, "string").select("id", "crc", "first", F.col("first").alias("last"))
    within = compared.union(counted).groupBy("id", "crc").agg(F.collect_list(F.struct("first", "last")).alias("more"))
    whole = F.transform(F.filter("runs", lambda r: ~F.coalesce(r.open, F.lit(False))),
                        lambda r: F.struct(r["first"].alias("first"), r["last"].alias("last")))
    exact = texts.where("not inexact").select("doc_id", "text", whole.alias("runs"))
    looked_at = (texts.where("inexact").join(within, ["id", "crc"], "left")
                 .select("doc_id", "text", F.concat(whole, F.coalesce("more", F.array())).alias("runs")))
    return exact.union(looked_at).mapInArrow(
        _cut(length), "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
