"""Vectorised hashing of words, shingles and byte windows in Arrow batches.

Every function works on a block of texts laid end to end, so a batch of
thousands of documents costs a few numpy passes instead of a Python loop per
word. Hashes depend only on the bytes hashed, never on their position, the
block or the executor."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 4096
BLOCK_BYTES = 4 << 20  # text bytes handled at once; bounds the numpy temporaries of one task
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SHINGLE_STEP = 0xD6E8FEB86659FD93

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: All ASCII characters but letters and digits.
IS_SYMBOL = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


class Block(NamedTuple):
    """Texts laid end to end: text i is data[starts[i]:starts[i + 1]], and rows
    first .. first + len(starts) - 1 of the batch are covered."""
    first: int
    data: np.ndarray
    starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int = BLOCK_ROWS) -> Iterator[Block]:
    """Cuts a string column into blocks of whole texts without copying them.

    Null texts count as empty. A text longer than a block gets one of its own."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = int(np.searchsorted(ends, ends[at] + block_bytes, side="right")) - 1
        stop = min(max(stop, at + 1), at + block_rows, len(texts))
        yield Block(at, data[ends[at]:ends[stop]], ends[at:stop + 1] - ends[at])
        at = stop


def text_pieces(texts: pa.Array, separator: np.ndarray, block_bytes: int = 1 << 20, block_rows: int = BLOCK_ROWS) -> Iterator[Block]:
    """Like :func:`text_blocks`, but a text longer than a block comes in several pieces,
    cut after separators: blocks of one text with the same ``first``. Only a word
    longer than a block makes a longer piece."""
    for block in text_blocks(texts, block_bytes, block_rows):
        at, size = 0, len(block.data)
        if size <= block_bytes:
            yield block
            continue
        while at < size:
            stop = min(at + block_bytes, size)
            cuts = np.flatnonzero(separator[block.data[at:stop]])
            while not len(cuts) and stop < size:
                ahead = min(stop + block_bytes, size)
                cuts = np.flatnonzero(separator[block.data[stop:ahead]])[:1] + stop - at
                stop = ahead
            stop = at + int(cuts[-1]) + 1 if len(cuts) and stop < size else stop
            yield Block(block.first, block.data[at:stop], np.array([0, stop - at]))
            at = stop


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 .. n - 1 of the hash base and of its inverse, kept per process for ordinary blocks."""
    if len(_powers[0]) >= n:
        return _powers[0][:n], _powers[1][:n]
    made = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps, dtype=np.uint64))
    if n <= BLOCK_BYTES + 1:
        _powers[:] = made
    return made[0], made[1]


def running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums, inverse): the hash of data[a:b] is mix((sums[b] - sums[a]) * inverse[a])."""
    powers, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return sums, inverse


def word_bounds(block: Block, separator: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(begins, ends, first word of each text) of all maximal runs without separators.

    These are by default the ASCII white space: space, tab, line feed, vertical tab, form
    feed, carriage return. A word never crosses from one text into the next."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = ~separator[block.data]
    begin = inside[1:] & ~inside[:-1]
    stop = inside[:-1] & ~inside[1:]
    cuts = block.starts[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begin[cuts] = True
    stop[cuts] = True
    begins, ends = np.flatnonzero(begin), np.flatnonzero(stop)
    return begins, ends, np.searchsorted(begins, block.starts)


def word_hashes(block: Block, separator: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word with A-Z lower-cased, first word of each text)."""
    begins, ends, first = word_bounds(block, separator)
    sums, inverse = running_hash(LOWER[block.data])
    return mix((sums[ends] - sums[begins]) * inverse[begins]), first


def joined_words(block: Block, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(data, begins, ends, first word of each text): the words with A-Z lower-cased, one
    space before, between and after them."""
    begins, ends, first = word_bounds(block, separator)
    sizes = ends - begins + 1
    after = np.cumsum(sizes)
    source = np.arange(after[-1] if len(after) else 0) + np.repeat(begins - after + sizes, sizes)
    data = np.full(len(source) + 1, 32, np.uint8)
    data[1:] = LOWER[block.data[np.minimum(source, len(block.data) - 1)]]
    data[after] = 32
    return data, after - sizes + 1, after, first


def distinct_shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes of each text, first shingle of each text).

    A text with fewer words than the width has one shingle, its whole word
    sequence; a text without words has none."""
    counts = np.diff(first)
    weights = np.array([pow(_SHINGLE_STEP, j, 1 << 64) for j in range(width)], np.uint64)
    whole = np.zeros(len(words), np.uint64)
    for j in range(min(width, len(words))):
        whole[:len(words) - j] += words[j:] * weights[j]
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(per_text)])
    index = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], per_text)
    hashes = whole[index]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        short = words[first[i]:first[i + 1]]
        hashes[at[i]] = (short * weights[:len(short)]).sum(dtype=np.uint64) + np.uint64(len(short))
    hashes = mix(hashes)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[at[:-1][per_text > 0]] = True
    kept_before = np.concatenate([[0], np.cumsum(keep)])
    return hashes[keep], kept_before[at]
