"""Hashes of the words of many texts at once, straight from Arrow's buffers.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. Its 64-bit hash depends on its bytes alone, so it is the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; working memory is about 40 times this.
PIECE_BYTES = 1 << 20
#: Texts handled together hold about this many bytes, unless one text alone is longer.
SLICE_BYTES = 4 << 20

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers in which every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {False: _byte_codes(False), True: _byte_codes(True)}


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column and the offsets between them; NULL counts as empty."""
    column = pa.array([], pa.large_string()) if len(column) == 0 else column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def word_hashes(column: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of all texts in order, and where each text's words begin (one entry more than texts).

    ``fold_case`` takes A-Z as a-z. Other letters stay as they are.
    """
    raw, offsets = text_buffer(column)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(raw):
        end = _cut(raw, offsets, at, min(at + PIECE_BYTES, len(raw)))
        found, begin = _hash_piece(raw[at:end], offsets[(offsets >= at) & (offsets < end)] - at, _CODES[fold_case])
        hashes.append(found)
        starts.append(begin + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _cut(raw: np.ndarray, offsets: np.ndarray, at: int, end: int) -> int:
    """The last place up to ``end`` that splits no word; the first after it if one word fills the piece."""
    if end == len(raw):
        return end
    text = int(offsets[np.searchsorted(offsets, end, "right") - 1])
    space = np.flatnonzero(_SPACE[raw[max(at, text) : end]])
    if len(space):
        return max(at, text) + int(space[-1]) + 1
    if text > at:
        return text
    stop = int(offsets[np.searchsorted(offsets, end, "right")])
    while end < stop:
        space = np.flatnonzero(_SPACE[raw[end : min(end + PIECE_BYTES, stop)]])
        if len(space):
            return end + int(space[0]) + 1
        end = min(end + PIECE_BYTES, stop)
    return stop


def _hash_piece(raw: np.ndarray, text_starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    letters = ~_SPACE[raw]
    first = letters.copy()
    first[1:] &= ~letters[:-1]
    first[text_starts] = letters[text_starts]
    begin = np.flatnonzero(first)
    if not len(begin):
        return np.zeros(0, np.uint64), begin
    inside = np.flatnonzero(letters)
    heads = np.searchsorted(inside, begin)
    lengths = np.diff(np.append(heads, len(inside)))
    place = np.arange(len(inside)) - np.repeat(heads, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    sums = np.add.reduceat(codes[raw[inside]] * powers[place], heads)
    return mix(sums + lengths.astype(np.uint64) * _STEP), begin


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; runs may cross texts, callers leave those out."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + words[k : k + n]
    return mix(out)


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``SLICE_BYTES`` together."""
    _, offsets = text_buffer(batch.column(batch.schema.get_field_index(text)))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
