"""Hash buckets of all word runs of many texts at once.

A bucket is the CRC-32 of a run's words, joined by single spaces, modulo the
number of buckets.  CRC-32 is linear, so the checksum of ``a b`` follows from
those of ``a`` and `` b``: each word is read once, and longer runs cost a few
table look-ups whatever their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes that are handled together; memory is about 60 bytes for each.
CHUNK_BYTES = 1 << 20
#: Words up to this length are read byte by byte for all words at once.
SHORT = 63

#: Digits, ASCII letters and everything beyond ASCII make words.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _byte_table() -> np.ndarray:
    """What each value of the low byte does to a CRC register in one step."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320),
                                                   np.uint32(0))
    return table


_STEP = _byte_table()


def _shift_tables() -> np.ndarray:
    """For 0 to ``SHORT`` further bytes, the effect of each byte of a checksum."""
    values = np.arange(256, dtype=np.uint32)
    tables = [np.stack([values << np.uint32(8 * k) for k in range(4)])]
    for _ in range(SHORT):
        last = tables[-1]
        tables.append((last >> np.uint32(8)) ^ _STEP[last & np.uint32(0xFF)])
    return np.array(tables)


_SHIFT = _shift_tables()


def _appended(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of texts made of two parts, the second ``length`` bytes long."""
    out, left = first.copy(), length
    todo = np.arange(len(out))
    while len(todo):
        step, value = np.minimum(left, SHORT), out[todo]
        moved = _SHIFT[step, 0, value & np.uint32(0xFF)]
        for k in range(1, 4):
            moved ^= _SHIFT[step, k, (value >> np.uint32(8 * k)) & np.uint32(0xFF)]
        out[todo] = moved
        more = left > SHORT
        todo, left = todo[more], (left - step)[more]
    return out ^ second


def _word_checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    register = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    todo = np.flatnonzero(lengths <= SHORT)
    for k in range(SHORT):
        todo = todo[lengths[todo] > k]
        if not len(todo):
            break
        value = register[todo]
        register[todo] = (value >> np.uint32(8)) ^ _STEP[
            (value ^ data[starts[todo] + k]) & np.uint32(0xFF)]
    out = ~register
    for i in np.flatnonzero(lengths > SHORT):
        out[i] = zlib.crc32(data[starts[i]:starts[i] + lengths[i]])
    return out


class PhraseBuckets:
    """Buckets of all runs of 1 to ``longest`` words of some texts.

    ``buckets`` holds one bucket for each run and ``texts`` the text it is from;
    ``words`` counts the words of each text.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, longest: int, buckets: int):
        data = _LOWER[data]
        inside = WORD_BYTES[data]
        joined = np.append(False, inside)[:-1]  # the byte before belongs to the same text's word
        joined[ends[:-1][ends[:-1] < len(data)]] = False
        starts = np.flatnonzero(inside & ~joined)
        goes_on = np.append(joined & inside, False)[1:]
        stops = np.flatnonzero(inside & ~goes_on) + 1
        lengths = stops - starts
        text = np.searchsorted(ends, starts, "right")
        self.words = np.bincount(text, minlength=len(ends))
        word = _word_checksums(data, starts, lengths)
        space = np.full(len(word), zlib.crc32(b" "), np.uint32)
        after_space = _appended(space, word, lengths)
        run, found, owners = word, [word], [text]
        for size in range(2, longest + 1):
            # Runs of ``size`` words start where that many words follow in the same text.
            n = max(len(word) - size + 1, 0)
            run = _appended(run[:n], after_space[size - 1:], lengths[size - 1:] + 1)
            whole = text[:n] == text[size - 1:]
            found.append(run[whole])
            owners.append(text[:n][whole])
        self.buckets = np.concatenate(found) % np.uint32(buckets)
        self.texts = np.concatenate(owners)


def phrase_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[PhraseBuckets]:
    """Buckets of whole texts (null: empty), some texts at a time, in order."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = max(int(np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, "right")) - 1, low + 1)
        high = min(high, len(texts))
        yield PhraseBuckets(data[offsets[low]:offsets[high]],
                            offsets[low + 1:high + 1] - offsets[low], longest, buckets)
        low = high
