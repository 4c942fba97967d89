"""Removal of passages that an earlier document has, through compressed full-text indexes.

Each shard of candidate segments gets an FM-index over its words: their Burrows-Wheeler
transform in a wavelet matrix. Backward search streams the segments against it and reports
the passages that reach the threshold, with the first document that has them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from mercado.llm.passages import (
    SHARD_BYTES,
    covered,
    find_segments,
    repeated_windows,
    suffix_order,
    without_passages,
)

PASSAGE_WORDS = 50
_WORD_BYTES = 6  # about what a word and its blank take
_QUERIES = 1 << 18  # passages that are searched together


class _Bits:
    """A bit vector that counts the ones before any place, in 1.5 bits a bit."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words)))).astype(np.uint32)
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        block, mask = at >> 6, (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block].astype(np.int64) + np.bitwise_count(self.words[block] & mask)


class FMIndex:
    """Counts and locates stretches of up to ``depth`` symbols; symbol 0 parts the texts."""

    def __init__(self, codes: np.ndarray, depth: int):
        self.order, _ = suffix_order(codes, depth)
        left = codes[self.order - 1]
        counts = np.bincount(codes)
        self.first = np.concatenate(([0], np.cumsum(counts)))
        self.levels = []
        for bit in reversed(range(int(len(counts) - 1).bit_length())):
            ones = (left >> bit & 1).astype(np.uint8)
            self.levels.append((bit, _Bits(ones)))
            left = np.concatenate((left[ones == 0], left[ones == 1]))
        symbols = np.arange(len(counts))
        self.start = np.zeros(len(counts), np.int64)
        self.start = self._down(symbols, np.zeros(len(counts), np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, level in self.levels:
            ones = level.ones(at)
            at = np.where(symbols >> bit & 1, level.zeros + ones, at - ones)
        return at

    def _step(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.first[symbols] + self._down(symbols, at) - self.start[symbols]

    def repeated(self, codes: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Which of the stretches of ``codes`` occur more than once, and their intervals in ``order``.

        Searches all stretches backwards at once and drops each when one occurrence is left.
        """
        alive = np.arange(len(places))
        last = codes[places + length - 1]
        low, high = self.first[last], self.first[last + 1]
        for back in range(length - 2, -1, -1):
            keep = high - low > 1
            alive, low, high = alive[keep], low[keep], high[keep]
            symbols = codes[places[alive] + back]
            low, high = self._step(symbols, low), self._step(symbols, high)
        keep = high - low > 1
        return alive[keep], low[keep], high[keep]


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _first_ids(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """For each run of windows in a shard's segments, the smallest id of a document that has them."""
    group = group.drop_duplicates(["anchor", "segment"]).reset_index(drop=True)
    texts = [_hashes(text.split()) for text in group["text"]]
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    codes = np.zeros(sizes.sum(), np.int64)
    inside = np.ones(len(codes), bool)
    inside[starts + sizes - 1] = False
    codes[inside] = np.unique(np.concatenate(texts), return_inverse=True)[1] + 1
    index = FMIndex(codes, length)
    windows, ids = group["windows"].to_numpy(), group["first_id"].to_numpy()
    owner = np.repeat(np.arange(len(group)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    first = ids[owner]
    of_suffix = np.append(np.repeat(ids, sizes)[index.order], np.iinfo(np.int64).max)
    for at in range(0, len(owner), _QUERIES):
        part = slice(at, at + _QUERIES)
        found, low, high = index.repeated(codes, starts[owner[part]] + offset[part], length)
        if len(found):
            low, one, back = np.unique(low, return_index=True, return_inverse=True)
            least = np.minimum.reduceat(of_suffix, np.column_stack((low, high[one])).ravel())[::2]
            first[at + found] = least[back]
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(first, prepend=-1) != 0))
    runs = pd.DataFrame({"anchor": group["anchor"].to_numpy()[owner[new]],
                         "segment": group["segment"].to_numpy()[owner[new]], "low": offset[new],
                         "high": offset[np.append(new[1:], len(owner)) - 1], "above": first[new]})
    return runs[(group["n"].to_numpy()[owner[new]] > 1) | (runs["above"] < ids[owner[new]])]


def _cutter(text: bytes):
    words = text.split()
    return lambda start, end: b" ".join(words[start:end])


def drop_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Remove every word that lies in ``length`` consecutive words which an earlier document has.

    Earlier means a smaller ``doc_id``; ids must name one text each. Words are parted by
    ASCII white space, and whole texts are read. All passages are judged on the given texts,
    not on what is left of them. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``
    (the other words, parted by one space, as UTF-8) for every row. Null, empty and short
    texts lose nothing. About ``shard_bytes`` of text are indexed together.
    """

    def symbols(text: bytes) -> np.ndarray:
        return _hashes(text.split())

    found = find_segments(docs, symbols, length, common=shard_bytes // (2 * length * _WORD_BYTES))
    repeated = repeated_windows(found, docs, symbols, _cutter, length, _WORD_BYTES, shard_bytes,
                                lambda group: _first_ids(group, length), earlier=True)

    def rewrite(text: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
        words = text.split()
        if spans:
            gone = covered(spans, len(words))
            kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
            return len(words), len(words) - len(kept), b" ".join(kept)
        return len(words), 0, b" ".join(words)

    return without_passages(docs, found, repeated, length, rewrite, "n_words long, n_removed long, kept binary")
