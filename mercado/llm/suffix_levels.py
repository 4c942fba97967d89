"""Removal of byte strings that occur more than once, through a family of suffix arrays.

Batches of candidate segments get a suffix array each. A new batch is scanned against the
existing levels for long matches, and levels of equal size are merged, so that their sizes
grow geometrically.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from mercado.llm.passages import (
    SHARD_BYTES,
    covered,
    find_segments,
    repeated_windows,
    suffix_order,
    without_passages,
)

STRING_BYTES = 200
_BATCH = 2 << 20  # bytes that get a suffix array together


class SuffixLevels:
    """Finds the places of a text at which a string of ``length`` bytes starts that occurs again.

    Texts are added in batches; ``repeated`` marks places in all that were added so far.
    """

    def __init__(self, text: np.ndarray, length: int):
        padded = np.concatenate((text, np.zeros(8, np.uint8)))
        words = np.zeros(len(text), np.uint64)
        for i in range(8):
            words = words << np.uint64(8) | padded[i: i + len(text)]
        self.words = (words ^ np.uint64(1 << 63)).view(np.int64)  # eight bytes from each place on, in byte order
        self.length = length
        self.steps = [*range(0, length - 8, 8), length - 8]
        self.repeated = np.zeros(len(text), bool)
        self.levels: list[np.ndarray] = []  # sorted places, the largest level first

    def _bound(self, level: np.ndarray, places: np.ndarray, step: int, low: np.ndarray, high: np.ndarray,
               right: bool) -> np.ndarray:
        """Binary search of the word at ``step`` in each place's own part of a level."""
        wanted, low, high = self.words[places + step], low.copy(), high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) >> 1
            have = self.words[level[middle] + step]
            less = have <= wanted[open_] if right else have < wanted[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        return low

    def _scan(self, level: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Mark what sorted places and a level have in common; returns where each place belongs in it."""
        first = self.words[level]
        low = np.searchsorted(first, self.words[places], "left")
        high = np.searchsorted(first, self.words[places], "right")
        alive = np.flatnonzero(low < high)
        for step in self.steps[1:]:
            start, end = low[alive], high[alive]
            low[alive] = self._bound(level, places[alive], step, start, end, False)
            high[alive] = self._bound(level, places[alive], step, low[alive], end, True)
            alive = alive[low[alive] < high[alive]]
        self.repeated[places[alive]] = True
        edges = np.zeros(len(level) + 1, np.int64)
        np.add.at(edges, low[alive], 1)
        np.add.at(edges, high[alive], -1)
        self.repeated[level[np.cumsum(edges[:-1]) > 0]] = True
        return low

    def add(self, begin: int, end: int, wanted: np.ndarray) -> None:
        """Add the bytes from ``begin`` to ``end``; ``wanted`` marks where a whole string starts."""
        order, rank = suffix_order(self.words[begin:end], self.length, known=8)
        order = order[wanted[begin:end][order]]
        same = rank[order[1:]] == rank[order[:-1]]
        places = order + begin
        self.repeated[places[1:][same]] = self.repeated[places[:-1][same]] = True
        belongs = [self._scan(level, places) for level in self.levels]
        while self.levels and len(self.levels[-1]) <= 2 * len(places):
            level, at = self.levels.pop(), belongs.pop()
            if at is None:
                at = self._scan(level, places)
            places = np.insert(level, at, places)
            belongs = [None] * len(belongs)
        self.levels.append(places)


def _repeated_runs(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """The runs of windows in a shard's segments that occur more than once."""
    group = group.drop_duplicates(["anchor", "segment"]).reset_index(drop=True)
    text = np.frombuffer(b"".join(group["text"]), np.uint8)
    windows = group["windows"].to_numpy()
    sizes = windows + length - 1
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(group)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = starts[owner] + offset
    wanted = np.zeros(len(text), bool)
    wanted[place] = True
    index = SuffixLevels(text, length)
    cuts = starts[np.unique(np.searchsorted(starts, np.arange(0, len(text), _BATCH)).clip(max=len(starts) - 1))]
    for begin, end in zip(np.unique([0, *cuts]), [*np.unique([0, *cuts])[1:], len(text)], strict=True):
        index.add(begin, end, wanted)
    again = index.repeated[place] | (group["n"].to_numpy() > 1)[owner]
    change = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(again, prepend=~again[:1]) != 0))
    last = np.append(change[1:], len(owner)) - 1
    runs = pd.DataFrame({"anchor": group["anchor"].to_numpy()[owner[change]],
                         "segment": group["segment"].to_numpy()[owner[change]],
                         "low": offset[change], "high": offset[last]})
    return runs[again[change]].assign(above=None)


def drop_repeated_strings(docs: DataFrame, length: int = STRING_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which starts anywhere else too.

    Texts are read whole as UTF-8, strings do not cross documents, and overlapping ones
    count. All are judged on the given texts, not on what is left of them. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the other
    bytes) for every row; ids must name one text each. Null, empty and short texts lose nothing.
    About ``shard_bytes`` of text are indexed together.
    """
    table = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)  # a number for each byte value

    def symbols(text: bytes) -> np.ndarray:
        return table[np.frombuffer(text, np.uint8)]

    found = find_segments(docs, symbols, length, common=shard_bytes // (2 * length))
    repeated = repeated_windows(found, docs, symbols, lambda text: lambda start, end: text[start:end], length, 1,
                                shard_bytes, lambda group: _repeated_runs(group, length), earlier=False)

    def rewrite(text: bytes, spans: list[dict]) -> tuple[int, int, int, bytes]:
        if not spans:
            return len(text), 0, 0, text
        gone = covered(spans, len(text))
        n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        return len(text), int(gone.sum()), n_spans, np.frombuffer(text, np.uint8)[~gone].tobytes()

    return without_passages(docs, found, repeated, length, rewrite,
                            "n_bytes long, n_removed long, n_spans long, kept binary")
