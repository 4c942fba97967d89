"""Packing of tokenised documents into training sequences of a fixed length.

Pieces are dealt to partitions and packed there by best-fit decreasing. A lower bound
from dual-feasible functions certifies each partition's number of sequences. What
partitions could not fill is exchanged between them and packed again.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.common import blocks, stored

CAPACITY = 4096
END_ID = 1
GROUP_ROWS = 50_000  # pieces that a partition packs at once
_PART = "<|"  # opens the special tokens, whose case matters
_WORD_END = "</w>"  # closes the last token of each run of letters
_PUNCTUATION = b".,;:!?*#$%&|\"'()"


class WordIds:
    """Token ids of white-space separated words as little-endian 32-bit bytes.

    Only for tokenizers that drop white space, where a text's ids are those of its words
    in a row. Ids are kept for the words seen lately, at most twice ``keep`` of them.
    """

    def __init__(self, path: str, keep: int = 350_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.keep = keep
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}
        vocabulary = self.model.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        self.mark = self._encode("\0")
        if len(self.mark) != 1 or len(self._encode("a \0 a")) != 3:
            raise ValueError("the tokenizer must drop white space and have an id for NUL")

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn_letters(self, words: list[tuple[bytes, str]]) -> bool:
        """Encode words of nothing but letters in one call; false if their ends cannot be told."""
        ids = self._encode(" ".join(text for _, text in words))
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) != len(words):
            return False
        whole = ids.tobytes()
        self.young.update((w, whole[a:b]) for (w, _), a, b in zip(words, [0, *ends], ends, strict=False))
        return True

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words in few calls; a NUL marks the end of those with other characters than letters."""
        letters = [(w, text) for w in words if (text := w.decode()).isalpha()]
        if letters and self._learn_letters(letters):
            words = [w for w in words if w not in self.young]
        plain = [w for w in words if b"\0" not in w]
        for word in set(words).difference(plain):
            self.young[word] = self._encode(word.decode()).tobytes()
        if plain:
            ids = self._encode(" \0 ".join(w.decode() for w in plain))
            parts = np.split(ids, np.flatnonzero(ids == self.mark[0]))
            self.young[plain[0]] = parts[0].tobytes()
            self.young.update((w, p[1:].tobytes()) for w, p in zip(plain[1:], parts[1:], strict=True))

    def _make_known(self, words: list[bytes]) -> None:
        young, old, new, ends = self.young, self.old, [], {}
        for word in {w for w in words if w not in young}:
            if word in old:
                young[word] = old[word]
            elif (stem := word.rstrip(_PUNCTUATION)) != word and stem[-1:].isalnum():
                ends[word] = (stem, word[len(stem):])
            else:
                new.append(word)
        parts = {part for pair in ends.values() for part in pair if part not in young}
        if missing := [*new, *parts.difference(new)]:
            self._learn(missing)
        for word, (stem, end) in ends.items():
            young[word] = young[stem] + young[end]

    def of(self, text: bytes) -> bytes:
        """The ids of a text, as ``encode(text, add_special_tokens=False)`` gives them."""
        words = (text if _PART.encode() in text else text.lower()).split()
        if len(self.young) > self.keep:
            self.young, self.old = {}, self.young
        ids = list(map(self.young.get, words))
        if None in ids:
            self._make_known([w for w, i in zip(words, ids, strict=True) if i is None])
            ids = map(self.young.__getitem__, words)
        return b"".join(ids)


@cache
def _word_ids(path: str) -> WordIds:
    """One for each worker process, so that tasks go on with the words of earlier ones."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts, close each with ``end_id`` and cut those over ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers). A null or empty text
    is one piece that holds only ``end_id``. Repeated rows give repeated pieces.
    """
    most, end = 4 * capacity, np.uint32(end_id).tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])

    def pieces(words: WordIds, text: bytes) -> Iterator[bytes]:
        left = b""
        for block in blocks(text):
            left += words.of(block)
            whole = (len(left) // most) * most
            yield from (left[i: i + most] for i in range(0, whole, most))
            left = left[whole:]
        yield left + end

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer)
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                start = 0
                for k, ids in enumerate(pieces(words, text.as_py() or b"")):
                    rows.append((doc_id.as_py(), k, start // 4, len(ids) // 4, ids))
                    start += len(ids)
                    held += len(ids)
                if held > 1 << 24:
                    yield _batch(rows, schema)
                    rows, held = [], 0
            yield _batch(rows, schema)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in
                                       zip(columns, schema, strict=True)], schema=schema)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each item; each goes, longest first, where it fits most tightly."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, made = 0, 0  # a bit for each amount of free space that some bin has
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        fitting = spaces >> need
        if fitting:
            space = need + (fitting & -fitting).bit_length() - 1
            at = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, at, made = capacity, made, made + 1
        bins[i], offsets[i] = at, capacity - space
        if space > need:
            by_space[space - need].append(at)
            spaces |= 1 << (space - need)
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    The largest bound over the dual-feasible functions that, for a limit up to half the
    capacity, count items that leave less than the limit as whole bins and drop those
    shorter than the limit.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    total = np.cumsum(count * np.arange(capacity + 1))
    below = np.cumsum(count)
    limit = np.arange(1, capacity // 2 + 1)
    whole = below[-1] - below[capacity - limit]
    middle = total[capacity - limit] - total[limit - 1]
    return int(max(-(-total[-1] // capacity), (whole - (-middle // capacity)).max(initial=0)))


def _filler(capacity: int, turn: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """What packs one partition, and marks the sequences that it gives up for exchange."""

    def fill(key, group):
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, lengths)
        if last:
            loose = np.zeros(len(filled), bool)
        elif len(filled) == fewest_bins(lengths, capacity):
            loose = np.arange(len(filled)) == filled.argmin()
        else:
            loose = filled < capacity
        return pd.DataFrame({"piece_id": group["piece_id"], "length": lengths, "offset": offsets,
                             "sequence_id": (turn << 56) + (int(key[0]) << 24) + bins, "loose": loose[bins]})

    return fill


def pack(pieces: DataFrame, capacity: int = CAPACITY, rounds: int = 4,
         group_rows: int = GROUP_ROWS) -> DataFrame:
    """Place ``length`` tokens of every row; adds ``sequence_id`` and ``offset``.

    Sequences are gapless from offset 0; their numbers are unique but not consecutive. In
    each round partitions pack their pieces. One whose count equals its lower bound keeps
    all but its emptiest sequence, others keep only full ones; what is left is dealt anew.
    The last round keeps everything. No rows give no rows.
    """
    rows = stored(pieces.withColumn("piece_id", F.monotonically_increasing_id()), "pieces")
    left, placed = rows.select("piece_id", "length"), []
    for k in range(rounds):
        groups = max(1, -(-left.count() // group_rows))
        last = k == rounds - 1 or groups == 1
        dealt = left.withColumn("part", F.pmod(F.xxhash64("piece_id", F.lit(k)), F.lit(groups)))
        packed = stored(dealt.groupBy("part").applyInPandas(
            _filler(capacity, k, last),
            "piece_id long, length long, offset long, sequence_id long, loose boolean"), "packed")
        placed.append(packed.where("not loose").select("piece_id", "sequence_id", "offset"))
        left = packed.where("loose").select("piece_id", "length")
        if last:
            break
    places = placed[0]
    for more in placed[1:]:
        places = places.unionByName(more)
    return rows.join(places, "piece_id").drop("piece_id")

