"""Alignment of two tokenizers over a corpus, to carry what is known of one's tokens to the other's.

Equal texts are brought together first. Each different text is tokenised and aligned once,
and its links count as often as it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercado.llm.common import BLOCK, stored

_MARK = "▁"  # stands for a space in pieces
_GAP = re.compile(r"(?<=\S) (?=\S)")
# How byte-level vocabularies of this family part a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Aligned(NamedTuple):
    """One text in both tokenizers."""

    n_a: int
    n_b: int
    groups: str  # ids between common ends: a1,a2|b1;a3|b2
    links: np.ndarray  # for each common end the ids that end there, A's in the upper half


NOTHING = Aligned(0, 0, "", np.zeros(0, np.int64))


def _byte_letters() -> dict[str, int]:
    """The letters of byte-level vocabularies: printable bytes stand for themselves, others follow from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def stretches(text: str, size: int = BLOCK) -> Iterator[str]:
    """A text in parts of about ``size``, without the single spaces between words at which it is cut."""
    start = 0
    while cut := _GAP.search(text, start + size):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


class Aligner:
    """Aligns a byte-level BPE (A) with a piece BPE that puts a space before each text (B).

    No token of either goes on over a single space between two words, so long texts are
    encoded in parts that each begin with theirs.
    """

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in
                 Tokenizer.from_file(byte_path).get_vocab(False).items() if letters.keys() >= set(token)}
        self.a = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(f"[^{_MARK}]{_MARK}", piece) for piece in pieces):
            raise ValueError("a piece goes on over a space")
        self.bytes_b = [bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(_MARK, " ").encode()
                        for i, piece in enumerate(pieces)]
        sizes = {i: len(token) for token, i in ranks.items()}
        most = max(*sizes, len(pieces)) + 1
        self.size_a = np.array([sizes.get(i, 0) for i in range(most)])
        self.size_b = np.array([len(piece) for piece in self.bytes_b])
        self.number = {end: np.array([f"{i}{end}" for i in range(most)], object) for end in ",|;"}

    def _align(self, text: str) -> Aligned | None:
        """Align a part and the space before it; None if the tokens' bytes differ from it."""
        whole, a, b = f" {text}".encode(), self.a.encode_ordinary(" " + text), self.b.encode(text)
        if self.a.decode_bytes(a) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            return None
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = self.size_a[a].cumsum(), self.size_b[b].cumsum()
        last_a, last_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        upto_a, upto_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1  # tokens up to each common end
        numbers = np.empty(len(a) + len(b), object)
        numbers[np.arange(len(a)) + np.append(0, upto_b)[last_a.cumsum() - last_a]] = np.where(
            last_a, self.number["|"][a], self.number[","][a])
        numbers[np.arange(len(b)) + upto_a[last_b.cumsum() - last_b]] = np.where(
            last_b, self.number[";"][b], self.number[","][b])
        return Aligned(len(a), len(b), "".join(numbers.tolist())[:-1], a[last_a] << 32 | b[last_b])

    def align(self, text: str, size: int = BLOCK) -> Aligned:
        """Align a whole text; empty if it is, or if the tokens' bytes differ from it."""
        parts = [self._align(part) for part in stretches(text, size)] if text else [None]
        if None in parts:
            return NOTHING
        n_a, n_b, groups, links = zip(*parts, strict=True)
        return Aligned(sum(n_a), sum(n_b), ";".join(groups), np.concatenate(links))


@cache
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    """Loaded once for each worker process."""
    return Aligner(byte_path, piece_path)


def align_texts(texts: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the ``text`` of every row, which ``text_id`` names and ``copies`` weighs.

    Returns ``text_id``, ``copies``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (the ids
    between common ends, as ``a1,a2|b1;a3|b2``) and ``links``: the different pairs of ids ``a``
    and ``b`` that end together, with how many ``times`` they do.
    """
    pair = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_path, piece_path)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [aligner.align(text.as_py()) for text in part.column("text")]
                pairs = [np.unique(f.links, return_counts=True) for f in found]
                keys, times = (np.concatenate(column) for column in zip(*pairs, strict=True))
                links = pa.StructArray.from_arrays(
                    [pa.array((keys >> 32).astype("i4")), pa.array((keys & 0xFFFFFFFF).astype("i4")),
                     pa.array(times.astype("i4"))], fields=list(pair))
                ends = np.cumsum([0] + [len(k) for k, _ in pairs], dtype="i4")
                yield pa.RecordBatch.from_arrays([
                    part.column("text_id"), part.column("copies"), pa.array([f.n_a for f in found], pa.int64()),
                    pa.array([f.n_b for f in found], pa.int64()), pa.array([len(f.links) for f in found], pa.int64()),
                    pa.array([f.groups for f in found], pa.string()), pa.ListArray.from_arrays(pa.array(ends), links)],
                    ["text_id", "copies", "n_a", "n_b", "n_groups", "groups", "links"])

    return texts.select("text_id", "copies", "text").mapInArrow(
        align, "text_id binary, copies long, n_a long, n_b long, n_groups long, groups string, "
               "links array<struct<a int, b int, times int>>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often ids end together in the whole corpus: ``a``, ``b``, ``count`` and ``best``.

    ``best`` tells that no other ``a`` is linked more often to that ``b``; ties are all best.
    """
    counts = (aligned.select("copies", F.inline("links")).groupBy("a", "b")
              .agg(F.sum(F.col("copies") * F.col("times")).alias("count")))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Measure for every document how its tokens in both tokenizers align.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose
    count is the highest of their B id), ``count_sum`` (the links' counts added up) and
    ``groups_sha256``, a digest of the aligned ids. Null and empty texts, and those that the
    tokens do not spell, have zeros and an empty digest. Repeated rows each count.
    """
    text_id = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    texts = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.count("*").alias("copies"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(align_texts(texts.withColumn("text_id", text_id), byte_path, piece_path)
                     .withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), "aligned")
    counts = stored(link_counts(aligned), "link_counts")
    sums = (aligned.select("text_id", F.inline("links")).join(counts, ["a", "b"]).groupBy("text_id")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    measures = aligned.select("text_id", "n_a", "n_b", "n_groups", "groups_sha256").join(sums, "text_id", "left")
    return docs.select("doc_id", text_id.alias("text_id")).join(measures, "text_id").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256")
