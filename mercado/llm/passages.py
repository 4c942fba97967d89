"""Repeated passages: finding where they may be, and cutting them out.

Only text around a repeated anchor can hold a repeated passage. The anchor of a window of
``length`` symbols is the run inside it with the smallest hash, so equal windows have equal
anchors. Neighbouring windows with one anchor form a segment. Equal segments are counted
once, and an index then needs to look only at segments whose anchor occurs more than once.
Where more different segments share an anchor than one task should hold, as around a passage
that a large part of all documents have, their windows are counted by hash instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercado.llm.common import stored

_ZSTD = 3  # level at which texts are compressed for a shuffle
Symbols = Callable[[bytes], np.ndarray]  # a text as one 64-bit number for each symbol
Cutter = Callable[[bytes], Callable[[int, int], bytes]]  # takes a stretch of symbols out of a text
_RUNS = "anchor long, segment long, low long, high long, above long"
_STRETCH = 1 << 20  # windows that are looked at together
_BASE = 0x9E3779B97F4A7C15
SHARD_BYTES = 4 << 20  # text that is indexed together


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring keys."""
    rows = np.full((-(-len(keys) // width), width), np.iinfo(np.uint64).max, np.uint64)
    rows.ravel()[: len(keys)] = keys
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - width + 1
    return np.minimum(back[:n], ahead[width - 1: width - 1 + n])


def segments(codes: np.ndarray, length: int) -> np.ndarray:
    """The segments of a text: ``anchor``, ``segment`` (its hash), ``start``, ``windows`` (rows of four)."""
    run, found = length // 4, []
    up, down = _powers(_STRETCH + length + 1)
    for first in range(0, len(codes) - length + 1, _STRETCH):
        part = codes[first: first + _STRETCH + length - 1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * up[: len(part)], dtype=np.uint64)))
        hashes = _mixed((sums[run:] - sums[:-run]) * down[: len(part) - run + 1])
        places = np.arange(len(hashes), dtype=np.uint64)
        at = _smallest(hashes >> np.uint64(21) << np.uint64(21) | places, length - run + 1) & np.uint64((1 << 21) - 1)
        starts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        windows = np.diff(np.append(starts, len(at)))
        whole = _mixed((sums[starts + windows + length - 1] - sums[starts]) * down[starts] + windows.astype(np.uint64))
        found.append(np.column_stack((hashes[at[starts].astype(np.int64)].view(np.int64), whole.view(np.int64),
                                      starts + first, windows)))
    return np.concatenate(found) if found else np.zeros((0, 4), np.int64)


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each window of a segment's symbols."""
    up, down = _powers(_STRETCH + length + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * up[: len(codes)], dtype=np.uint64)))
    return _mixed((sums[length:] - sums[:-length]) * down[: len(codes) - length + 1]).view(np.int64)


def find_segments(docs: DataFrame, symbols: Symbols, length: int, common: int) -> DataFrame:
    """Store the segments of all texts whose anchor occurs more than once in the table.

    Returns ``anchor``, ``segment``, ``doc_id``, ``start``, ``windows`` and ``common``: whether
    the anchor occurs more than ``common`` times.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = segments(symbols(text.as_py() or b""), length)
                ids.extend([doc_id] * len(found))
                rows.append(found)
            rows = np.concatenate(rows) if rows else np.zeros((0, 4), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(rows[:, i]) for i in range(4))],
                ["doc_id", "anchor", "segment", "start", "windows"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    every = stored(texts.mapInArrow(find, "doc_id long, anchor long, segment long, start long, windows long"),
                   "segments")
    twice = stored(every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
                   .select("anchor", (F.col("n") > common).alias("common")), "anchors")  # so that a join can split hot ones
    return stored(every.join(twice, "anchor"), "repeated_anchors")


def repeated_windows(found: DataFrame, docs: DataFrame, symbols: Symbols, cutter: Cutter, length: int,
                     symbol_bytes: int, shard_bytes: int, search: Callable[[pd.DataFrame], pd.DataFrame],
                     earlier: bool) -> DataFrame:
    """The windows in segments that occur more than once, as runs for :func:`without_passages`.

    ``search`` gets the different segments of one shard and returns their runs. With
    ``earlier`` a run holds for documents after the first that has it, else for all. A symbol
    takes about ``symbol_bytes`` bytes of text.
    """
    once = stored(found.groupBy("anchor", "segment").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("at"),
        F.first("common").alias("common")), "distinct")
    size = F.coalesce(F.sum(F.col("at.windows") + length), F.lit(0)) * symbol_bytes
    crowded = stored(once.where("common").groupBy("anchor").agg(size.alias("size"))
                     .where(F.col("size") > shard_bytes).select("anchor"), "crowded")
    counted = None
    if not crowded.isEmpty():
        counted = _counted_windows(once.join(crowded, "anchor"), docs, symbols, length, earlier)
        once = once.join(crowded, "anchor", "left_anti")
    shards = max(1, once.agg(size).first()[0] // shard_bytes)
    indexed = (_segment_texts(once, docs, cutter, length)
               .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInPandas(search, _RUNS))
    return indexed if counted is None else indexed.unionByName(counted)


def _wanted(once: DataFrame) -> DataFrame:
    """The segments to read from each document."""
    return once.groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_list(F.struct(
        "anchor", "segment", "n", F.col("at.start").alias("start"), F.col("at.windows").alias("windows"))).alias("wanted"))


def _counted_windows(once: DataFrame, docs: DataFrame, symbols: Symbols, length: int, earlier: bool) -> DataFrame:
    """Repeated windows by their hashes, which are added up before any shuffle."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc_id, text, parts in zip(*(batch.column(i) for i in range(3)), strict=True):
                codes, parts = symbols(unpack(text.as_py())), parts.as_py()
                sizes = [p["windows"] for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.repeat([p[name] for p in parts], sizes)) for name in ("anchor", "segment", "n")),
                     pa.array(np.full(sum(sizes), doc_id.as_py())), pa.array(np.concatenate([np.arange(n) for n in sizes])),
                     pa.array(np.concatenate([window_hashes(
                         codes[p["start"]: p["start"] + p["windows"] + length - 1], length) for p in parts]))],
                    ["anchor", "segment", "n", "first_id", "place", "window"])

    windows = stored(_compressed(docs).join(_wanted(once), "doc_id").mapInArrow(
        read, "anchor long, segment long, n long, first_id long, place long, window long"), "windows")
    first = F.min("first_id") if earlier else F.lit(None).cast("long")
    again = (windows.groupBy("anchor", "window").agg(F.sum("n").alias("times"), first.alias("above"))
             .where("times > 1").drop("times"))
    row = F.row_number().over(Window.partitionBy("anchor", "segment", "above").orderBy("place"))
    return (windows.join(again, ["anchor", "window"]).withColumn("run", F.col("place") - row)
            .groupBy("anchor", "segment", "above", "run").agg(F.min("place").alias("low"), F.max("place").alias("high"))
            .select("anchor", "segment", "low", "high", "above"))


def _segment_texts(once: DataFrame, docs: DataFrame, cutter: Cutter, length: int) -> DataFrame:
    """Each different segment with its text, ``n`` (how often it occurs) and ``first_id``, the first document's."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, unpack = [], zstandard.ZstdDecompressor().decompress
            for doc_id, text, parts in zip(*(batch.column(i) for i in range(3)), strict=True):
                cut, doc_id = cutter(unpack(text.as_py())), doc_id.as_py()
                rows += [(p["anchor"], p["segment"], p["n"], doc_id, p["windows"],
                          cut(p["start"], p["start"] + p["windows"] + length - 1)) for p in parts.as_py()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             ["anchor", "segment", "n", "first_id", "windows", "text"])

    return _compressed(docs).join(_wanted(once), "doc_id").mapInArrow(
        read, "anchor long, segment long, n long, first_id long, windows long, text binary")


def _compressed(docs: DataFrame) -> DataFrame:
    """Ids and texts, each text compressed by itself, which takes half of what a shuffle would write."""

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(_ZSTD)
        return pa.array([packer.compress(t.as_py() or b"") for t in texts], pa.binary())

    return docs.select(F.col("doc_id").cast("long"), compress(F.col("text").cast("binary")).alias("text"))


def covered(spans: list[dict], n: int) -> np.ndarray:
    """Which of ``n`` symbols lie in any span."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, [s["start"] for s in spans], 1)
    np.add.at(edges, [s["end"] for s in spans], -1)
    return np.cumsum(edges[:-1]) > 0


def without_passages(docs: DataFrame, found: DataFrame, repeated: DataFrame, length: int,
                     rewrite: Callable[[bytes, list[dict]], tuple], kind: str) -> DataFrame:
    """Rewrite every document without the repeated windows of its segments.

    ``repeated`` has ``anchor``, ``segment``, and the first and last repeated window (``low``,
    ``high``), for documents above ``above``. ``rewrite`` gets a text and the spans to
    remove, and returns the fields of ``kind``, which are added to ``doc_id``.
    """
    names = [field.split()[0] for field in kind.split(", ")]
    types = [{"long": pa.int64(), "binary": pa.binary()}[field.split()[1]] for field in kind.split(", ")]
    spans = (found.join(repeated, ["anchor", "segment"]).where("doc_id > above or above is null")
             .select("doc_id", (F.col("start") + F.col("low")).alias("start"),
                     (F.col("start") + F.col("high") + length).alias("end"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    @F.arrow_udf("struct<" + kind.replace(" ", ":").replace(",:", ",") + ">")
    def rewritten(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        unpack = zstandard.ZstdDecompressor().decompress
        rows = [rewrite(unpack(t.as_py()), c.as_py() or []) for t, c in zip(texts, cuts, strict=True)]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                                          if rows else [pa.array([], t) for t in types], names)

    return (_compressed(docs).join(spans, "doc_id", "left").select("doc_id", rewritten("text", "spans").alias("found"))
            .select("doc_id", "found.*"))


def suffix_order(codes: np.ndarray, depth: int, known: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """All places sorted by the ``depth`` symbols that follow, and each place's rank.

    ``codes`` order the first ``known`` symbols. Equal stretches have equal ranks. The length
    compared doubles in each round, and only places that are still alike are sorted again.
    """
    order = np.argsort(codes)
    at, keys, rank = np.arange(len(codes)), codes[order], np.empty(len(codes), np.int64)
    while True:
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        rank[order[at]] = np.maximum.accumulate(np.where(new, at, 0))
        alike = ~(new & np.append(new[1:], True))
        at = at[alike]
        if known >= depth or not len(at):
            return order, rank
        step = min(known, depth - known)
        places = order[at]
        after = np.where(places + step < len(codes), rank[np.minimum(places + step, len(codes) - 1)] + 1, 0)
        keys = rank[places] * (len(codes) + 1) + after
        sort = np.argsort(keys)
        order[at], keys, known = places[sort], keys[sort], known + step
