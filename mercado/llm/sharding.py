"""Sharding into parts of nearly equal size by histogram sort.

Documents have a key that keeps equal texts side by side. Candidate boundaries are probed
by counting the exact bytes below them in every partition, and refined until each lies
within a tolerance of its target. Only then are the rows exchanged, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.llm.common import stored

LOW, HIGH = -(1 << 63), (1 << 63) - 1
PROBES = 200  # candidates for each boundary in a round
BLOCK_ROWS = 200_000  # rows that are numbered in one task


def byte_size(text: Column) -> Column:
    """What a document takes: its UTF-8 bytes and 8 for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def sort_key(doc_id: Column, text: Column) -> Column:
    """Half text hash, half id hash: equal texts are neighbours, yet many copies can be parted."""
    of_text = F.xxhash64(F.coalesce(text, F.lit("")))
    return of_text.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit((1 << 32) - 1)))


def _below(rows: DataFrame, probes: list[int]) -> list[tuple[int, int, int]]:
    """Each sorted probe with the exact bytes and rows whose key lies below it."""
    bounds = np.array(probes, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, found = np.zeros(len(bounds) + 1, np.int64), np.zeros(len(bounds) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(bounds, batch.column(0).to_numpy(), "right")
            np.add.at(sizes, at, batch.column(1).to_numpy())
            found += np.bincount(at, minlength=len(found))
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sizes[at]), pa.array(found[at])],
                                         ["at", "size", "n"])

    sums = np.zeros((len(bounds) + 1, 2), np.int64)
    for row in (rows.select("key", "size").mapInArrow(count, "at long, size long, n long")
                .groupBy("at").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).collect()):
        sums[row["at"]] = row["size"], row["n"]
    return [(k, *below) for k, below in zip(probes, sums.cumsum(axis=0).tolist(), strict=False)]


def find_splitters(rows: DataFrame, shards: int, tolerance: float = 0.0005) -> list[int]:
    """The ``shards - 1`` keys that part ``rows`` (``key``, ``size``) into equal bytes.

    Each is within ``tolerance`` of a shard of its target, or as near as whole rows allow.
    A round reads only keys and sizes and returns two sums for each probe. Boundaries are
    first sought between different texts, and within copies of one text only if needed.
    """
    size, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    slack = size / shards * tolerance
    targets = [size * i / shards for i in range(1, shards)]
    spans = [((LOW, 0, 0), (HIGH, size, n))] * len(targets)  # keys with the bytes and rows below them

    def probes_of(low: int, high: int) -> list[int]:
        step = max(1, (high - low) // (PROBES + 1))
        keys = range(low + step, high, step)
        return [k >> 32 << 32 if step > 1 << 32 else k for k in keys]

    def is_open(target: float, low: tuple, high: tuple) -> bool:
        near = min(target - low[1], high[1] - target) <= slack
        return not near and high[0] - low[0] > 1 and high[2] - low[2] > 1

    while todo := [i for i, target in enumerate(targets) if is_open(target, *spans[i])]:
        probes = sorted({k for i in todo for k in probes_of(spans[i][0][0], spans[i][1][0])})
        known = _below(rows, probes)
        for i in todo:
            low, high = spans[i]
            inner = [x for x in known if low[0] < x[0] < high[0]]
            spans[i] = (max((x for x in inner if x[1] <= targets[i]), default=low),
                        min((x for x in inner if x[1] > targets[i]), default=high))
    return sorted(low[0] if target - low[1] <= high[1] - target else high[0]
                  for target, (low, high) in zip(targets, spans, strict=True))


def shard_of(key: Column, splitters: list[int]) -> Column:
    """The number of boundaries at or below a key."""
    return sum((F.when(key >= s, 1).otherwise(0) for s in splitters), F.lit(0)).cast("int")


def assign_shards(docs: DataFrame, shards: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give every row a shard, with nearly equal bytes in each, and a place in it.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``key``, ``shard`` and ``slot``, gapless
    from 0 in each shard. Null texts count as empty. Copies of a text share a shard unless
    a boundary must part them. Shards are numbered in blocks of about ``block_rows`` rows,
    so none is gathered in one task. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", byte_size(text).alias("size"), F.crc32(text.cast("binary"))
                              .alias("text_crc32"), sort_key(F.col("doc_id"), text).alias("key")), "sizes")
    parts = max(1, -(-rows.count() // (shards * block_rows)))
    shard = shard_of(F.col("key"), find_splitters(rows, shards))
    rows = stored(rows.select("*", shard.alias("shard"),
                              F.pmod(F.xxhash64("doc_id", "key"), F.lit(parts)).alias("part")), "sharded")
    sizes = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("part")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "doc_id"))
    return (rows.withColumn("place", place)
            .join(sizes.select("shard", "part", before.alias("before")), ["shard", "part"])
            .withColumn("slot", (F.col("before") + F.col("place") - 1).cast("long"))
            .drop("part", "place", "before"))


def write_shards(docs: DataFrame, path: str, splitters: list[int]) -> None:
    """Write whole documents into one folder a shard, after a single exchange."""
    key = sort_key(F.col("doc_id"), F.col("text"))
    (docs.withColumn("shard", shard_of(key, splitters))
     .repartitionByRange("shard", key).write.partitionBy("shard").parquet(path))
