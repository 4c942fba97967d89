"""Exact deduplication by Grace hashing.

Texts are partitioned by a hash until the different ones of a bucket fit a hash table that
compares complete texts. What a full table cannot take is partitioned again by another hash.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.common import stored
from mercado.session import fresh_work_dir

TABLE_BYTES = 128 << 20  # different texts that a table holds
FAN_OUT = 2_000  # buckets made in one exchange
_SPACE = b" \t\n\v\f\r"


def _entries(docs: DataFrame, table_bytes: int) -> DataFrame:
    """Give each row an ``entry``: the ``row`` of the first equal text that its task has seen.

    Only that row goes on with its text, without white space, so a task's copies are not
    exchanged. A full table starts anew.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = {}, 0
        for batch in batches:
            entries, digests, texts = [], [], []
            for row, value in zip(batch.column(0).to_pylist(), batch.column(3), strict=True):
                text = value.as_py().translate(None, _SPACE)
                if held > table_bytes:
                    table, held = {}, 0
                entry = table.setdefault(text, row)
                new = entry == row
                held += len(text) if new else 0
                entries.append(entry)
                digests.append(hashlib.sha256(text).digest() if new else None)
                texts.append(text if new else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(entries, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(texts, pa.binary())], ["row", "doc_id", "n_chars", "entry", "digest", "text"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.length(text).cast("long").alias("n_chars"), text.cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(rows.mapInArrow(combine, f"row long, doc_id {kind}, n_chars long, entry long, "
                                           "digest binary, text binary"), "entries")


def _settle(entries: DataFrame, buckets: int, level: int, table_bytes: int) -> DataFrame:
    """Give each entry of a bucket a ``home``: the first entry there with the same text.

    A full table still answers for the texts that it has. Others keep their text and get no
    home, and so do all their copies.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = {}, 0
        for batch in batches:
            homes, left = [], []
            for entry, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = value.as_py()
                home = table.get(text)
                if home is None and (not table or held + len(text) <= table_bytes):
                    home = table[text] = entry
                    held += len(text)
                homes.append(home)
                left.append(text if home is None else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(homes, pa.int64()), pa.array(left, pa.binary())],
                                             ["entry", "home", "text"])

    bucket = F.xxhash64("text", F.lit(level))
    return stored(entries.repartition(buckets, bucket).mapInArrow(fill, "entry long, home long, text binary"), "homes")


def _spill(entries: DataFrame, parts: int, level: int, tasks: int) -> Iterator[DataFrame]:
    """Write entries to spill files by a hash of their text, and return them part by part."""
    folder = fresh_work_dir(entries.sparkSession, "spill")
    part = F.pmod(F.xxhash64("text", F.lit(level)), F.lit(parts))
    writer = F.pmod("entry", F.lit(-(-tasks // parts)))  # several tasks write each part
    (entries.withColumn("part", part).repartition(tasks, "part", writer)
     .write.partitionBy("part").parquet(folder))
    files = entries.sparkSession.read.parquet(folder)
    for i in range(parts):
        yield files.where(F.col("part") == i).drop("part")


def _homes(entries: DataFrame, table_bytes: int, fan_out: int, level: int = 0,
           whole: float = math.inf) -> Iterator[DataFrame]:
    """Tables that together map each ``entry`` to the ``home`` of its text.

    Each level has its own hash. If one exchange cannot make enough buckets, the entries are
    first parted into spill files, and each part is settled by itself. A part with over half
    the bytes of the ``whole`` is mostly copies of one text, which a table settles at once.
    """
    size = entries.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    if size is None:
        return
    buckets = -(-2 * size // table_bytes)  # half full on average
    if buckets > fan_out and 2 * size <= whole:
        for part in _spill(entries, min(fan_out, -(-buckets // fan_out)), level, fan_out):
            yield from _homes(part, table_bytes, fan_out, level + 1, size)
        return
    settled = _settle(entries, min(buckets, fan_out), level, table_bytes)
    yield settled.where("home is not null").select("entry", "home")
    yield from _homes(settled.where("home is null").select("entry", "text"), table_bytes, fan_out, level + 1)


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """Group rows whose texts are equal but for blanks, tabs and line ends.

    Returns ``doc_id``, ``keep_id`` (of the row that stays: the one with the most characters
    in its whole text, then the smallest id), ``group_size``, ``kept`` and ``digest``, the
    SHA-256 of the text without white space, for every row. Null texts count as empty, and all
    empty ones are equal. One row of each group is ``kept``, even if ids repeat; missing ids
    come last. An empty table gives an empty result.
    """
    rows = _entries(docs, table_bytes)
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    members = rows.groupBy("entry").agg(F.min(best).alias("best"), F.count("*").alias("n"), F.max("digest").alias("digest"))
    homes = rows.where("false").select("entry", F.col("entry").alias("home"))
    for found in _homes(rows.where("text is not null").select("entry", "text"), table_bytes, fan_out):
        homes = homes.unionByName(found)
    homes = stored(members.join(homes, "entry"), "members")
    groups = homes.groupBy("home").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
    answers = homes.select("entry", "home", "digest").join(groups, "home").drop("home")
    return rows.select("row", "doc_id", "entry").join(answers, "entry").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
        "digest")
