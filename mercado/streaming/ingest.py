"""Structured Streaming ingest and running aggregates over arriving table files.

Raw tables arrive as Parquet files in a landing folder. Each job reads them as
a file stream with the declared schema, removes repeated copies with
``dropDuplicates`` on the table's key (state kept in the checkpoint, so a copy
arriving much later is still recognised), and writes through a checkpointed
sink, so a stop and restart neither loses nor repeats a file.

No watermark is used: the jobs promise to keep late rows however late, so the
deduplication and aggregation state is never evicted. The RocksDB state store
keeps that state on local disk and in the checkpoint rather than on the JVM
heap.

Keyed tables use the append-only file sink (exactly-once through its commit
log). Aggregates use ``foreachBatch`` to append each micro-batch's changed
groups, tagged with the batch id, to a change log; readers take the latest
value per group. Nothing is ever deleted, and a replayed batch writes rows
identical to its first attempt.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercado.functions.expressions import month_key
from mercado.session import apply_session_conf
from mercado.sources.schemas import SCHEMAS
from mercado.sources.tables import typed_columns

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    apply_session_conf(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def read_table_stream(spark: SparkSession, landing: str, table: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one raw table with its declared schema, typed by column name.

    A batch takes all files that wait, or at most ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(landing)
    return raw.select(*typed_columns(raw, table))


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(str(error))
    return query


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)


def ingest_keyed_stream(spark: SparkSession, landing: str, table: str, keys: list[str],
                        out_dir: str, checkpoint: str, available_now: bool = True,
                        interval: str = "1 minute", files_per_batch: int | None = None
                        ) -> StreamingQuery:
    """Keep a typed table with one row per key from a landing folder of files.

    Repeated copies of a key are dropped (the first arrival is kept); the
    output is an append-only Parquet table whose commit log makes the result
    exactly-once across restarts. A batch takes all files that wait, or at most
    ``files_per_batch`` of them.
    """
    _prepare(spark)
    rows = read_table_stream(spark, landing, table, files_per_batch).dropDuplicates(keys)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    return _run(_trigger(writer, available_now, interval).start(), available_now)


def stream_order_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> DataFrame:
    """Orders keyed by ``order_id`` from a landing folder; returns the table so far."""
    ingest_keyed_stream(spark, landing, "shop_orders", ["order_id"], out_dir, checkpoint,
                        available_now)
    return spark.read.parquet(out_dir)


def stream_review_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> DataFrame:
    """Reviews keyed by (``review_id``, ``order_id``); text is kept byte for byte."""
    ingest_keyed_stream(spark, landing, "order_reviews", ["review_id", "order_id"], out_dir,
                        checkpoint, available_now)
    return spark.read.parquet(out_dir)


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(path)
    return write


def latest_values(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Current state from a change log: the row with the highest ``batch_id`` per key."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    return (changes.groupBy(*keys)
            .agg(*[F.max_by(c, "batch_id").alias(c) for c in values]))


def _aggregate_stream(spark: SparkSession, rows: DataFrame, changes: str, checkpoint: str,
                      available_now: bool, interval: str) -> StreamingQuery:
    writer = (rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_append_changes(changes)))
    return _run(_trigger(writer, available_now, interval).start(), available_now)


def stream_monthly_order_volume(spark: SparkSession, landing: str, out_dir: str,
                                checkpoint: str, available_now: bool = True,
                                interval: str = "1 minute") -> DataFrame:
    """Distinct orders per purchase month, kept current as orders arrive.

    Returns ``month, order_count`` as of the last processed batch.
    """
    _prepare(spark)
    counts = (read_table_stream(spark, landing, "shop_orders")
              .dropDuplicates(["order_id"])
              .groupBy(month_key("order_purchase_timestamp").alias("month"))
              .agg(F.count(F.lit(1)).alias("order_count")))
    changes = os.path.join(out_dir, "changes")
    _aggregate_stream(spark, counts, changes, checkpoint, available_now, interval)
    return latest_values(spark.read.parquet(changes), ["month"]).select("month", "order_count")


def stream_daily_bad_review_rate(spark: SparkSession, landing: str, out_dir: str,
                                 checkpoint: str, available_now: bool = True,
                                 interval: str = "1 minute") -> DataFrame:
    """Distinct reviews and bad-review share per creation day, kept current.

    Returns ``day, n_reviews, bad_review_rate``; a null score is not bad.
    """
    _prepare(spark)
    bad = F.coalesce(F.col("review_score") <= 2, F.lit(False)).cast("bigint")
    counts = (read_table_stream(spark, landing, "order_reviews")
              .dropDuplicates(["review_id", "order_id"])
              .groupBy(F.to_date("review_creation_date").alias("day"))
              .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum(bad).alias("n_bad")))
    changes = os.path.join(out_dir, "changes")
    _aggregate_stream(spark, counts, changes, checkpoint, available_now, interval)
    return (latest_values(spark.read.parquet(changes), ["day"])
            .select("day", "n_reviews", (F.col("n_bad") / F.col("n_reviews"))
                    .alias("bad_review_rate")))
