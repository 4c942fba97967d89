"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.session import fresh_work_dir

BLOCK = 1 << 20
_SPACE = {bytes: re.compile(rb"[\x20\x09-\x0D]"), str: re.compile(r"[\x20\x09-\x0D]")}


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under the session's shared work folder and read it back.

    It cuts the lineage: a lost executor costs no recomputation of what is stored.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_by_hash(rows: DataFrame, most: int, *columns: str) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of ``columns``.

    The number of rows gives a limit that few more hashes than needed lie below, so tasks send
    on hardly more rows than the sample has.
    """
    key = F.xxhash64(*columns)
    limit = 5 * most * (1 << 64) // (4 * max(1, rows.count())) - (1 << 63)
    near = rows.where(key < limit) if limit < 1 << 63 else rows
    return near.orderBy(key, *columns).limit(most)


def blocks(text: str | bytes, size: int = BLOCK) -> Iterator[str | bytes]:
    """A text in pieces of about ``size``, cut only at white space, so that no word is split."""
    start = 0
    while start < len(text):
        cut = _SPACE[type(text)].search(text, start + size)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end
