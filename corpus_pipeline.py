"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents that the one before it kept and the folder of
the source tables. Its result is written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm import decontaminate, language, packing, secrets, simhash
from mercado.llm.common import read
from mercado.llm.queries import word_tokenizer
from mercado.session import fresh_work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language of documents whose ``lang`` is null, and reject those that cannot have one.

    Those are null texts and texts without a letter. A corpus without labels teaches no
    profiles; then only the letters are looked for, and ``lang`` stays as it is.
    """
    profiles = language.learn_profiles(docs.where(F.col("lang") != language.UNKNOWN))
    if not profiles:
        return docs.where(language.has_letter(F.col("text")))
    # The document's columns stay within one, so that none of them can clash with ours.
    found = docs.select(F.struct(*docs.columns).alias("doc"), language.identify(F.col("text"), profiles).alias("found"))
    lang = F.coalesce("doc.lang", "found.lang_pred").alias("lang")
    return found.where(F.col("found.lang_pred") != language.UNKNOWN).select(*[
        lang if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences: one row for each piece, with its ids."""
    return packing.pack(packing.token_pieces(docs, word_tokenizer()))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs, folder = read(spark, sf_dir, "documents"), fresh_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
