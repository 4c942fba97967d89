"""The corpus operators applied to a folder of tables: one function for each result.

Each takes a session and the folder that holds ``documents.parquet`` (or the table it
names) and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm import (
    decontaminate,
    fm_index,
    grace_dedup,
    language,
    main_text,
    order_minhash,
    packing,
    ranked_search,
    secrets,
    sharding,
    simhash,
    suffix_levels,
    token_alignment,
)
from mercado.llm.common import read

SHARDS = 24


def _hex(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(read(spark, source_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", _hex(F.col("fingerprint")))


def held_out(doc_id: Column) -> Column:
    """Every fourth document, by a checksum of its id: never used to learn profiles."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by profiles of those that are not held out."""
    docs = read(spark, source_dir, "documents")
    profiles = language.learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       language.identify(F.col("text"), profiles).alias("found")).select(
                           "doc_id", "held_out", "found.*")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    return tokenizer_file("word_bpe_49k.json")


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = packing.token_pieces(read(spark, source_dir, "documents"), word_tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    placed = sharding.assign_shards(read(spark, source_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document is text of the benchmark, and of which items."""
    found = decontaminate.contamination(read(spark, source_dir, "documents"),
                                        read(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every candidate secret in the documents; its value is shown only as a digest."""
    found = secrets.find_secrets(read(spark, source_dir, "documents"))
    return found.select("doc_id", "position", F.sha2("value", 256).alias("value_sha256"),
                        F.length("value").alias("n_chars"), "path", "score", "is_secret")


def edit_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, with how alike they are."""
    found = order_minhash.edit_sensitivity(read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        order_minhash.as_text(F.col("fingerprint")).alias("fingerprint"),
                        order_minhash.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
                        "near_edited", "near_next")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = read(spark, source_dir, "pages")
    text = main_text.main_text(F.col("html"), main_text.learn_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def novel_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without 50-word passages of earlier ones."""
    found = fm_index.drop_repeated_passages(read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur more than once."""
    found = suffix_levels.drop_repeated_strings(read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each document's tokens align in a byte-level and a piece vocabulary."""
    return token_alignment.align_documents(read(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                           tokenizer_file("piece_bpe_32k.model"))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of them stays."""
    found = grace_dedup.exact_duplicates(read(spark, source_dir, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.best_documents(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
