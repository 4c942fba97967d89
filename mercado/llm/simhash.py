"""Near duplicates by SimHash, found by meeting in the middle.

Two 64-bit fingerprints that differ in at most ``2k`` bits share a value within ``k``
bits of both. So every distinct fingerprint emits all values within ``k`` bits, and
fingerprints that emit the same value are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.llm.common import blocks, stored
from mercado.llm.components import connected_components

SEED = 42
_ROWS = 255  # rows whose bits can be summed in a byte


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    padded = np.zeros(-(-len(hashes) // _ROWS) * _ROWS, np.uint64)
    padded[: len(hashes)] = hashes
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.reshape(-1, _ROWS, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The unsigned fingerprint of a text's word shingles; 0 for a text without words.

    Letters A-Z are lower-cased and words are parted by ASCII white space. A text of
    fewer words than a shingle is one shingle.
    """
    total, n, tail = np.zeros(64, np.int64), 0, []
    for block in blocks((text or b"").lower()):
        words = tail + block.split()
        count = len(words) - shingle_words + 1
        if count > 0:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
            total += _bit_counts(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)),
                                             np.uint64, count))
            n += count
        tail = words[max(0, count):]
    if not n and tail:
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED)
    return int(np.packbits(total * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.arrow_udf("long")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch], np.uint64)
            yield pa.array(values.view(np.int64))

    return of(text.cast("binary"))


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct values of ``fingerprint`` within ``max_bits``.

    ``max_bits`` must be even: all that meet at one value are then within ``max_bits`` of
    each other, so linking each to the smallest of them loses no connection and emits no
    pairs within a group. A value is met by at most as many fingerprints as it has
    neighbours (65 for two bits), whatever the data.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = [sum(1 << i for i in bits) for k in range(max_bits // 2 + 1)
             for bits in combinations(range(64), k)]
    signed = [int(np.uint64(m).view(np.int64)) for m in masks]
    flips = F.array(*(F.lit(m).cast("long") for m in signed))
    met = (prints.select("fingerprint", F.explode(flips).alias("flip"))
           .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")))
    least = F.min("fingerprint").over(Window.partitionBy("value"))
    return (met.select(F.col("fingerprint").alias("a"), least.alias("b")).where("a <> b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``, the smallest
    ``doc_id`` of the group, for every row of ``docs`` (``doc_id``, ``text``; other columns
    are ignored). Null, empty and blank texts have fingerprint 0 and form groups like any
    other. Rows with a null id take part, but never name a group.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words)
                                .alias("fingerprint")), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_fingerprints(first, max_bits))
    rooted = stored(first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "first_id",
                            F.coalesce("root", "fingerprint").alias("root")), "rooted")
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    All columns are kept. Rows that repeat one id stand or fall together, and rows
    without an id stay.
    """
    surplus = (near_duplicates(docs, shingle_words, max_bits)
               .where("doc_id <> component_id").select("doc_id").distinct())
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
