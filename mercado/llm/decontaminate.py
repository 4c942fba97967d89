"""Benchmark passages in training documents, found through a positional inverted index.

The index stores where the documents hold the rarest terms of the benchmark's phrases,
with the words around them. A phrase is looked up by its rarest terms: their position
lists, each moved by the term's place in the phrase, are intersected.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.llm.common import stored

WINDOW_WORDS = 10
RAREST = 2  # terms by which a phrase is looked up
BLOCK_TERMS = 200_000  # terms, or phrases to look up, sent to every task at once: 10 to 40 MB
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAPS), "")


def _plain(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case: the form that must match."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def phrases(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every run of ``window`` words of each item, space-joined, as ``phrase`` with its ``item_id``.

    An item of fewer words is one phrase; one without words has none.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))))
    return (items.select("item_id", "words", starts.alias("start"))
            .select("item_id", _plain(F.concat_ws(" ", F.slice("words", F.col("start"), F.lit(window)))).alias("phrase"))
            .distinct())


def _in_blocks(terms: DataFrame) -> Iterator[DataFrame]:
    """Rows with a ``term`` in parts that are small enough to send to every task."""
    parts = max(1, -(-terms.count() // BLOCK_TERMS))
    for i in range(parts):
        yield F.broadcast(terms.where(F.pmod(F.xxhash64("term"), F.lit(parts)) == i))


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for more in frames[1:]:
        whole = whole.unionByName(more)
    return whole


def rarest_terms(phrase_list: DataFrame, docs: DataFrame, rarest: int = RAREST) -> DataFrame:
    """The terms of each phrase that are least frequent in ``docs``, with their places in it.

    Returns ``phrase``, ``length``, ``term`` (wholly in lower case) and ``place``. A phrase
    with a term that no document has cannot occur and is left out.
    """
    split = phrase_list.select("phrase").distinct().select("phrase", F.split("phrase", " ").alias("words"))
    placed = split.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("place", "word")).withColumn(
        "term", F.lower("word")).drop("word")
    terms = stored(placed.select("term").distinct(), "terms")
    seen = docs.select(F.explode(words(F.col("text"))).alias("word")).select(F.lower("word").alias("term"))
    counts = _union([seen.join(part, "term").groupBy("term").agg(F.count("*").alias("n"))
                     for part in _in_blocks(terms)])
    of_phrase = Window.partitionBy("phrase")
    return (placed.join(counts, "term")
            .withColumn("rank", F.row_number().over(of_phrase.orderBy("n", "place")))
            .withColumn("known", F.count("*").over(of_phrase))
            .where((F.col("known") == F.col("length")) & (F.col("rank") <= rarest))
            .select("phrase", "length", "term", "place"))


def positional_index(docs: DataFrame, terms: DataFrame, reach: int = WINDOW_WORDS) -> DataFrame:
    """Store each position of the given ``term`` values in whole documents.

    Returns ``term``, ``doc_id``, ``position`` (from 0) and ``around``, the words from
    ``first`` on, at most ``reach`` to either side.
    """
    tokens = docs.select("doc_id", words(F.col("text")).alias("words")).select(
        "doc_id", "words", F.posexplode("words").alias("position", "word")).withColumn("term", F.lower("word"))
    first = F.greatest(F.col("position") - reach + 1, F.lit(0))
    postings = [tokens.join(part, "term").select(
        "term", "doc_id", "position", first.alias("first"),
        F.slice("words", first + 1, F.lit(2 * reach - 1)).alias("around"))
        for part in _in_blocks(stored(terms.select("term").distinct(), "terms"))]
    return stored(_union(postings), "positional_index")


def find_phrases(index: DataFrame, looked_up: DataFrame, slack: int = 0) -> DataFrame:
    """Where documents hold phrases: ``doc_id``, ``phrase``, ``length``, ``start``, ``exact``.

    ``looked_up`` comes from :func:`rarest_terms`. With ``slack`` 0 only exact matches are
    returned. Otherwise also places where all looked-up terms stand within two ``slack``
    of their places in the phrase; one place may then be reported twice. Each match costs
    a row for each looked-up term, never a row for a pair of positions. If only exact matches
    count, positions among other words leave their lists before these are intersected.
    """
    start = F.col("position") - F.col("place")
    text = _plain(F.concat_ws(" ", F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1,
                                           F.col("length"))))
    near = F.floor(F.col("start") / slack) if slack else F.col("start")
    lists = _union([index.join(part, "term").select(
        "doc_id", "phrase", "length", "place", start.alias("start"),
        ((text == F.col("phrase")) & (start >= 0)).alias("exact")) for part in _in_blocks(looked_up)])
    found = lists.where(F.lit(slack > 0) | F.col("exact")).withColumn("near", F.explode(
        F.array(near, near - 1) if slack else F.array(near)))
    wanted = F.least(F.col("length"), F.lit(looked_up.groupBy("phrase").count()
                                            .agg(F.coalesce(F.max("count"), F.lit(1))).first()[0]))
    met = (found.groupBy("doc_id", "phrase", "length", "near")
           .agg(F.count_distinct("place").alias("terms"), F.max("exact").alias("exact"),
                F.coalesce(F.min(F.when(F.col("exact"), F.col("start"))), F.min("start")).alias("start"))
           .where(F.col("terms") == wanted))
    return met.select("doc_id", "phrase", "length", "start", "exact")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document stands in the benchmark, for every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurring phrase) and
    ``items``, the sorted ids of the items whose phrases occur, as strings. Null texts have
    no words, and an empty benchmark contaminates nothing. Rows that share an id share
    their hits; a row without an id has none.
    """
    listed = stored(phrases(benchmark, window), "phrases")
    looked_up = stored(rarest_terms(listed, docs), "looked_up")
    hits = stored(find_phrases(positional_index(docs, looked_up, window), looked_up), "hits")
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))), F.lit(0))
    covered = (hits.select("doc_id", fresh.alias("fresh")).groupBy("doc_id")
               .agg(F.sum("fresh").cast("long").alias("n_hit")))
    items = (hits.select("doc_id", "phrase").distinct().join(listed, "phrase")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    n_words = F.size(words(F.col("text"))).cast("long")
    return (docs.select("doc_id", n_words.alias("n_words")).join(covered.join(items, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Keep the documents, with all columns, that hold no phrase of the benchmark."""
    leaked = contamination(docs, benchmark, window).where("n_hit > 0").select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
