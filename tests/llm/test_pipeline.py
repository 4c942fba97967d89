"""The corpus pipeline on invented documents, with columns named like its stages' own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mercado.llm.common import sample_by_hash

OWN_NAMES = ["doc", "found", "secrets", "masked", "words", "fingerprint", "component_id", "items", "n_hit", "position"]
LANGS = {"xx": "ka mo ti ra", "yy": "zul wep qor fim"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents of two made-up languages: copies, a benchmark passage, a secret, and odd rows."""
    rng, rows = random.Random(8), []
    words = {lang: ["".join(rng.choices(parts.split(), k=rng.randint(1, 3))) for _ in range(120)] for lang, parts in LANGS.items()}

    def text(lang, n=80):
        return " ".join(rng.choices(words[lang], k=n))
    passage = text("xx", 14)
    for i in range(60):
        lang = "xx" if i % 2 else "yy"
        key = "".join(rng.choices("0123456789abcdef", k=40))  # opens nothing
        rows.append((i, text(lang) + (f' token = "{key}" and 41111111{i:08d} more' if i % 3 == 0 else ""), lang))
    rows += [(100, text("yy"), None), (101, rows[0][1], "yy"), (102, text("xx", 30) + " " + passage + " " + text("xx", 30), "xx"),
             (103, None, "xx"), (104, "12 34", None), (105, "", None)]
    docs = spark.createDataFrame([(i, t, lang, "src", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    path = tmp_path_factory.mktemp("corpus")
    docs.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in OWN_NAMES]).write.parquet(
        str(path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_stages_keep_all_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {"language_id": {103, 104, 105}, "near_duplicates": {101}, "decontamination": {102}, "secret_scan": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id: r for r in docs.collect()}
        after = stage(spark, docs, folder)
        assert after.schema.names == docs.schema.names
        docs = spark.createDataFrame(after.collect(), after.schema)
        kept = {r.doc_id: r for r in docs.collect()}
        assert set(before) - set(kept) == gone[name]
        assert all(r[c] == f"{c}{i}" for i, r in kept.items() for c in OWN_NAMES)
    assert kept[100].lang == "yy"  # was not known
    assert all("[secret]" in kept[i].text and kept[i].n_chars == len(kept[i].text) for i in range(0, 60, 3))


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {*range(60), 100}


def test_samples_are_bounded_and_whole_if_small(spark):
    rows = spark.range(5000).repartition(4)
    sample = sample_by_hash(rows, 300, "id")
    assert sample.count() == 300 and sample.distinct().count() == 300
    assert sample_by_hash(rows, 6000, "id").count() == 5000
    assert sample_by_hash(rows.limit(0), 5, "id").isEmpty()
