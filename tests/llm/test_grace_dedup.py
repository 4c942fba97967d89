"""Exact deduplication against a comparison of all texts, made up here."""

import hashlib
import random
import re

from mercado.llm.grace_dedup import exact_duplicates


def _expected(rows):
    """The row numbers that stay, by the text without white space."""
    groups = {}
    for i, (doc_id, text) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, i))
    return groups


def _check(spark, rows, **sizes):
    docs = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in rows],
                                 "doc_id long, text string, row int, entry string, digest string").repartition(3).cache()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = sorted(map(repr, (tuple(r) for r in exact_duplicates(docs, **sizes).collect())))
    expected = []
    for key, members in _expected(rows).items():
        best = min(members)
        keep = rows[best[3]][0]
        for member in members:
            expected.append((rows[member[3]][0], keep, len(members), member is best,
                             hashlib.sha256(key.encode()).digest()))
    assert found == sorted(map(repr, expected))


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab \n\té☃", k=rng.randint(0, 6))) for _ in range(300)] + ["z" * 2_000_000, "z" * 2_000_000 + "\n"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000, None), (1001, ""), (1002, " "), (None, "ab"), (None, None)]
    _check(spark, rows)


def test_small_tables_spill_and_part_again(spark):
    rng = random.Random(9)
    texts = [str(rng.randint(0, 60)) * rng.randint(1, 3) for _ in range(400)] + ["one text in a third of all rows"] * 200
    _check(spark, list(enumerate(texts)), table_bytes=300, fan_out=3)


def test_repeated_rows_keep_one(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "ab")], "doc_id int, text string")
    found = exact_duplicates(docs).collect()
    assert [r.keep_id for r in found] == [1, 1, 1] and sum(r.kept for r in found) == 1
    assert exact_duplicates(docs.where("false")).collect() == []
