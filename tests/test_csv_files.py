"""CSV files are split among tasks without breaking records, and read by column name."""

from __future__ import annotations

import csv
import random

import pytest

from mercado.sources.csv_files import read_csv_files
from mercado.sources.schemas import ORDINAL

COLUMNS = ["id", "note", "city"]


@pytest.fixture
def small_splits(spark):
    """Makes Spark part files after some 500 bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, "500")
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


def _rows(n, seed):
    """Made-up notes with line breaks, quotes, commas, blanks and blank lines."""
    rng = random.Random(seed)
    parts = ["ok", '"', "\n", "\r\n", ",", " ", "é☃", "\n\n", "a long remark that fills the line"]
    return [[str(i), "x" + "".join(rng.choices(parts, k=rng.randint(0, 9))) + "x", rng.choice(["", "Rio", " sp "])]
            for i in range(n)]


def _write(path, header, rows, end="\n", quoting=csv.QUOTE_MINIMAL):
    with open(path, "w", encoding="utf-8", newline="") as f:
        writer = csv.writer(f, lineterminator=end, quoting=quoting)
        writer.writerow(header)
        writer.writerows([[row[COLUMNS.index(c)] if c in COLUMNS else "more" for c in header] for row in rows])


def _read(spark, path):
    found = read_csv_files(spark, str(path), COLUMNS)
    return found, [[r.id, r.note, r.city or ""] for r in found.orderBy(ORDINAL).collect()]


def test_one_quoted_file_is_read_by_many_tasks(spark, small_splits, tmp_path):
    rows = _rows(800, 1)
    _write(tmp_path / "a.csv", COLUMNS, rows)
    found, got = _read(spark, tmp_path)
    assert got == rows
    assert found.select(f"{ORDINAL}.block").distinct().count() > 20


def test_files_may_order_their_columns_differently(spark, small_splits, tmp_path):
    parts = [_rows(60, seed) for seed in range(3)]
    _write(tmp_path / "a.csv", COLUMNS, parts[0], end="\r\n")
    _write(tmp_path / "b.csv", ["city", "extra", "note", "id"], parts[1], quoting=csv.QUOTE_ALL)
    _write(tmp_path / "c.csv", ["note", "id", "city"], parts[2])
    assert _read(spark, tmp_path)[1] == sum(parts, [])


def test_files_without_line_breaks_are_not_exchanged(spark, tmp_path):
    _write(tmp_path / "a.csv", COLUMNS, [["1", 'say ""', "x"], ["2", "a,b", ""]])
    found, got = _read(spark, tmp_path)
    assert got == [["1", 'say ""', "x"], ["2", "a,b", ""]]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("text", ['1,"open,x\n', "1,a\n", "1,a,x,more\n"])
def test_malformed_files_fail(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text("id,note,city\n" + text)
    with pytest.raises(Exception):
        _read(spark, tmp_path)


def test_missing_column_empty_file_and_header_alone(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note\n1,a\n")
    with pytest.raises(ValueError, match="city"):
        _read(spark, tmp_path)
    (tmp_path / "a.csv").write_text("")
    assert _read(spark, tmp_path)[1] == []
    (tmp_path / "a.csv").write_text("\ufeffid,note,city\r\n", encoding="utf-8")
    assert _read(spark, tmp_path)[1] == []
