"""Import of CSV exports with line breaks, quotes and markers in their fields; the rows are made up for the test."""

import csv
import random

import pytest

from churnwise.plans.preparation import import_customer_csv
from churnwise.sources.records import csv_records, read_csv_text
from churnwise.sources.schemas import CHURN_SCORING, CHURN_TRAINING
from churnwise.sources.tables import read_csv_table, read_table

PARTS = ['"', '""', ",", "\n", "\r\n", "\r", "\\", '\\"', " ", "é", "中", "text", "\n\n", "'", ";", "\t", "NA", "0"]


def write_export(path, names, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows([names, *rows])


@pytest.fixture
def small_blocks(spark):
    """Files are cut into blocks of a few dozen bytes, many of them inside a field."""
    keys = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}
    for key, value in keys.items():
        spark.conf.set(key, value)
    yield
    for key in keys:
        spark.conf.unset(key)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_fields_come_back_byte_for_byte_from_any_block(spark, tmp_path, small_blocks, end):
    draw = random.Random(4)
    field = lambda: "".join(draw.choices(PARTS, k=draw.randint(0, 6)))
    rows = [[str(i), field(), field()] for i in range(60)] + [["60", "x\n" * 150, "long"], ["61", 'y"\n"' * 60, ""], ["62", "", "end"]]
    (tmp_path / "export").mkdir()
    write_export(tmp_path / "export" / "a.csv", ["id", "first one", "b"], rows[:30], end)
    write_export(tmp_path / "export" / "b.csv", ["id", "first one", "b"], rows[30:], end)
    got = read_csv_text(spark, str(tmp_path / "export")).collect()
    assert sorted([tuple(x or "" for x in r) for r in got]) == sorted(map(tuple, rows))
    assert csv_records(spark, str(tmp_path / "export")).where("is_first").count() == 2


def test_markers_become_null_and_numbers_keep_their_value(spark, tmp_path):
    write_export(tmp_path / "t.csv", ["n", "x", "s"], [["9007199254740993", "0.1", " NA"], ["NA", "NaN", "null"], ["", "-1e-300", ""], ["7", "n/a", "a\nb"]])
    got = [tuple(r) for r in read_csv_table(spark, str(tmp_path / "t.csv")).collect()]
    assert sorted(got, key=str) == sorted([(9007199254740993, 0.1, " NA"), (None, None, None), (None, -1e-300, None), (7, None, "a\nb")], key=str)


def test_customers_are_stored_as_typed_tables_or_not_at_all(spark, tmp_path):
    names = CHURN_TRAINING.fieldNames()
    row = {"customer_id": "5", "gender": " Male", "occupation": 'clerk,\n"night"', "churn": "1", "annual_income": "1234.5"}
    write_export(tmp_path / "churn_training.csv", names, [[row.get(n, "") for n in names]] * 2)
    with pytest.raises(Exception, match="churn_scoring"):
        import_customer_csv(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    names = CHURN_SCORING.fieldNames()
    write_export(tmp_path / "churn_scoring.csv", names[::-1], [[row.get(n, "") for n in names[::-1]]])
    got = import_customer_csv(spark, str(tmp_path), str(tmp_path / "out"))
    assert [(r.dataset, r.customer_id, r.gender, r.occupation, r.annual_income, r.churn) for r in got.orderBy("dataset").collect()] == [
        ("score", 5, " Male", 'clerk,\n"night"', 1234.5, None)] + [("train", 5, " Male", 'clerk,\n"night"', 1234.5, 1)] * 2
    assert read_table(spark, str(tmp_path / "out"), "churn_training").count() == 2
