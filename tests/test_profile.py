"""Column profiles on hand-worked rows and against one SQL statement per column."""

import decimal
import re

import duckdb
from pyspark.sql import functions as F

from starwright.plans.folder_jobs import source_profile_job
from starwright.plans.profile import source_profile
from tests.conftest import data_dir


def test_profile_of_hand_worked_rows(spark):
    rows = [("b ", decimal.Decimal("2.90"), 10, 0.0, ["a, b"], True, None), ("B", decimal.Decimal("10.00"), 9, -0.0, ["a", "b"], False, None),
            ("", None, 9, None, ["a", "b"], None, None), ("b ", decimal.Decimal("2.90"), 10, 0.0, None, True, None), (None, None, 9, 1.5, [None], None, None)]
    schema = "Name string, price decimal(5,2), n int, x double, tags array<string>, ok boolean, none string"
    df = spark.createDataFrame(rows, schema)
    got = {r.column_name: tuple(r)[2:] for r in source_profile({"Things": df, "empty": df.limit(0)}).where("table_name = 'things'").collect()}
    assert got == {
        "name": (5, 1, 3, 2, "", "b ", 2), "price": (5, 2, 2, 2, "2.90", "10.00", None), "n": (5, 0, 2, 3, "9", "10", None),
        "x": (5, 1, 2, 3, got["x"][4], "1.5", None), "tags": (5, 1, 3, 2, None, None, None), "ok": (5, 2, 2, 2, "false", "true", None),
        "none": (5, 5, 0, 0, None, None, None)}
    assert [tuple(r)[2:] for r in source_profile({"empty": df.limit(0)}).collect()] == [(0, 0, 0, 0, None, None, None)] * 7


def test_values_are_counted_column_by_column(spark, scratch_dir):
    rows = [(1, "a", {"k": None}, None), (1, None, {"k": None}, None), (None, "a", {"k": 1}, None), (2, "", None, None)]
    spark.createDataFrame(rows, "id long, name string, extra map<string, int>, unused string").write.parquet(scratch_dir + "/t")
    df = spark.read.parquet(scratch_dir + "/t").withColumn("nothing", F.lit(None))
    profile = source_profile({"t": df})
    plan = profile._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {"extra:map<string,int>", "id:bigint", "name:string", "unused:string"} <= set(read), plan
    assert {r.column_name: tuple(r)[2:] for r in profile.collect()} == {
        "id": (4, 1, 2, 2, "1", "2", None), "name": (4, 1, 2, 2, "", "a", 1), "extra": (4, 1, 2, 2, None, None, None),
        "unused": (4, 4, 0, 0, None, None, None), "nothing": (4, 4, 0, 0, None, None, None)}


def test_profile_matches_one_statement_per_column(spark):
    folder = data_dir("sf0.001")
    rows = source_profile_job(spark, folder).collect()
    assert len({r.table_name for r in rows}) == 11
    for r in rows:
        c = r.column_name
        kind, *expected = duckdb.sql(f"""
            WITH t AS (SELECT "{c}" AS v, count(*) AS n FROM read_parquet('{folder}/{r.table_name}.parquet') GROUP BY 1)
            SELECT any_value(typeof(v)), sum(n)::BIGINT, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT, count(v),
                   coalesce(max(n) FILTER (v IS NOT NULL), 0), min(v)::VARCHAR, max(v)::VARCHAR, max(length(v::VARCHAR)) FROM t""").fetchall()[0]
        if kind.endswith("[]"):
            expected[4:6] = None, None
        if kind != "VARCHAR":
            expected[6] = None
        assert list(r)[2:] == expected, (r.table_name, c)
