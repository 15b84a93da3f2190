"""Source readers apply the declared column types and keep extra columns."""

from starwright.sources.tables import read_parquet_sources, read_parquet_table, with_declared_types
from tests.conftest import data_dir


def test_declared_types_are_applied(spark, scratch_dir):
    # Made-up extract whose ids arrive as 32-bit integers and times as text.
    df = spark.createDataFrame([(1, "2024-01-02 03:04:05", 7, None, "extra")],
                               "rental_id int, rental_date string, inventory_id int, customer_id int, note string")
    df.write.parquet(scratch_dir + "/rental.parquet")
    got = read_parquet_table(spark, scratch_dir, "rental")
    assert got.schema.simpleString() == (
        "struct<rental_id:bigint,rental_date:timestamp_ntz,inventory_id:bigint,customer_id:bigint,note:string>")
    assert str(got.first()["rental_date"]) == "2024-01-02 03:04:05"


def test_matching_types_pass_through_unchanged(spark):
    src = read_parquet_sources(spark, data_dir("sf0.001"))
    raw = spark.read.parquet(data_dir("sf0.001") + "/film.parquet")
    assert src.film.schema == raw.schema
    assert with_declared_types(raw, "film").schema == raw.schema
