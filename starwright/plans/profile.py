"""Profiles of stored columns: NULLs, distinct values, skew, range and text length."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _value(name: str, kind: T.DataType) -> Column:
    """A column's values in a type in which two are equal exactly when the stored ones are."""
    column = F.col(f"`{name}`")
    if isinstance(kind, (T.ArrayType, T.StructType, T.MapType)):
        return F.when(column.isNotNull(), F.to_json(F.struct(column.alias("value")), {"ignoreNullFields": "false"}))
    if isinstance(kind, T.IntegralType):
        return column.cast("bigint")
    return column.cast("string") if isinstance(kind, (T.StringType, T.NullType)) else column


def _measures(position: int, name: str, kind: T.DataType) -> Column:
    """What one pass over the table tells about a column."""
    column = F.col(f"`{name}`")
    ordered = not isinstance(kind, (T.ArrayType, T.StructType, T.MapType))
    nothing = F.lit(None).cast("string")
    return F.struct(
        F.lit(position).alias("position"), F.lit(name.lower()).alias("column_name"),
        F.count("*").alias("row_count"), (F.count("*") - F.count(column)).alias("nulls"),
        (F.min(column).cast("string") if ordered else nothing).alias("min_value"),
        (F.max(column).cast("string") if ordered else nothing).alias("max_value"),
        (F.max(F.char_length(column)) if isinstance(kind, T.StringType) else F.lit(None)).cast("int").alias("max_length"))


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every table, with repeated rows counted as often as they are stored.

    One pass over a table takes the measures that need no memory. Different values are then counted column by column, each in its
    own type, so a task holds those of one column and not of a whole row; of tables stored by column, as Parquet is, such a
    pass reads that column only. Values are counted before they are shuffled, so a value that most rows hold costs one
    row per task. Lists are equal if their elements are, and have no smallest or largest value.
    """
    measures, values, position = [], defaultdict(list), count()
    for table, df in tables.items():
        columns = [(next(position), f.name, f.dataType) for f in df.schema]
        measures.append(df.agg(F.array(*[_measures(*c) for c in columns]).alias("columns"))
                        .select(F.lit(table.lower()).alias("table_name"), F.inline("columns")))
        for at, name, kind in columns:
            cells = df.select(F.lit(at).alias("position"), _value(name, kind).alias("value")).where("value IS NOT NULL")
            values[cells.schema["value"].dataType].append(cells)
    counted = [reduce(DataFrame.union, cells).groupBy("position", "value").agg(F.count("*").alias("n"))
               .groupBy("position").agg(F.count("*").alias("distinct_values"), F.max("n").alias("most_common_rows"))
               for cells in values.values()]
    return reduce(DataFrame.union, measures).join(reduce(DataFrame.union, counted), "position", "left").select(
        "table_name", "column_name", "row_count", "nulls", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        F.coalesce("most_common_rows", F.lit(0)).alias("most_common_rows"), "min_value", "max_value", "max_length")
