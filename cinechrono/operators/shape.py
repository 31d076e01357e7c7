"""Shape and null profile of tables: rows, distinct rows, nulls and distinct
values per column.

All columns of a table are profiled in one pass: every row is unpivoted into
(column, value-as-text) pairs, distinct pairs are found with one shuffle, and
the per-column figures are sums over those.  Text forms are one-to-one for the
types used here, so distinct texts are distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_shape(name: str, df: DataFrame) -> DataFrame:
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    )
    per_value = (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    per_column = per_value.groupBy("column_name").agg(
        F.sum("k").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("k")).otherwise(0)).alias("n_nulls"),
        F.count("value").alias("n_distinct"),
    )
    # one row even for an empty table, so that each of its columns is listed with zeros
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("type")) for c in cols])
    every = distinct_rows.select("n_distinct_rows", F.inline(columns))
    figures = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_distinct_rows", "n_nulls", "n_distinct")]
    return every.join(per_column, "column_name", "left").select(F.lit(name).alias("table_name"), "column_name", "type", *figures)


def tables_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        shape = table_shape(name, df)
        out = shape if out is None else out.unionByName(shape)
    return out
