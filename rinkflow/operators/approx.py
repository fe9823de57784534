"""Sketch-based profiles for wide or very large tables.

Every estimate here is a mergeable sketch (HyperLogLog++, quantile summaries,
frequent-items sketches) or a 64-bit row fingerprint, computed in a single
aggregation with map-side partial results, so no step shuffles raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _sketchable(df: DataFrame, name: str) -> Column:
    """A column in a type the HLL sketch accepts (numbers as their bits)."""
    f = df.schema[name]
    c = _q(name)
    if isinstance(f.dataType, (DoubleType, FloatType)):
        return F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("double").cast("string"))
    if isinstance(f.dataType, StringType):
        # the sketch skips empty text, which is a value like any other
        return F.concat(F.lit("="), c)
    if isinstance(f.dataType, NumericType):
        return c.cast("long")
    return c.cast("string")


def approx_distinct_profile(tables: dict[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values of every column, with exact row counts.

    One HyperLogLog sketch per column (2^lg_config_k buckets, about 0.8%
    relative standard error at the default); NaN is one value. Sketches
    merge across partitions, so only sketches cross the shuffle.
    """
    parts = []
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                     *[F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_config_k)).alias(f"d{i}")
                       for i, c in enumerate(df.columns)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("approx_distinct"))
                          for i, c in enumerate(df.columns)])
        parts.append(agg.select(F.lit(name).alias("table_name"), "n_rows", F.inline(pairs)))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", F.col("n_rows").cast("bigint"),
        F.col("approx_distinct").cast("bigint"))


def approx_column_quantiles(df: DataFrame, columns: list[str] | None = None,
                            accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of each numeric column.

    Nulls and NaN are left out; each reported value is an actual value whose
    rank is within 1/accuracy of the requested one.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if isinstance(f.dataType, NumericType)]
    aggs = []
    for i, c in enumerate(columns):
        v = _q(c).cast("double")
        v = F.when(~F.isnan(v), v)
        aggs += [F.count(v).alias(f"n{i}"),
                 F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy).alias(f"p{i}")]
    agg = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_values"),
                              F.col(f"p{i}").alias("p")) for i, c in enumerate(columns)])
    return agg.select(F.inline(rows)).select(
        "column_name", F.col("n_values").cast("bigint"),
        F.col("p")[0].cast("double").alias("p50"),
        F.col("p")[1].cast("double").alias("p90"),
        F.col("p")[2].cast("double").alias("p99"))


def approx_top_values(df: DataFrame, columns: list[str] | None = None,
                      min_share: float = 0.05, slack: float = 0.005,
                      max_items_tracked: int = 10000) -> DataFrame:
    """Frequent values of text columns, from frequent-items sketches.

    A value is returned when its estimated count reaches ``min_share - slack``
    of the column's non-null rows. The sketch error is about
    3.5 / max_items_tracked of the rows, far below the slack, so values at or
    above ``min_share`` always appear. At most 1 / (min_share - slack) values
    can pass, which bounds k.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    k = int(1.0 / (min_share - slack)) + 1
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(_q(c)).alias(f"n{i}"),
                 F.expr(f"approx_top_k(`{c}`, {k}, {max_items_tracked})").alias(f"t{i}")]
    agg = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_values"),
                              F.col(f"t{i}").alias("top")) for i, c in enumerate(columns)])
    exploded = agg.select(F.inline(rows)).select(
        "column_name", "n_values", F.explode("top").alias("item"))
    return exploded.where(F.col("item.item").isNotNull()).where(
        F.col("item.count") >= F.lit(min_share - slack) * F.col("n_values")
    ).select("column_name", F.col("item.item").cast("string").alias("value"),
             F.col("item.count").cast("bigint").alias("approx_count"))


def row_fingerprint(df: DataFrame) -> Column:
    """64-bit hash of a whole row that tells nulls apart by position.

    Doubles hash by their bits, so NaN matches NaN.
    """
    parts = []
    for f in df.schema.fields:
        c = _q(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c)
        parts += [c, c.isNull()]
    return F.xxhash64(*parts)


def approx_duplicate_rate(df: DataFrame) -> DataFrame:
    """Rows and estimated duplicate rows, comparing 64-bit fingerprints.

    Distinct fingerprints are counted exactly, so only 8 bytes per distinct
    row cross the shuffle; a false match needs a 64-bit hash collision.
    """
    per_hash = df.select(row_fingerprint(df).alias("h")).groupBy("h").agg(
        F.count(F.lit(1)).alias("copies"))
    return per_hash.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("approx_duplicate_rows"))
