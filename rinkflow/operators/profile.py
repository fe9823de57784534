"""Size, missing-value and duplicate-row profiles of whole tables.

Duplicates compare whole rows with null equal to null and NaN equal to NaN,
which is what Spark's grouping does; they are counted, never removed. Every
profile is one aggregation, and the duplicate count is a single grouping on
all columns whose map-side partial aggregation collapses repeated rows before
the shuffle, so a row repeated a billion times costs one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing_cell(df: DataFrame, name: str) -> Column:
    """True for a null cell, or a NaN cell in a floating-point column."""
    c = _q(name)
    return (c.isNull() | F.isnan(c)) if _is_floating(df, name) else c.isNull()


def _row_missing_count(df: DataFrame) -> Column:
    terms = [F.when(missing_cell(df, n), 1).otherwise(0) for n in df.columns]
    return reduce(lambda a, b: a + b, terms, F.lit(0)) if terms else F.lit(0)


def table_shape(df: DataFrame) -> DataFrame:
    """Rows, repeated ones included, and columns of a table."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                  F.lit(len(df.columns)).cast("bigint").alias("n_cols"))


def null_cell_count(df: DataFrame) -> DataFrame:
    """Missing cells over the whole table; NaN in double columns counts."""
    return df.agg(F.coalesce(F.sum(_row_missing_count(df)), F.lit(0))
                  .cast("bigint").alias("null_cells"))


def column_null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: its missing cells and the table's row count."""
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(missing_cell(df, n)).alias(f"c{i}") for i, n in enumerate(df.columns)])
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").alias("null_cells"))
                      for i, n in enumerate(df.columns)])
    return (counts.select(F.lit(table_name).alias("table_name"), F.col("n_rows"),
                          F.inline(pairs))
            .select("table_name", "column_name",
                    F.col("null_cells").cast("bigint"), F.col("n_rows").cast("bigint")))


def _row_groups(df: DataFrame) -> DataFrame:
    """Distinct rows with how often each occurs and its missing cells."""
    return df.groupBy(*[_q(n) for n in df.columns]).agg(
        F.count(F.lit(1)).alias("__copies"))


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows: three identical rows count 2."""
    return _row_groups(df).agg(
        F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def duplicate_row_groups(df: DataFrame) -> DataFrame:
    """Each distinct row occurring twice or more, with its number of copies."""
    return (_row_groups(df).where(F.col("__copies") > 1)
            .withColumnRenamed("__copies", "n_copies")
            .withColumn("n_copies", F.col("n_copies").cast("bigint")))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows in one shuffle.

    Missing cells are equal across copies of a row, so they are counted once
    per distinct row and multiplied by its copies.
    """
    groups = df.groupBy(*[_q(n) for n in df.columns]).agg(
        F.count(F.lit(1)).alias("__copies"))
    per_group = groups.select(
        F.col("__copies"), (_row_missing_count(df) * F.col("__copies")).alias("__missing"))
    return per_group.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(len(df.columns)).cast("bigint").alias("n_cols"),
        F.coalesce(F.sum("__missing"), F.lit(0)).cast("bigint").alias("null_cells"),
        F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``profile_table`` for several named tables, stacked."""
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])


# Expected-result SQL (DuckDB dialect) for profiles of the bronze exports.
SKATERS_TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS n_rows, 21::BIGINT AS n_cols FROM skaters"

GOALIES_NULL_CELL_COUNT_SQL = """
SELECT (count_if(player_id IS NULL) + count_if(season IS NULL) + count_if(game_id IS NULL)
      + count_if(game_date IS NULL) + count_if(team IS NULL) + count_if(opponent IS NULL)
      + count_if(player_name IS NULL) + count_if(decision IS NULL)
      + count_if(shots_against IS NULL) + count_if(saves IS NULL)
      + count_if(goals_against IS NULL) + count_if(toi IS NULL OR isnan(toi))
      + count_if(shutout IS NULL))::BIGINT AS null_cells
FROM goalies
"""

SKATERS_DUPLICATE_ROW_COUNT_SQL = """
SELECT ((SELECT count(*) FROM skaters) - (SELECT count(*) FROM (SELECT DISTINCT * FROM skaters)))::BIGINT
  AS duplicate_rows
"""

GOALIES_DUPLICATE_ROW_GROUPS_SQL = """
SELECT *, count(*)::BIGINT AS n_copies FROM goalies GROUP BY ALL HAVING count(*) > 1
"""
