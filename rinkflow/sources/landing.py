"""The raw folder as seen through its file listing.

``landing_files`` has one row per delivery of a file: a path can be listed
again with a new id and a later listing time, replacing the earlier delivery.
Everything here is an aggregation over that listing. Picking the current
delivery of a path is a ``max`` over (listed_at, file_id) rather than a window,
so a path re-delivered millions of times is still combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.names import (CSV_SUFFIXES, SUPPORTED_SUFFIXES, file_name, file_stem,
                                      file_suffix, is_hidden_name)

RAW_DIR = "/data/raw/"
LARGE_CSV_BYTES = 100 * 1024 * 1024   # files above 100 MiB count as large
LATE_AFTER_DAYS = 30


def _under(raw_dir: str):
    prefix = raw_dir if raw_dir.endswith("/") else raw_dir + "/"
    return prefix


def folder_deliveries(landing: DataFrame, raw_dir: str = RAW_DIR) -> DataFrame:
    """Every delivery of a top-level file with a supported suffix (case-sensitive).

    Adds file_name, stem, suffix, kind ('csv' or 'excel') and hidden.
    """
    prefix = _under(raw_dir)
    rest = F.col("path").substr(F.lit(len(prefix) + 1), F.length("path"))
    top = landing.where(F.col("path").startswith(prefix) & ~rest.contains("/") & (F.length(rest) > 0))
    named = top.withColumn("file_name", file_name(F.col("path")))
    named = named.withColumn("suffix", file_suffix(F.col("file_name"))) \
        .withColumn("stem", file_stem(F.col("file_name")))
    kept = named.where(F.col("suffix").isin(*SUPPORTED_SUFFIXES))
    return kept.withColumn("kind", F.when(F.col("suffix").isin(*CSV_SUFFIXES), F.lit("csv"))
                           .otherwise(F.lit("excel"))) \
        .withColumn("hidden", is_hidden_name(F.col("file_name")))


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per path, the delivery with the greatest listed_at, ties by file_id."""
    latest = deliveries.groupBy("path").agg(
        F.max(F.struct("listed_at", "file_id")).alias("latest"))
    return deliveries.join(
        latest.select("path", F.col("latest.file_id").alias("file_id")), ["path", "file_id"], "left_semi")


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per path, the delivery with the smallest listed_at, ties by file_id."""
    first = deliveries.groupBy("path").agg(F.min(F.struct("listed_at", "file_id")).getField("file_id").alias("file_id"))
    return deliveries.join(first, ["path", "file_id"], "left_semi")


def discover_files(landing: DataFrame, raw_dir: str = RAW_DIR) -> DataFrame:
    """The folder: the current delivery of each top-level supported file."""
    files = current_deliveries(folder_deliveries(landing, raw_dir))
    return files.select("file_id", "path", "file_name", "stem", "suffix", "kind", "size_bytes")


def folder_with_flags(landing: DataFrame, raw_dir: str = RAW_DIR) -> DataFrame:
    """``discover_files`` plus listing times and the hidden-name flag."""
    return current_deliveries(folder_deliveries(landing, raw_dir))


def file_kind_counts(folder: DataFrame) -> DataFrame:
    """Files of the folder by kind; an empty folder gives a row of zeros."""
    return folder.agg(
        F.count_if(F.col("kind") == "csv").cast("bigint").alias("csv_files"),
        F.count_if(F.col("kind") == "excel").cast("bigint").alias("excel_files"),
        F.count(F.lit(1)).cast("bigint").alias("total_files"))


def redelivered_paths(landing: DataFrame) -> DataFrame:
    """Paths listed two or more times, with the delivery that counts now."""
    return (landing.groupBy("path").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_deliveries"),
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
        F.max(F.struct("listed_at", "file_id")).getField("file_id").alias("current_file_id"))
        .where(F.col("n_deliveries") >= 2))


def lag_hours(listed_at="listed_at", modified_at="modified_at"):
    """Hours from modification to listing; zone-less timestamps, no zone shift."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {modified_at}, {listed_at})")
    return micros.cast("double") / 3.6e9


def late_arrivals(landing: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Deliveries modified long before listing ('late') or after it ('clock_skew')."""
    late = F.col("modified_at") < F.col("listed_at") - F.expr(f"INTERVAL {late_after_days} DAYS")
    skew = F.col("modified_at") > F.col("listed_at")
    return landing.where(late | skew).select(
        "file_id", "path",
        F.when(skew, F.lit("clock_skew")).otherwise(F.lit("late")).alias("kind_of_issue"),
        lag_hours().alias("lag_hours"))


def large_csv_files(folder: DataFrame, threshold_bytes: int = LARGE_CSV_BYTES) -> DataFrame:
    """Folder CSV files listed above the large-file threshold."""
    return folder.where((F.col("kind") == "csv") & (F.col("size_bytes") > threshold_bytes)).select(
        "file_id", "file_name", (F.col("size_bytes").cast("double") / 1048576.0).alias("size_mib"))


# Expected-result SQL (DuckDB dialect, tables as views by name) stating what the
# listing queries return; the test suite compares the two.
FOLDER_FILES_SQL = r"""
WITH f AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM landing_files
  WHERE starts_with(path, '/data/raw/') AND strpos(substr(path, 11), '/') = 0 AND length(path) > 10),
g AS (SELECT *, regexp_extract(file_name, '^.+(\.[^.]*)$', 1) AS suffix FROM f),
k AS (SELECT * FROM g WHERE suffix IN ('.csv', '.xlsx', '.xls', '.xlsm')),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, file_id DESC) AS rn FROM k)
SELECT file_id, path, file_name, substr(file_name, 1, length(file_name) - length(suffix)) AS stem, suffix,
       CASE WHEN suffix = '.csv' THEN 'csv' ELSE 'excel' END AS kind, size_bytes
FROM r WHERE rn = 1
"""

DISCOVER_FILES_SQL = FOLDER_FILES_SQL

FILE_KIND_COUNTS_SQL = f"""
SELECT count_if(kind = 'csv')::BIGINT AS csv_files, count_if(kind = 'excel')::BIGINT AS excel_files,
       count(*)::BIGINT AS total_files
FROM ({FOLDER_FILES_SQL})
"""

LARGE_CSV_FILES_SQL = f"""
SELECT file_id, file_name, size_bytes / 1048576.0 AS size_mib
FROM ({FOLDER_FILES_SQL}) WHERE kind = 'csv' AND size_bytes > 104857600
"""

REDELIVERED_PATHS_SQL = """
SELECT path, count(*)::BIGINT AS n_deliveries, min(listed_at) AS first_listed_at,
       max(listed_at) AS last_listed_at,
       first(file_id ORDER BY listed_at DESC, file_id DESC) AS current_file_id
FROM landing_files GROUP BY path HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
SELECT file_id, path,
       CASE WHEN modified_at > listed_at THEN 'clock_skew' ELSE 'late' END AS kind_of_issue,
       date_diff('microsecond', modified_at, listed_at) / 3.6e9 AS lag_hours
FROM landing_files
WHERE modified_at > listed_at OR modified_at < listed_at - INTERVAL 30 DAYS
"""
