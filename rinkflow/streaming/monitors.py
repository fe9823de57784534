"""Running totals over tables that grow as files land.

Each monitor reads its table as a file stream (new Parquet files under a
folder), keeps a keyed aggregate in the streaming state store and writes the
complete aggregate after every micro-batch. Restarting from the checkpoint
restores the state and the source offsets, so no row is counted twice; a
re-run micro-batch rewrites the same complete result. No watermark is set:
every row counts however late it arrives, and the state is one row per key
(a day, a file), which grows with the calendar and the file count only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LATE_AFTER_DAYS = 30


def table_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files under ``folder`` (optionally only those matching a glob)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_complete(aggregate: DataFrame, checkpoint_dir: str, output_dir: str) -> None:
    """Run a streaming aggregate over everything available, keeping the full
    result in ``output_dir`` (rewritten per micro-batch)."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    query = (aggregate.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def arrivals_per_day(deliveries: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Deliveries per listing day: count, late ones, and listed bytes."""
    late = F.col("modified_at") < F.col("listed_at") - F.expr(f"INTERVAL {late_after_days} DAYS")
    return deliveries.groupBy(F.to_date("listed_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_deliveries"),
        F.count_if(late).cast("bigint").alias("n_late"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"))


def line_totals(lines: DataFrame) -> DataFrame:
    """Per file: lines, bytes and the highest line number seen so far."""
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.sum(F.octet_length("line")).cast("bigint").alias("n_bytes"),
        F.max("line_no").cast("bigint").alias("max_line_no"))


def stream_arrivals_per_day(spark: SparkSession, folder: str, schema: StructType, checkpoint_dir: str,
                            output_dir: str, file_glob: str | None = None) -> DataFrame:
    run_complete(arrivals_per_day(table_stream(spark, folder, schema, file_glob)), checkpoint_dir, output_dir)
    return spark.read.parquet(output_dir)


def stream_line_totals(spark: SparkSession, folder: str, schema: StructType, checkpoint_dir: str,
                       output_dir: str, file_glob: str | None = None) -> DataFrame:
    run_complete(line_totals(table_stream(spark, folder, schema, file_glob)), checkpoint_dir, output_dir)
    return spark.read.parquet(output_dir)


# Expected-result SQL (DuckDB dialect) for the final results of the monitors.
ARRIVALS_PER_DAY_SQL = """
SELECT CAST(listed_at AS DATE) AS day, count(*)::BIGINT AS n_deliveries,
       count_if(modified_at < listed_at - INTERVAL 30 DAYS)::BIGINT AS n_late,
       sum(size_bytes)::BIGINT AS total_bytes
FROM landing_files GROUP BY 1
"""

LINE_TOTALS_SQL = """
SELECT file_id, count(*)::BIGINT AS n_lines, sum(octet_length(line))::BIGINT AS n_bytes,
       max(line_no)::BIGINT AS max_line_no
FROM file_lines GROUP BY file_id
"""
