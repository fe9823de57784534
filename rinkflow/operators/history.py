"""One history of skater game records from all deliveries: every version, and when it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkflow.functions.values import DECIMAL_PATTERN, as_double, is_integer_text
from rinkflow.operators import csv_audit
from rinkflow.plans import catalog, ingest
from rinkflow.sources import landing
from rinkflow.session import stored

KEY = ["player_id", "game_id", "situation"]
FIGURES = ["goals", "assists", "shots", "toi"]
REPORT_SCHEMA = ("player_id bigint, game_id bigint, situation string, listed_at timestamp_ntz, file_id bigint, record_no bigint, "
                 "goals bigint, assists bigint, shots bigint, toi double")


def skater_reports(records: DataFrame, headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What each delivery says about each skater and game, as typed columns; records without a whole key are left out."""
    def whole(name: str):
        return F.when(is_integer_text(name), F.col(name).try_cast("bigint"))

    toi = F.when(F.col("toi").rlike(DECIMAL_PATTERN), F.nanvl(as_double("toi"), F.lit(None)))
    rows = csv_audit.named_columns(records, headers, ["playerId", "gameId", "situation"], optional=FIGURES)
    return rows.join(deliveries.select("file_id", "listed_at"), "file_id").select(
        whole("playerId").alias("player_id"), whole("gameId").alias("game_id"), "situation", "listed_at", "file_id",
        F.col("record_no").cast("bigint"), *(whole(name).alias(name) for name in FIGURES[:-1]), toi.alias("toi")).dropna(subset=KEY)


def record_versions(reports: DataFrame) -> DataFrame:
    """One row per version of a key's figures: valid_from, valid_to (null for the current one) and its delivery.

    Of reports listed at one moment the one with the greatest file_id, then record_no, counts. A report that repeats the
    figures before it starts no version.
    """
    latest = reports.groupBy(*KEY, "listed_at").agg(F.max(F.struct("file_id", "record_no", *FIGURES)).alias("last"))
    order = Window.partitionBy(*KEY).orderBy("listed_at")
    figures = F.struct(*(F.col(f"last.{name}") for name in FIGURES))
    starts = (latest.withColumn("figures", figures).withColumn("before", F.lag("figures").over(order))
              .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("figures"))))
    return starts.select(*KEY, F.col("listed_at").alias("valid_from"), F.lead("listed_at").over(order).alias("valid_to"),
                         "last.file_id", "figures.*")


def update_skater_history(spark: SparkSession, folder: ingest.RawFolder, root: str, schema: str = "history",
                          name: str = "skater_games") -> DataFrame:
    """Bring table ``schema.name`` up to date with the folder's CSV deliveries, replaced ones included.

    Reports and the ids of read deliveries are kept below ``root``. A run parses new deliveries only, and works out anew
    the versions of the keys they name, so a delivery that arrives late but was listed early finds its place. Without new
    deliveries nothing changes. A run that stops half-way is repeated by the next.
    """
    state = f"{root.rstrip('/')}/{schema}/_{name}"
    read = _kept(spark, f"{state}/deliveries", "file_id bigint")
    known = _kept(spark, f"{state}/reports", REPORT_SCHEMA)
    deliveries = landing.folder_deliveries(folder.landing, folder.raw_dir).where("kind = 'csv' and not hidden")
    fresh = stored(deliveries.join(read, "file_id", "left_anti"), "new-deliveries")
    first = read.isEmpty()
    if fresh.isEmpty() and not first:
        return spark.table(catalog.qualified(schema, name))
    scan = ingest.FolderScan(folder, fresh)
    headers = scan.headers().join(scan.csv_ok_ids(), "file_id", "left_semi")
    added = stored(skater_reports(scan.csv.records, headers, fresh), "new-reports")
    added.write.mode("append").parquet(f"{state}/reports")
    if first:
        history = record_versions(added)
    else:
        keys = added.select(*KEY).distinct()
        both = known.union(added.select(*known.columns))
        history = record_versions(both.join(keys, KEY, "left_semi")).unionByName(
            spark.table(catalog.qualified(schema, name)).join(keys, KEY, "left_anti"))
    table = catalog.replace_table(spark, history, schema, name, root)
    fresh.select("file_id").write.mode("append").parquet(f"{state}/deliveries")
    return table


def _kept(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows that earlier runs appended below ``path``, which is made if missing."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)
