"""Runnable jobs over the raw folder tables: listing, CSV, workbooks, ingest.

Like ``rinkflow.jobs``, each takes (spark, data_dir) where data_dir holds
``landing_files``, ``file_lines`` and ``workbook_files`` (and, for some jobs,
the bronze exports) as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkflow.functions.names import dataset_name, safe_table_name
from rinkflow.functions.values import decided_type, null_if_token, type_votes, typed_text
from rinkflow.jobs import BRONZE, read_table, register_bronze_sources
from rinkflow.operators import csv_audit, history, keys, redeliveries, rosters, shifts
from rinkflow.plans import catalog, ingest
from rinkflow.session import new_work_dir, stored
from rinkflow.sources import landing as landing_src
from rinkflow.sources import workbooks as wb
from rinkflow.streaming import landing_ingest, monitors

DEFAULT_CUTOFF = datetime(2025, 3, 1)


def raw_folder(spark: SparkSession, data_dir: str) -> ingest.RawFolder:
    return ingest.RawFolder(read_table(spark, data_dir, "landing_files"),
                            read_table(spark, data_dir, "file_lines"),
                            read_table(spark, data_dir, "workbook_files"))


def _scan(spark, data_dir) -> ingest.FolderScan:
    return ingest.FolderScan(raw_folder(spark, data_dir))


# ---------------------------------------------------------------- listing

def discover_files_job(spark, data_dir):
    return landing_src.discover_files(read_table(spark, data_dir, "landing_files"))


def file_kind_counts_job(spark, data_dir):
    return landing_src.file_kind_counts(landing_src.discover_files(read_table(spark, data_dir, "landing_files")))


def redelivered_paths_job(spark, data_dir):
    return landing_src.redelivered_paths(read_table(spark, data_dir, "landing_files"))


def late_arrivals_job(spark, data_dir):
    return landing_src.late_arrivals(read_table(spark, data_dir, "landing_files"))


def large_csv_files_job(spark, data_dir):
    return landing_src.large_csv_files(landing_src.discover_files(read_table(spark, data_dir, "landing_files")))


# ---------------------------------------------------------------- CSV audits

def file_encoding_audit_job(spark, data_dir):
    return csv_audit.file_encoding_audit(read_table(spark, data_dir, "file_lines"))


def _csv_files(scan: ingest.FolderScan) -> DataFrame:
    return scan.files.where(F.col("kind") == "csv")


def _folder_csv_lines(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    folder = raw_folder(spark, data_dir)
    files = landing_src.folder_with_flags(folder.landing).where(F.col("kind") == "csv")
    return files, folder.lines.join(files.select("file_id"), "file_id", "left_semi")


def normalize_headers_job(spark, data_dir):
    _, lines = _folder_csv_lines(spark, data_dir)
    return csv_audit.header_rows(csv_audit.header_only(lines))


def header_layouts_job(spark, data_dir):
    files, lines = _folder_csv_lines(spark, data_dir)
    valid = csv_audit.file_validity(lines).where(F.col("valid_utf8")).select("file_id")
    h = csv_audit.header_only(lines).join(valid, "file_id", "left_semi") \
        .join(files.select("file_id", "file_name"), "file_id")
    return h.groupBy(F.array_join("names", ",").alias("layout")).agg(
        F.first("n_cols").cast("int").alias("n_cols"),
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.min("file_name").alias("first_file"))


def csv_record_counts_job(spark, data_dir):
    scan = _scan(spark, data_dir)
    files = _csv_files(scan).where(F.col("size_bytes") > 0).select("file_id")
    stats = scan.line_stats().where(F.col("valid_utf8")).join(files, "file_id", "left_semi")
    return stats.select("file_id", "n_lines", "n_records", "blank_lines")


def multiline_csv_files_job(spark, data_dir):
    scan = _scan(spark, data_dir)
    valid = scan.line_stats().where(F.col("valid_utf8")).select("file_id")
    recs = scan.csv.records.join(valid, "file_id", "left_semi").where(F.col("n_lines") > 1)
    return recs.groupBy("file_id").agg(F.count(F.lit(1)).cast("bigint").alias("multiline_records"),
                                       F.max("n_lines").cast("bigint").alias("max_lines"))


def malformed_rows_job(spark, data_dir):
    folder = raw_folder(spark, data_dir)
    files = landing_src.folder_with_flags(folder.landing).where((F.col("kind") == "csv") & (F.col("size_bytes") > 0))
    bad = csv_audit.malformed_records(folder.lines.join(files.select("file_id"), "file_id", "left_semi"))
    return bad.select("file_id", F.col("record_no").cast("bigint"), F.col("first_line_no").cast("bigint"), "reason", "n_fields")


def _read_csv_cells(scan: ingest.FolderScan) -> DataFrame:
    ok = scan.csv_ok_ids()
    return csv_audit.cells(scan.csv.records.join(ok, "file_id", "left_semi"),
                           scan.headers().join(ok, "file_id", "left_semi"))


def normalize_nulls_job(spark, data_dir):
    scan = _scan(spark, data_dir)
    counts = csv_audit.null_counts(_read_csv_cells(scan))
    cols = csv_audit.header_rows(scan.headers().join(scan.csv_ok_ids(), "file_id", "left_semi"))
    return cols.join(counts.drop("column_name"), ["file_id", "col_index"], "left").select(
        "file_id", "col_index", "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("null_cells", "token_cells", "padded_cells")])


def infer_column_types_job(spark, data_dir):
    return _scan(spark, data_dir).csv_types()


def read_csv_job(spark, data_dir):
    scan = _scan(spark, data_dir)
    return csv_audit.typed_cells(_read_csv_cells(scan), scan.csv_types()).select(
        F.col("file_id"), F.col("record_no").cast("bigint"), "col_index", "column_name", "column_type", "value")


def column_type_conflicts_job(spark, data_dir):
    scan = _scan(spark, data_dir)
    loaded = scan.plan().where((F.col("status") == ingest.LOADED) & (F.col("kind") == "csv")).select("file_id")
    t = scan.csv_types().join(loaded, "file_id", "left_semi")
    return (t.groupBy("column_name").agg(
        F.array_sort(F.collect_set("column_type")).alias("types"),
        F.count_distinct("file_id").cast("bigint").alias("n_files"))
        .where(F.size("types") >= 2))


def header_drift_job(spark, data_dir):
    folder = raw_folder(spark, data_dir)
    deliveries = folder.landing.where(F.col("path").endswith(".csv")).select("file_id", "path", "listed_at")
    heads = csv_audit.header_only(folder.lines.join(deliveries.select("file_id"), "file_id", "left_semi")) \
        .select("file_id", "names")
    d = deliveries.join(heads, "file_id")
    w = Window.partitionBy("path").orderBy("listed_at", "file_id")
    d = d.withColumn("previous_file_id", F.lag("file_id").over(w)).withColumn("prev_names", F.lag("names").over(w))
    return d.where(F.col("previous_file_id").isNotNull()).select(
        "file_id", "path", "previous_file_id",
        (F.col("names") == F.col("prev_names")).alias("same_header"),
        F.array_sort(F.array_except("names", "prev_names")).alias("added"),
        F.array_sort(F.array_except("prev_names", "names")).alias("removed"))


def concat_parts_job(spark, data_dir, prefix: str = "goalie_log_"):
    """Stack the CSV parts whose file name starts with ``prefix`` by column name."""
    scan = _scan(spark, data_dir)
    parts = scan.files.where((F.col("kind") == "csv") & F.col("file_name").startswith(prefix)) \
        .join(scan.csv_ok_ids(), "file_id", "left_semi").select("file_id")
    return concat_parts(scan.csv.records.join(parts, "file_id", "left_semi"),
                        scan.headers().join(parts, "file_id", "left_semi"))


def concat_parts(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Union parts by exact column name, then type each column once over all parts.

    The union's column list is metadata (header names), read once; each record
    becomes a name-to-value map looked up for every union column.
    """
    union_cols = sorted(r["c"] for r in headers.select(F.explode("names").alias("c")).distinct().collect())
    data = records.where(F.col("record_no") >= 1).join(headers.select("file_id", "names", "n_cols"), "file_id")
    values = F.transform(F.sequence(F.lit(0), F.col("n_cols") - 1),
                         lambda i: null_if_token(F.try_element_at(F.col("fields"), i + 1)))
    keyed = data.select("file_id", "record_no", F.map_from_arrays("names", values).alias("m"))
    cols = F.array(*[F.lit(c) for c in union_cols]) if union_cols else F.array().cast("array<string>")
    long = keyed.select("file_id", "record_no", F.explode(cols).alias("column_name"), "m") \
        .select("file_id", "record_no", "column_name", F.col("m")[F.col("column_name")].alias("value"))
    types = long.groupBy("column_name").agg(*type_votes(F.col("value"))) \
        .select("column_name", decided_type().alias("column_type"))
    # one row per union column, whose number is already known here
    return long.join(F.broadcast(types), "column_name").select(
        "file_id", F.col("record_no").cast("bigint"), "column_name", "column_type",
        typed_text(F.col("value"), F.col("column_type")).alias("value"))


# ---------------------------------------------------------------- workbooks

def read_workbook_cells_job(spark, data_dir):
    return _scan(spark, data_dir).cells


def workbook_cell_type_counts_job(spark, data_dir):
    cells = _scan(spark, data_dir).cells.where(F.col("cell_type").isNotNull())
    return cells.groupBy("file_id", "cell_type").agg(F.count(F.lit(1)).cast("bigint").alias("n_cells"))


def split_sheets_job(spark, data_dir):
    scan = _scan(spark, data_dir)
    grid = scan.sheets().where(F.col("n_rows") > 0)
    types = scan.sheet_types()
    rows = grid.select("file_id", "sheet_index", "sheet_name", "names",
                       F.explode(F.sequence(F.lit(2), F.col("last_row").cast("bigint"))).alias("row_no"))
    cols = rows.select("*", F.posexplode("names").alias("col_index", "column_name"))
    cells = scan.cells.where(F.col("row_no") >= 2).select(
        "file_id", "sheet_index", "row_no", (F.col("col_no") - 1).alias("col_index"), "value", "cell_type")
    j = cols.join(cells, ["file_id", "sheet_index", "row_no", "col_index"], "left") \
        .join(types, ["file_id", "sheet_index", "col_index"], "left") \
        .withColumn("column_type", F.coalesce("column_type", F.lit("double")))
    return j.select("file_id", "sheet_name", (F.col("row_no") - 1).cast("bigint").alias("record_no"),
                    F.col("col_index").cast("int"), "column_name", "column_type",
                    wb.sheet_typed_text(F.col("value"), "cell_type", "column_type").alias("value"))


def sheet_inventory_job(spark, data_dir):
    scan = _scan(spark, data_dir)
    plan = scan.plan()
    sheet_status = plan.where(F.col("sheet_index").isNotNull()).select(
        "file_id", "sheet_index", F.col("status").alias("s_status"), F.col("reason").alias("s_reason"))
    file_status = plan.where(F.col("sheet_index").isNull()).select(
        "file_id", F.col("status").alias("f_status"), F.col("reason").alias("f_reason"))
    s = scan.sheets().join(sheet_status, ["file_id", "sheet_index"], "left").join(file_status, "file_id", "left")
    return s.select("file_id", F.col("sheet_index").cast("int"), "sheet_name", "n_rows",
                    F.col("width").cast("bigint").alias("n_cols"),
                    F.coalesce("s_status", "f_status").alias("status"),
                    F.coalesce("s_reason", "f_reason").alias("reason"))


def _named_datasets(scan: ingest.FolderScan) -> DataFrame:
    csv = _csv_files(scan).select("file_id", F.lit(None).cast("string").alias("sheet_name"),
                                  F.col("stem").alias("dataset"))
    books = scan.files.where(F.col("kind") == "excel").select("file_id", "stem") \
        .join(scan.unreadable_ids(), "file_id", "left_anti")
    sheets = books.join(scan.sheets(), "file_id").select(
        "file_id", "sheet_name", dataset_name(F.col("stem"), F.col("sheet_name")).alias("dataset"))
    return csv.unionByName(sheets)


def dataset_name_job(spark, data_dir):
    return _named_datasets(_scan(spark, data_dir))


def safe_table_name_job(spark, data_dir):
    return _named_datasets(_scan(spark, data_dir)).withColumn("table_name", safe_table_name(F.col("dataset")))


def dataset_name_collisions_job(spark, data_dir):
    plan = _scan(spark, data_dir).plan()
    cands = plan.where((F.col("status") == ingest.LOADED) | (F.col("reason") == ingest.NAME_COLLISION))
    shared = cands.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return cands.join(shared, "table_name", "left_semi").select(
        "table_name", "file_id", "sheet_name", "dataset", (F.col("status") == ingest.LOADED).alias("winner"))


def skip_empty_job(spark, data_dir):
    return ingest.skip_empty(_scan(spark, data_dir))


# ---------------------------------------------------------------- ingest runs

def profile_datasets_job(spark, data_dir):
    scan = _scan(spark, data_dir)
    rows, meta = ingest.dataset_rows(scan, scan.plan(), ingest.LOADED)
    return ingest.profile_rows(rows, stored(meta, "dataset-columns"))


def ingest_raw_folder_job(spark, data_dir):
    root = new_work_dir(spark, "warehouse")
    return ingest.ingest_raw_folder(spark, raw_folder(spark, data_dir), root, BRONZE)


def convert_raw_files_job(spark, data_dir):
    out = new_work_dir(spark, "converted")
    return ingest.convert_raw_files(spark, raw_folder(spark, data_dir), out)


def ingest_summary_job(spark, data_dir):
    return ingest.ingest_summary(ingest_raw_folder_job(spark, data_dir))


def ingest_run_report_job(spark, data_dir):
    root = new_work_dir(spark, "warehouse")
    folder = raw_folder(spark, data_dir)
    out = ingest.ingest_raw_folder(spark, folder, root, BRONZE)
    kinds = landing_src.file_kind_counts(landing_src.discover_files(folder.landing)).first()
    summary = ingest.ingest_summary(out).first()
    # tables of earlier runs don't count
    loaded = out.where(F.col("status") == ingest.LOADED).select("table_name")
    n_tables = catalog.table_names(spark, BRONZE).join(loaded, "table_name", "left_semi").count()
    return spark.createDataFrame(
        [(kinds["csv_files"], kinds["excel_files"], kinds["total_files"], summary["successful"], summary["failed"],
          n_tables)],
        "csv_files bigint, excel_files bigint, total_files bigint, successful bigint, failed bigint, "
        "bronze_tables bigint")


def verify_loaded_counts_job(spark, data_dir):
    root = new_work_dir(spark, "warehouse")
    out = ingest.ingest_raw_folder(spark, raw_folder(spark, data_dir), root, BRONZE)
    loaded = out.where(F.col("status") == ingest.LOADED).select("table_name", "dataset")
    profiles = ingest.saved_profiles(spark, root, BRONZE).select("dataset", F.col("n_rows").alias("profiled_rows"))
    return catalog.table_inventory(spark, BRONZE).join(loaded, "table_name").join(profiles, "dataset").select(
        "table_name", "n_rows", "profiled_rows", (F.col("n_rows") == F.col("profiled_rows")).alias("matches"))


def dataset_column_types_job(spark, data_dir):
    scan = _scan(spark, data_dir)
    return ingest.column_types(ingest.dataset_rows(scan, scan.plan(), ingest.LOADED)[1])


FIRST_RUN, CURRENT_RUN = "first deliveries", "current deliveries"


def _ingest_twice(spark, data_dir) -> str:
    """A run over each path's first delivery, then one over its current delivery; returns their warehouse."""
    root = new_work_dir(spark, "warehouse")
    folder = raw_folder(spark, data_dir)
    first = landing_src.first_deliveries(landing_src.folder_deliveries(folder.landing))
    current = landing_src.folder_with_flags(folder.landing, folder.raw_dir)
    # most paths have one delivery, which both runs load, so all are parsed once
    both = ingest.FolderScan(folder, stored(first.unionByName(current).dropDuplicates(["file_id"]), "deliveries"))
    ingest.ingest_raw_folder(spark, folder, root, BRONZE, both.within(first), run=FIRST_RUN)
    ingest.ingest_raw_folder(spark, folder, root, BRONZE, both.within(current), run=CURRENT_RUN)
    return root


def ingest_quality_history_job(spark, data_dir):
    return ingest.compare_runs(ingest.saved_profiles(spark, _ingest_twice(spark, data_dir), BRONZE), FIRST_RUN, CURRENT_RUN)


def bronze_schema_drift_job(spark, data_dir):
    return ingest.schema_drift(ingest.saved_columns(spark, _ingest_twice(spark, data_dir), BRONZE), FIRST_RUN, CURRENT_RUN)


def restore_bronze_run_job(spark, data_dir):
    return ingest.restore_run(spark, _ingest_twice(spark, data_dir), FIRST_RUN, BRONZE)


def shared_ice_time_job(spark, data_dir):
    scan = _scan(spark, data_dir)
    headers = scan.headers().join(scan.csv_ok_ids(), "file_id", "left_semi")
    charts = csv_audit.named_columns(scan.csv.records, headers, shifts.SHIFT_COLUMNS)
    return shifts.shared_ice_time(stored(shifts.time_on_ice(charts), "time-on-ice"))


def redelivery_row_changes_job(spark, data_dir):
    folder = raw_folder(spark, data_dir)
    deliveries = landing_src.folder_deliveries(folder.landing).where(F.col("kind") == "csv")
    pairs = stored(redeliveries.last_two_deliveries(deliveries), "delivery-pairs")
    read = pairs.select(F.explode(F.array("file_id", "previous_file_id")).alias("file_id"))
    scan = ingest.FolderScan(folder, deliveries.join(read, "file_id", "left_semi"))
    return redeliveries.record_changes(pairs, scan.csv.records, scan.headers().join(scan.csv_ok_ids(), "file_id", "left_semi"))


def link_roster_players_job(spark, data_dir):
    scan = _scan(spark, data_dir)
    records = rosters.roster_records(*ingest.dataset_rows(scan, scan.plan(), ingest.LOADED))
    players = rosters.known_players(read_table(spark, data_dir, "skaters"), read_table(spark, data_dir, "goalies"))
    return rosters.link_players(records, players)


def dataset_key_candidates_job(spark, data_dir):
    scan = _scan(spark, data_dir)
    rows, meta = ingest.dataset_rows(scan, scan.plan(), ingest.LOADED)
    meta = stored(meta, "dataset-columns")
    return keys.key_candidates(ingest.comparable_rows(rows, meta), meta.select("dataset", "names"))


def skater_record_history_job(spark, data_dir):
    """Build ``history.skater_games`` from all deliveries of the folder."""
    return history.update_skater_history(spark, raw_folder(spark, data_dir), new_work_dir(spark, "warehouse"))


def table_inventory_job(spark, data_dir):
    root = new_work_dir(spark, "warehouse")
    register_bronze_sources(spark, data_dir, root)
    ingest.ingest_raw_folder(spark, raw_folder(spark, data_dir), root, BRONZE)
    return catalog.table_inventory(spark, BRONZE)


def quarantine_failed_files_job(spark, data_dir):
    root = new_work_dir(spark, "quarantine")
    folder = raw_folder(spark, data_dir)
    scan = ingest.FolderScan(folder)
    return ingest.quarantine_failed_files(scan, root)


def ingest_since_cutoff_job(spark, data_dir, cutoff: datetime = DEFAULT_CUTOFF):
    root = new_work_dir(spark, "warehouse")
    return ingest.ingest_since(spark, raw_folder(spark, data_dir), root, cutoff, BRONZE)


def resume_ingest_after_stop_job(spark, data_dir, stop_after: int = 3):
    root = new_work_dir(spark, "warehouse")
    folder = raw_folder(spark, data_dir)
    try:
        ingest.ingest_raw_folder(spark, folder, root, BRONZE, stop_after=stop_after)
    except InterruptedError:
        pass
    return ingest.ingest_raw_folder(spark, folder, root, BRONZE)


# ---------------------------------------------------------------- streams

def _table_schema(spark, data_dir, name):
    return read_table(spark, data_dir, name).schema


def _table_files(data_dir: str, name: str) -> str:
    """Where a stream finds a table stored as one file or as a folder of files.

    A stream takes a plain path for a folder, and a pattern for either.
    """
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def stream_arrivals_per_day_job(spark, data_dir):
    work = new_work_dir(spark, "stream-arrivals")
    return monitors.stream_arrivals_per_day(
        spark, _table_files(data_dir, "landing_files"), _table_schema(spark, data_dir, "landing_files"),
        f"{work}/checkpoint", f"{work}/out")


def stream_line_totals_job(spark, data_dir):
    work = new_work_dir(spark, "stream-lines")
    return monitors.stream_line_totals(
        spark, _table_files(data_dir, "file_lines"), _table_schema(spark, data_dir, "file_lines"),
        f"{work}/checkpoint", f"{work}/out")


def _landing_stream(spark, data_dir):
    work = new_work_dir(spark, "stream-ingest")
    return landing_ingest.run_landing_ingest(
        spark, _table_files(data_dir, "landing_files"), _table_schema(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "file_lines"), read_table(spark, data_dir, "workbook_files"),
        work, BRONZE)


def stream_landing_ingest_job(spark, data_dir):
    return _landing_stream(spark, data_dir).outcomes()


def stream_dataset_profiles_job(spark, data_dir):
    return _landing_stream(spark, data_dir).profiles()
