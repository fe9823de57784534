"""Raw folder to bronze: decide, type, profile, write and load every dataset.

The work splits in two:

* Deciding and typing is a handful of distributed jobs over all files at
  once: the CSV record scan, the workbook decode, per-file and per-sheet
  facts, type votes, and one staged write of every dataset's rows,
  partitioned by layout (column names and types).
* Loading is one job per layout: read its staged partition, cast columns, write
  new Parquet versions, check the written row counts against the profiles, and
  swap the catalog tables. These run concurrently from a thread pool; the driver
  only handles dataset names and counts.

A file that cannot be read never stops the others: its problem becomes an
outcome row.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rinkflow.functions.names import dataset_name, file_name, safe_table_name
from rinkflow.functions.values import BIGINT, BOOLEAN, DOUBLE, TIMESTAMP, as_double
from rinkflow.operators import csv_audit
from rinkflow.plans import catalog
from rinkflow.session import stored
from rinkflow.sources import files as loose_files
from rinkflow.sources import landing as landing_src
from rinkflow.sources import workbooks as wb

LOG = logging.getLogger(__name__)

LOADED, CONVERTED, FAILED, SKIPPED = "loaded", "converted", "failed", "skipped"
HIDDEN_NAME, EMPTY, MALFORMED, UNREADABLE = "hidden_name", "empty", "malformed", "unreadable"
NAME_COLLISION, EMPTY_SHEET, COUNT_MISMATCH = "name_collision", "empty_sheet", "row_count_mismatch"
WRITE_FAILED = "write_failed"

OUTCOME_COLUMNS = ["file_id", "file_name", "sheet_name", "dataset", "table_name", "status",
                   "reason", "n_rows"]


@dataclass
class RawFolder:
    """The raw folder as tables: listing, CSV lines and workbook bytes."""
    landing: DataFrame
    lines: DataFrame
    workbooks: DataFrame
    raw_dir: str = landing_src.RAW_DIR

    @classmethod
    def from_path(cls, spark: SparkSession, path: str) -> RawFolder:
        """A real folder of CSV files and workbooks."""
        return cls(*loose_files.read_folder(spark, path), raw_dir=path)


class FolderScan:
    """Files of the folder with their parsed CSV records and workbook cells.

    ``files`` defaults to the current delivery of each path; pass another
    set of deliveries to scan those instead. With ``store`` the records and
    cells are written to the checkpoint folder once and read from there by
    every later step.
    """

    def __init__(self, folder: RawFolder, files: DataFrame | None = None, store: bool = True):
        self.folder = folder
        self.files = files if files is not None else landing_src.folder_with_flags(folder.landing, folder.raw_dir)
        self.store = store
        self._cache: dict[str, DataFrame] = {}
        self._csv: csv_audit.CsvParse | None = None

    @property
    def csv(self) -> csv_audit.CsvParse:
        """CSV records of the folder's CSV files, parsed once on first use."""
        if self._csv is None:
            csv_ids = self.files.where(F.col("kind") == "csv").select("file_id")
            parse = csv_audit.CsvParse(self.folder.lines.join(csv_ids, "file_id", "left_semi"), stored if self.store else None)
            if self.store:
                parse.records = stored(parse.records.select(
                    "file_id", "record_no", "first_line_no", "n_lines", "closed", "valid_utf8", "fields", "n_fields"),
                    "records")
            self._csv = parse
        return self._csv

    @property
    def cells(self) -> DataFrame:
        """Cells of the folder's workbooks, decoded once on first use."""
        if "cells" not in self._cache:
            xl_ids = self.files.where(F.col("kind") == "excel").select("file_id")
            decoded = wb.read_workbook_cells(self.folder.workbooks.join(xl_ids, "file_id", "left_semi"))
            # a listed workbook whose bytes are missing cannot be read either
            missing = xl_ids.join(self.folder.workbooks.select("file_id"), "file_id", "left_anti").select(
                "file_id", F.lit(None).cast("int").alias("sheet_index"), F.lit(None).cast("string").alias("sheet_name"),
                F.lit(None).cast("bigint").alias("row_no"), F.lit(None).cast("int").alias("col_no"),
                F.lit(wb.ERROR_FILE).alias("cell_type"), F.lit(None).cast("string").alias("value"))
            self._keep("cells", decoded.unionByName(missing))
        return self._cache["cells"]

    def _keep(self, key: str, df: DataFrame) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = stored(df, key.replace("_", "-")) if self.store else df
        return self._cache[key]

    def within(self, files: DataFrame) -> FolderScan:
        """A scan of some of these files that reads what is parsed here instead of parsing them again."""
        def part(df: DataFrame) -> DataFrame:
            return df.join(files.select("file_id"), "file_id", "left_semi")

        scan = FolderScan(self.folder, files, self.store)
        scan._csv = copy(self.csv)
        scan._csv.lines, scan._csv.records = part(self.csv.lines), part(self.csv.records)
        scan._cache = {"cells": part(self.cells), "headers": part(self.headers()), "sheets": part(self.sheets()),
                       "csv_types": part(self.csv_types()), "sheet_types": part(self.sheet_types())}
        return scan

    # ---------------------------------------------------------- CSV facts
    def headers(self) -> DataFrame:
        return self._keep("headers", self.csv.headers())

    def bad_records(self) -> DataFrame:
        return self.csv.bad_records()

    def line_stats(self) -> DataFrame:
        return self.csv.line_stats()

    def csv_facts(self) -> DataFrame:
        """Per folder CSV file: size, hidden, lines, data records, malformed.

        Kept once; its inputs are computed inside the same job.
        """
        bad = self.bad_records().groupBy("file_id").agg(F.count(F.lit(1)).alias("n_bad"))
        f = self.files.where(F.col("kind") == "csv")
        facts = (f.join(self.line_stats(), "file_id", "left").join(bad, "file_id", "left")
                 .select("file_id", "file_name", "stem", "size_bytes", "hidden", "path",
                         F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                         F.coalesce("n_records", F.lit(0)).alias("n_records"),
                         F.coalesce("n_bad", F.lit(0)).alias("n_bad")))
        return self._keep("csv_facts", facts)

    # ---------------------------------------------------------- workbook facts
    def sheets(self) -> DataFrame:
        return self._keep("sheets", wb.sheet_grid(self.cells))

    def unreadable_ids(self) -> DataFrame:
        return self.cells.where(F.col("cell_type") == wb.ERROR_FILE).select("file_id").distinct()

    # ---------------------------------------------------------- decisions
    def plan(self, collide_on: str | None = "table_name", ok_status: str = LOADED) -> DataFrame:
        """One outcome row per file, or per sheet of a readable workbook.

        Adds sheet_index (null for file rows) and kind to OUTCOME_COLUMNS.
        With ``collide_on`` None, name collisions are left undecided.
        """
        return self._keep(f"plan-{collide_on}-{ok_status}", _plan(self, collide_on, ok_status))

    # ---------------------------------------------------------- typed rows
    def csv_types(self) -> DataFrame:
        ok = self.csv_ok_ids()
        values = csv_audit.field_values(self.csv.records.join(ok, "file_id", "left_semi"))
        return self._keep("csv_types", csv_audit.column_types(values, self.headers().join(ok, "file_id", "left_semi")))

    def csv_ok_ids(self) -> DataFrame:
        facts = self.csv_facts()
        return facts.where(~F.col("hidden") & (F.col("size_bytes") > 0) & (F.col("n_bad") == 0)
                           & (F.col("n_records") > 0)).select("file_id")

    def sheet_types(self) -> DataFrame:
        return self._keep("sheet_types", wb.sheet_column_types(self.cells))


def _plan(scan: FolderScan, collide_on: str, ok_status: str) -> DataFrame:
    facts = scan.csv_facts()
    csv_rows = facts.select(
        "file_id", "file_name", F.lit(None).cast("string").alias("sheet_name"),
        F.lit(None).cast("int").alias("sheet_index"), "stem",
        F.when(F.col("hidden"), F.lit(HIDDEN_NAME))
        .when(F.col("size_bytes") == 0, F.lit(EMPTY))
        .when(F.col("n_bad") > 0, F.lit(MALFORMED))
        .when(F.col("n_records") == 0, F.lit(EMPTY)).alias("fail"),
        F.col("n_records").alias("n_rows"), F.lit("csv").alias("kind"))

    xl = scan.files.where(F.col("kind") == "excel")
    unreadable = scan.unreadable_ids().withColumn("unreadable", F.lit(True))
    sheets = scan.sheets()
    per_file = sheets.groupBy("file_id").agg(F.max("n_rows").alias("max_rows"))
    xl_facts = xl.join(unreadable, "file_id", "left").join(per_file, "file_id", "left")
    xl_fail = (F.when(F.col("hidden"), F.lit(HIDDEN_NAME))
               .when(F.col("size_bytes") == 0, F.lit(EMPTY))
               .when(F.coalesce(F.col("unreadable"), F.lit(False)) | F.col("max_rows").isNull(), F.lit(UNREADABLE))
               .when(F.col("max_rows") == 0, F.lit(EMPTY)))
    xl_facts = xl_facts.withColumn("fail", xl_fail)
    xl_file_rows = xl_facts.where(F.col("fail").isNotNull()).select(
        "file_id", "file_name", F.lit(None).cast("string").alias("sheet_name"),
        F.lit(None).cast("int").alias("sheet_index"), "stem", "fail",
        F.lit(None).cast("bigint").alias("n_rows"), F.lit("excel").alias("kind"))
    good_books = xl_facts.where(F.col("fail").isNull()).select("file_id", "file_name", "stem")
    sheet_rows = good_books.join(sheets, "file_id").select(
        "file_id", "file_name", "sheet_name", F.col("sheet_index").cast("int"), "stem",
        F.when(F.col("n_rows") == 0, F.lit(EMPTY_SHEET)).alias("fail"),
        F.col("n_rows").cast("bigint"), F.lit("excel").alias("kind"))

    rows = csv_rows.unionByName(xl_file_rows).unionByName(sheet_rows)
    rows = rows.withColumn("dataset", F.when(F.col("fail").isNull() | (F.col("fail") == EMPTY_SHEET),
                                             dataset_name(F.col("stem"), F.col("sheet_name"))))
    rows = rows.withColumn("table_name", safe_table_name(F.col("dataset")))
    candidate = F.col("fail").isNull()
    if collide_on is None:
        # undecided: each dataset competes only with itself
        rows = rows.withColumn("__own", F.concat_ws(":", F.col("file_id").cast("string"),
                                                    F.coalesce(F.col("sheet_index"), F.lit(-1)).cast("string")))
        collide_on = "__own"
    order = Window.partitionBy(collide_on).orderBy("file_name", F.col("sheet_index").asc_nulls_first(), "file_id")
    # only candidate datasets compete for a name; the first in file order wins
    cand = rows.where(candidate).withColumn("crank", F.row_number().over(order)) \
        .select("file_id", F.coalesce("sheet_index", F.lit(-1)).alias("sk"), "crank")
    ranked = rows.withColumn("sk", F.coalesce("sheet_index", F.lit(-1))).join(cand, ["file_id", "sk"], "left")
    status = (F.when(F.col("fail") == EMPTY_SHEET, F.lit(SKIPPED))
              .when(F.col("fail").isNotNull(), F.lit(FAILED))
              .when(F.col("crank") > 1, F.lit(FAILED))
              .otherwise(F.lit(ok_status)))
    reason = F.when(F.col("fail").isNotNull(), F.col("fail")).when(F.col("crank") > 1, F.lit(NAME_COLLISION))
    formed = F.col("fail").isNull() | (F.col("fail") == EMPTY_SHEET)
    return ranked.select(
        "file_id", "file_name", "sheet_name", "sheet_index", "kind",
        F.when(formed, F.col("dataset")).alias("dataset"),
        F.when(formed, F.col("table_name")).alias("table_name"),
        status.alias("status"), reason.alias("reason"),
        F.when(status == ok_status, F.col("n_rows")).cast("bigint").alias("n_rows"))


def outcomes(plan: DataFrame) -> DataFrame:
    return plan.select(*OUTCOME_COLUMNS)


def dataset_rows(scan: FolderScan, plan: DataFrame, ok_status: str = LOADED):
    """Rows and column metadata of every dataset the plan accepts.

    Returns (rows, meta): rows has table_name, dataset, file_id, sheet_index,
    record_no and values (null-normalized text, one per column); meta has
    table_name, dataset, file_id, sheet_index, names and types, one row per
    dataset.
    """
    ok = plan.where(F.col("status") == ok_status)
    ok_csv = ok.where(F.col("kind") == "csv").select("file_id", "dataset", "table_name")
    heads = scan.headers().join(ok_csv, "file_id")
    if scan.store:
        # a stored table's size is known, so records aren't shuffled to meet it while it is small
        heads = stored(heads, "accepted-files")
    types = scan.csv_types().join(ok_csv.select("file_id"), "file_id", "left_semi")
    csv_rows = csv_audit.record_values(scan.csv.records, heads, keep=["table_name", "dataset"]) \
        .select("table_name", "dataset", "file_id", F.lit(None).cast("int").alias("sheet_index"),
                "record_no", "values")
    csv_meta = heads.join(types.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("col_index", "column_type"))).alias("t")), "file_id").select(
        "table_name", "dataset", "file_id", F.lit(None).cast("int").alias("sheet_index"), "names",
        F.transform("t", lambda x: x["column_type"]).alias("types"))

    ok_xl = ok.where(F.col("kind") == "excel").select("file_id", "sheet_index", "dataset", "table_name")
    grid = scan.sheets().join(ok_xl, ["file_id", "sheet_index"])
    stypes = scan.sheet_types()
    type_arr = grid.select("file_id", "sheet_index", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("col_index")) \
        .join(stypes, ["file_id", "sheet_index", "col_index"], "left") \
        .groupBy("file_id", "sheet_index").agg(
            F.array_sort(F.collect_list(F.struct("col_index", F.coalesce("column_type", F.lit(DOUBLE)).alias("ct"))))
            .alias("t"))
    xl_meta = grid.join(type_arr, ["file_id", "sheet_index"]).select(
        "table_name", "dataset", "file_id", "sheet_index", "names",
        F.transform("t", lambda x: x["ct"]).alias("types"))
    grid_rows = grid.select("file_id", "sheet_index", "table_name", "dataset", "width",
                            F.explode(F.sequence(F.lit(2), F.col("last_row").cast("bigint"))).alias("row_no")) \
        .where(F.col("row_no") >= 2)
    cell_maps = scan.cells.where(F.col("row_no") >= 2).groupBy("file_id", "sheet_index", "row_no").agg(
        F.map_from_entries(F.collect_list(F.struct("col_no", "value"))).alias("m"))
    joined = grid_rows.join(cell_maps, ["file_id", "sheet_index", "row_no"], "left")
    values = F.transform(F.sequence(F.lit(1), F.col("width")), lambda c: F.col("m")[c])
    xl_rows = joined.select("table_name", "dataset", "file_id", F.col("sheet_index").cast("int"),
                            (F.col("row_no") - 1).alias("record_no"),
                            F.when(F.col("m").isNull(),
                                   F.transform(F.sequence(F.lit(1), F.col("width")), lambda c: F.lit(None).cast("string")))
                            .otherwise(values).alias("values"))
    return csv_rows.unionByName(xl_rows), csv_meta.unionByName(xl_meta)


def column_types(meta: DataFrame) -> DataFrame:
    """One row per dataset and column with the Spark type it is written with."""
    column = F.posexplode(F.arrays_zip(F.col("names").alias("name"), F.col("types").alias("type")))
    written = F.when(F.col("col.type") == TIMESTAMP, SPARK_TYPES[TIMESTAMP]).otherwise(F.col("col.type"))
    return meta.select("dataset", column).select("dataset", F.col("pos").alias("col_index"),
                                                 F.col("col.name").alias("column_name"), written.alias("column_type"))


def canonical_value(v, t):
    """A value as compared for duplicates: typed, NaN as null, -0.0 as 0.0."""
    # a signed NaN doesn't cast and so is null too; adding 0.0 turns -0.0 into 0.0
    number = F.nanvl(v.try_cast("double") + F.lit(0.0), F.lit(None).cast("double")).cast("string")
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(t == BIGINT, v.cast("bigint").cast("string"))
            .when(t == DOUBLE, number)
            .when(t == BOOLEAN, F.lower(v))
            .when(t == TIMESTAMP, v.cast("timestamp_ntz").cast("string"))
            .otherwise(v))


def comparable_rows(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Every record as dataset and vals, texts that are equal where the typed values are."""
    return rows.join(meta.select("table_name", "types"), "table_name").select(
        "dataset", F.transform(F.arrays_zip(F.col("values").alias("v"), F.col("types").alias("t")),
                               lambda z: canonical_value(z["v"], z["t"])).alias("vals"))


def profile_rows(rows: DataFrame, meta: DataFrame) -> DataFrame:
    """Per dataset: rows, columns, missing cells and duplicate rows.

    Typed values compare, so '1' and '1.0' in a double column are equal; NaN
    counts as missing and equals null. One grouping on (dataset, row) whose
    map side already merges repeated rows.
    """
    groups = comparable_rows(rows, meta).groupBy("dataset", "vals").agg(F.count(F.lit(1)).alias("copies"))
    per = groups.select("dataset", "copies",
                        (F.size(F.filter("vals", lambda v: v.isNull())) * F.col("copies")).alias("missing"))
    agg = per.groupBy("dataset").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.sum("missing").cast("bigint").alias("null_cells"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("duplicate_rows"))
    return agg.join(meta.select("dataset", F.size("names").cast("bigint").alias("n_cols")), "dataset").select(
        "dataset", "n_rows", "n_cols", "null_cells", "duplicate_rows")


PROFILE_SCHEMA = ("run string, dataset string, n_rows bigint, n_cols bigint, null_cells bigint, "
                  "duplicate_rows bigint")

TABLES_SCHEMA = "run string, saved_at timestamp, table_name string, path string"
COLUMNS_SCHEMA = "run string, table_name string, column_name string, column_type string"

SPARK_TYPES = {BIGINT: "bigint", DOUBLE: "double", BOOLEAN: "boolean", TIMESTAMP: "timestamp_ntz"}


def typed_frame(staged: DataFrame, names: list[str], types: list[str], keep: list[str] | None = None) -> DataFrame:
    """Columns of one dataset layout from staged text values (plus ``keep`` columns)."""
    cols = []
    for i, (n, t) in enumerate(zip(names, types)):
        v = F.col("values")[i]
        typed = as_double(v) if t == DOUBLE else v.cast(SPARK_TYPES[t]) if t in SPARK_TYPES else v
        cols.append(typed.alias(n))
    return staged.select(*cols, *[F.col(k) for k in (keep or [])])


def free_name(wanted: str, taken: list[str]) -> str:
    """``wanted``, with as many underscores behind it as it takes to differ from all ``taken`` names in any case."""
    lowered = {name.lower() for name in taken}
    while wanted in lowered:
        wanted += "_"
    return wanted


@dataclass
class LoadResult:
    table_name: str
    written: int
    expected: int
    ok: bool
    path: str
    reason: str | None = None


def layout_key() -> Column:
    """What datasets with the same column names and types share."""
    return F.md5(F.to_json(F.struct("names", "types")))


def stage_rows(rows: DataFrame, meta: DataFrame, path: str) -> DataFrame:
    """Write every dataset's rows once to ``path``, partitioned by the dataset's layout, and read them back.

    Profiles and the writes of each layout then read the stored rows instead of
    parsing the folder again; each layout reads only its own partition.
    """
    keyed = rows.join(meta.select("table_name", layout_key().alias("layout")), "table_name")
    keyed.write.mode("errorifexists").partitionBy("layout").parquet(path)
    # the schema keeps layouts text and holds for a folder without any row
    return rows.sparkSession.read.schema(keyed.schema).parquet(path)


def write_datasets(spark: SparkSession, staged: DataFrame, meta: DataFrame, profiles: DataFrame,
                   out_dir: str, schema: str | None, register: bool,
                   parallelism: int = 8, stop_after: int | None = None) -> list[LoadResult]:
    """Write each dataset as Snappy Parquet, check its count, then register it.

    ``staged`` comes from ``stage_rows``. Datasets with the same layout (column names and types) are written by
    one job, partitioned by a dataset key, so the number of jobs follows the
    number of layouts rather than the number of files; each dataset's folder
    is one partition of that write. Written counts are read back per dataset
    in one aggregation per layout. A dataset whose written count differs
    from its profile is not registered. Without ``register`` each dataset moves to
    ``<out_dir>/<dataset>.parquet``; what was there before moves below ``_replaced``.
    ``stop_after`` interrupts the run after that many layouts, as a crash would.
    """
    plan = (meta.join(profiles.select("dataset", "n_rows"), "dataset")
            .select("table_name", "dataset", "names", "types", "n_rows", layout_key().alias("layout")).collect())
    if register and schema:
        catalog.ensure_schema(spark, schema)
        catalog.finish_swaps(spark, schema)
    items = sorted(plan, key=lambda r: r["table_name"])
    keys = {r["table_name"]: f"d{i:08d}" for i, r in enumerate(items)}
    layouts: dict[str, list] = {}
    for r in items:
        layouts.setdefault(r["layout"], []).append(r)

    def load(layout) -> list[LoadResult]:
        key, members = layout
        names, types = members[0]["names"], members[0]["types"]
        key_name = free_name("dataset_key", names)
        # one row per dataset: names already held by the driver, so its size is known
        which = spark.createDataFrame([(m["table_name"], keys[m["table_name"]]) for m in members],
                                      f"table_name string, `{key_name}` string")
        part = staged.where(F.col("layout") == key).join(F.broadcast(which), "table_name")
        frame = typed_frame(part, names, types, keep=[key_name])
        root = f"{out_dir.rstrip('/')}/_layouts/v-{uuid.uuid4().hex[:16]}"
        frame.write.mode("errorifexists").option("compression", "snappy").partitionBy(key_name).parquet(root)
        counts = {r[key_name]: r["n"] for r in spark.read.schema(f"`{key_name}` string").parquet(root).groupBy(key_name)
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
        data_schema = frame.drop(key_name).schema

        def place(m) -> LoadResult:
            key = keys[m["table_name"]]
            path = f"{root}/{key_name}={key}"
            written = counts.get(key, 0)
            ok = written == m["n_rows"]
            if ok and register and schema:
                catalog.swap_in(spark, schema, m["table_name"], path, data_schema)
            elif ok:
                name = f"{m['dataset']}.parquet"
                target = f"{out_dir.rstrip('/')}/{name}"
                loose_files.move_folder(spark, path, target,
                                        f"{out_dir.rstrip('/')}/_replaced/{uuid.uuid4().hex[:16]}/{name}")
                path = target
            return LoadResult(m["table_name"], written, m["n_rows"], ok, path, None if ok else COUNT_MISMATCH)

        return list(tables.map(place, members))

    def guarded(layout) -> list[LoadResult]:
        try:
            return load(layout)
        except Exception:
            # a failed write fails its own datasets only; their old tables stay
            LOG.exception("could not write %s", ", ".join(m["dataset"] for m in layout[1]))
            return [LoadResult(m["table_name"], -1, m["n_rows"], False, "", WRITE_FAILED) for m in layout[1]]

    groups = sorted(layouts.items(), key=lambda kv: kv[1][0]["table_name"])
    done: list[LoadResult] = []
    # many datasets can share one layout, so their tables are registered side by side too
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool, ThreadPoolExecutor(max_workers=max(1, parallelism)) as tables:
        if stop_after is not None:
            for g in groups[:stop_after]:
                done.extend(load(g))
            raise InterruptedError(f"stopped after {stop_after} layouts")
        for results in pool.map(guarded, groups):
            done.extend(results)
    return done


def load_plan(spark: SparkSession, scan: FolderScan, plan: DataFrame, out_dir: str,
              schema: str | None, register: bool, ok_status: str,
              stop_after: int | None = None, run: str | None = None) -> DataFrame:
    """Stage, profile, write and (optionally) register the datasets of a plan.

    The profiles and column types of the datasets that were written are added to those of earlier runs,
    under the name ``run`` or, without one, the time.
    """
    out_dir = out_dir.rstrip("/")
    rows, meta = dataset_rows(scan, plan, ok_status)
    meta = stored(meta, "datasets")
    run = run or datetime.now(timezone.utc).isoformat()
    staging = f"{out_dir}/_staged/run-{uuid.uuid4().hex[:12]}"
    staged = stage_rows(rows, meta, staging)
    profiles = stored(profile_rows(staged, meta), "profiles")
    results = write_datasets(spark, staged, meta, profiles, out_dir, schema, register,
                             stop_after=stop_after)
    out = apply_load_results(spark, plan, results, ok_status)
    loaded = out.where(F.col("status") == ok_status).select("dataset", "table_name")
    profiles.join(loaded, "dataset", "left_semi") \
        .select(F.lit(run).alias("run"), "*").write.mode("append").parquet(f"{out_dir}/_profiles")
    column_types(meta).join(loaded, "dataset").select(F.lit(run).alias("run"), "table_name", "column_name", "column_type") \
        .write.mode("append").parquet(f"{out_dir}/_columns")
    if register:
        now = datetime.now(timezone.utc)
        spark.createDataFrame([(run, now, r.table_name, r.path) for r in results if r.ok], TABLES_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{out_dir}/_tables")
    loose_files.remove_own_folder(spark, staging)
    return out


def saved_profiles(spark: SparkSession, root: str, schema: str = "bronze") -> DataFrame:
    """Profiles of every run that loaded ``schema`` from ``root``."""
    return spark.read.schema(PROFILE_SCHEMA).parquet(f"{root.rstrip('/')}/{schema}/_profiles")


def compare_runs(profiles: DataFrame, old_run: str, new_run: str) -> DataFrame:
    """Rows, missing cells and duplicate rows of every dataset in two runs; null where a run lacks it."""
    def figures(run: str, prefix: str) -> DataFrame:
        return profiles.where(F.col("run") == run).select(
            "dataset", F.col("n_rows").alias(f"{prefix}_rows"), F.col("null_cells").alias(f"{prefix}_null_cells"),
            F.col("duplicate_rows").alias(f"{prefix}_duplicate_rows"))

    return figures(old_run, "old").join(figures(new_run, "new"), "dataset", "full").select(
        "dataset", "old_rows", "new_rows", "old_null_cells", "new_null_cells",
        "old_duplicate_rows", "new_duplicate_rows")


def saved_columns(spark: SparkSession, root: str, schema: str = "bronze") -> DataFrame:
    """Columns and types of every table, by run that loaded ``schema`` from ``root``."""
    return spark.read.schema(COLUMNS_SCHEMA).parquet(f"{root.rstrip('/')}/{schema}/_columns")


def schema_drift(columns: DataFrame, old_run: str, new_run: str) -> DataFrame:
    """Columns added, removed or retyped between two runs, in the tables that both loaded."""
    def of(run: str, column_type: str) -> DataFrame:
        return columns.where(F.col("run") == run).select("table_name", "column_name", F.col("column_type").alias(column_type))

    old, new = of(old_run, "old_type"), of(new_run, "new_type")
    both = old.select("table_name").distinct().join(new.select("table_name"), "table_name", "left_semi")
    change = (F.when(F.col("old_type").isNull(), F.lit("added")).when(F.col("new_type").isNull(), F.lit("removed"))
              .when(F.col("old_type") != F.col("new_type"), F.lit("retyped")))
    return (old.join(new, ["table_name", "column_name"], "full").withColumn("change", change).where("change is not null")
            .join(both, "table_name", "left_semi").select("table_name", "column_name", "change", "old_type", "new_type"))


def restore_run(spark: SparkSession, root: str, run: str, schema: str = "bronze") -> DataFrame:
    """Put the tables of ``schema`` back to what ``run`` left, undoing all runs after it.

    Every run notes where it wrote each table, and written folders are kept. So this moves tables back
    to their earlier folders and drops those that only later runs made; it reads no delivered file again. It can be
    repeated, also after a stop. Tables that no run from ``root`` loaded stay as they are.
    Returns table_name, change ('restored', 'removed', or 'kept' if no later run loaded it) and n_rows, null if removed.
    """
    saved = spark.read.schema(TABLES_SCHEMA).parquet(f"{root.rstrip('/')}/{schema}/_tables")
    last = saved.where(F.col("run") == run).agg(F.max("saved_at").alias("last")).first()["last"]
    if last is None:
        raise ValueError(f"no run {run!r} has loaded {schema} from {root}")
    until = F.col("saved_at") <= F.lit(last)
    tables = saved.groupBy("table_name").agg(
        F.max_by(F.when(until, F.col("path")), F.when(until, F.col("saved_at"))).alias("path"),
        F.bool_or(~until).alias("changed")).collect()

    def restore(table) -> tuple[str, str]:
        name = table["table_name"]
        if table["path"] is None:
            catalog.drop_object(spark, schema, name)
            return name, "removed"
        if table["changed"]:
            catalog.swap_in(spark, schema, name, table["path"])
        return name, "restored" if table["changed"] else "kept"

    with ThreadPoolExecutor(max_workers=8) as pool:
        changes = spark.createDataFrame(list(pool.map(restore, tables)), "table_name string, change string")
    return changes.join(catalog.table_inventory(spark, schema), "table_name", "left").select("table_name", "change", "n_rows")


def apply_load_results(spark: SparkSession, plan: DataFrame, results: list[LoadResult],
                       ok_status: str) -> DataFrame:
    """Outcome rows after loading: a dataset with a wrong written count fails."""
    bad = [(r.table_name, r.reason or COUNT_MISMATCH) for r in results if not r.ok]
    out = outcomes(plan)
    if not bad:
        return out
    bad_df = spark.createDataFrame(bad, "bad_table string, load_reason string")
    j = out.join(bad_df, (out["table_name"] == bad_df["bad_table"]) & (out["status"] == ok_status), "left")
    mism = F.col("load_reason").isNotNull()
    return j.select("file_id", "file_name", "sheet_name", "dataset", "table_name",
                    F.when(mism, F.lit(FAILED)).otherwise(F.col("status")).alias("status"),
                    F.when(mism, F.col("load_reason")).otherwise(F.col("reason")).alias("reason"),
                    F.when(mism, F.lit(None).cast("bigint")).otherwise(F.col("n_rows")).alias("n_rows"))


def ingest_raw_folder(spark: SparkSession, folder: RawFolder, root: str, schema: str = "bronze",
                      scan: FolderScan | None = None, stop_after: int | None = None,
                      run: str | None = None) -> DataFrame:
    """Convert every file of the folder, load each dataset as ``schema.<table_name>``.

    Returns one outcome row per file, or per sheet of a readable workbook.
    Rerunning gives the same tables and outcomes.
    """
    scan = scan or FolderScan(folder)
    plan = scan.plan("table_name", LOADED)
    return load_plan(spark, scan, plan, f"{root.rstrip('/')}/{schema}", schema, True, LOADED, stop_after, run)


def convert_raw_files(spark: SparkSession, folder: RawFolder, out_dir: str,
                      scan: FolderScan | None = None) -> DataFrame:
    """Convert each raw file to Parquet datasets ``<out_dir>/<dataset>.parquet`` without registering tables.

    Collisions are decided on the dataset name; accepted rows are 'converted'.
    """
    scan = scan or FolderScan(folder)
    # datasets, not table names, must be unique here, so outputs are keyed by dataset
    plan = scan.plan("dataset", CONVERTED).withColumn("table_name", F.col("dataset"))
    out = load_plan(spark, scan, plan, out_dir, None, False, CONVERTED)
    return out.select("file_id", "file_name", "sheet_name", "dataset", "status", "reason", "n_rows")


def ingest_directory(spark: SparkSession, path: str, root: str, schema: str = "bronze") -> DataFrame:
    """Ingest the files of a real folder; outcomes as ``ingest_raw_folder``, without file ids."""
    return ingest_raw_folder(spark, RawFolder.from_path(spark, path), root, schema).drop("file_id")


def load_parquet_directory(spark: SparkSession, path: str, root: str, schema: str = "bronze",
                           parallelism: int = 8) -> DataFrame:
    """Load every ``<dataset>.parquet`` in a folder as table ``schema.<table_name>``.

    Of datasets with the same table name the first is loaded. One that can't be
    read or written fails alone. Returns one row per dataset.
    """
    names = [(n.removesuffix(".parquet"),) for n in loose_files.dataset_folders(spark, path)]
    order = Window.partitionBy("table_name").orderBy("dataset")
    found = (spark.createDataFrame(names, "dataset string").withColumn("table_name", safe_table_name(F.col("dataset")))
             .withColumn("place", F.row_number().over(order)).collect())
    catalog.ensure_schema(spark, schema)
    catalog.finish_swaps(spark, schema)

    def source_of(row) -> str:
        return loose_files.exact_path(f"{path.rstrip('/')}/{row['dataset']}.parquet")

    def read_schema(row):
        try:
            return spark.read.parquet(source_of(row)).schema
        except Exception:
            LOG.exception("could not read %s", row["dataset"])
            return None

    def load(row) -> tuple:
        try:
            table = catalog.replace_table(spark, spark.read.parquet(source_of(row)), schema, row["table_name"], root)
            return row["dataset"], row["table_name"], LOADED, None, table.count(), len(table.columns)
        except Exception:
            LOG.exception("could not load %s", row["dataset"])
            return row["dataset"], row["table_name"], FAILED, WRITE_FAILED, None, None

    def load_layout(layout) -> list[tuple]:
        columns, members = layout
        if len(members) == 1:
            return [load(members[0])]
        try:
            written = _copy_datasets(spark, path, [m["dataset"] for m in members], columns, f"{root.rstrip('/')}/{schema}/_layouts")
        except Exception:
            # one of them can't be read or written, so each is loaded alone
            LOG.exception("could not write %d datasets together", len(members))
            return [load(m) for m in members]

        def register(row) -> tuple:
            # a dataset without rows leaves no folder in a shared write
            if row["dataset"] not in written:
                return load(row)
            folder, n_rows = written[row["dataset"]]
            try:
                catalog.swap_in(spark, schema, row["table_name"], folder, columns)
            except Exception:
                LOG.exception("could not load %s", row["dataset"])
                return row["dataset"], row["table_name"], FAILED, WRITE_FAILED, None, None
            return row["dataset"], row["table_name"], LOADED, None, n_rows, len(columns)

        return list(tables.map(register, members))

    rows = [(r["dataset"], r["table_name"], FAILED, NAME_COLLISION, None, None) for r in found if r["place"] > 1]
    with ThreadPoolExecutor(max_workers=parallelism) as pool, ThreadPoolExecutor(max_workers=parallelism) as tables:
        layouts: dict[str, tuple] = {}
        first = [r for r in found if r["place"] == 1]
        for row, columns in zip(first, pool.map(read_schema, first), strict=True):
            if columns is None:
                rows.append((row["dataset"], row["table_name"], FAILED, WRITE_FAILED, None, None))
            else:
                layouts.setdefault(columns.json(), (columns, []))[1].append(row)
        for loaded in pool.map(load_layout, layouts.values()):
            rows.extend(loaded)
    return spark.createDataFrame(rows, "dataset string, table_name string, status string, reason string, "
                                       "n_rows bigint, n_cols bigint")


def _copy_datasets(spark: SparkSession, path: str, datasets: list[str], columns: StructType, out_dir: str) -> dict[str, tuple[str, int]]:
    """Copy datasets of one layout from folder ``path`` in one job; returns the new folder and rows read back of each that has rows."""
    key_name = free_name("dataset_key", columns.names)
    keys = {name: f"d{i:08d}" for i, name in enumerate(datasets)}
    sources = [loose_files.exact_path(f"{path.rstrip('/')}/{name}.parquet") for name in datasets]
    # Spark gives paths as in a URL, where a plus sign stands for itself
    file = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    name = F.regexp_extract(file, rf"/\Q{path.rstrip('/').rpartition('/')[2]}\E/([^/]+)\.parquet(/[^/]+)?$", 1)
    key_map = spark.createDataFrame(list(keys.items()), f"__dataset string, `{key_name}` string")
    rows = spark.read.schema(columns).parquet(*sources)
    keyed = rows.select(F.struct(*(F.col(catalog.quote_ident(c)) for c in columns.names)).alias("row"), name.alias("__dataset"))
    root = f"{out_dir}/v-{uuid.uuid4().hex[:16]}"
    keyed.join(F.broadcast(key_map), "__dataset", "left").select("row.*", key_name) \
        .write.mode("errorifexists").option("compression", "snappy").partitionBy(key_name).parquet(root)
    counts = {r[key_name]: r["n"] for r in spark.read.schema(f"`{key_name}` string").parquet(root).groupBy(key_name)
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts.keys() <= set(keys.values()):
        raise ValueError("rows of files that belong to no dataset")
    return {name: (f"{root}/{key_name}={key}", counts[key]) for name, key in keys.items() if key in counts}


def ingest_summary(outcome_rows: DataFrame) -> DataFrame:
    """Loaded datasets, failures (file-level ones once) and distinct files."""
    return outcome_rows.agg(
        F.count_if(F.col("status") == LOADED).cast("bigint").alias("successful"),
        F.count_if(F.col("status") == FAILED).cast("bigint").alias("failed"),
        F.count_distinct("file_id").cast("bigint").alias("total_files"))


def skip_empty(scan: FolderScan) -> DataFrame:
    """Files and sheets that give no dataset because they are empty."""
    facts = scan.csv_facts()
    csv = facts.where(~F.col("hidden") & ((F.col("size_bytes") == 0) | ((F.col("n_bad") == 0) & (F.col("n_records") == 0))))
    csv = csv.select("file_id", F.lit(None).cast("string").alias("sheet_name"),
                     F.when(F.col("size_bytes") == 0, F.lit("zero_bytes")).otherwise(F.lit("no_rows")).alias("reason"))
    xl = scan.files.where((F.col("kind") == "excel") & ~F.col("hidden"))
    zero = xl.where(F.col("size_bytes") == 0).select(
        "file_id", F.lit(None).cast("string").alias("sheet_name"), F.lit("zero_bytes").alias("reason"))
    sheets = scan.sheets().join(xl.select("file_id"), "file_id", "left_semi") \
        .join(scan.unreadable_ids(), "file_id", "left_anti")
    per_file = sheets.groupBy("file_id").agg(F.max("n_rows").alias("max_rows"))
    no_sheets = per_file.where(F.col("max_rows") == 0).select(
        "file_id", F.lit(None).cast("string").alias("sheet_name"), F.lit("no_sheets").alias("reason"))
    empty_sheets = sheets.join(per_file.where(F.col("max_rows") > 0), "file_id", "left_semi") \
        .where(F.col("n_rows") == 0).select("file_id", "sheet_name", F.lit("empty_sheet").alias("reason"))
    return reduce(DataFrame.unionByName, [csv, zero, no_sheets, empty_sheets])


QUARANTINE_REASONS = (MALFORMED, UNREADABLE, HIDDEN_NAME)


def quarantine_failed_files(scan: FolderScan, out_dir: str) -> DataFrame:
    """Copy every file that failed as malformed, unreadable or hidden to
    ``<out_dir>/<file_id>_<file name>``, and list each with its reason.

    CSV files are rebuilt from their lines joined by LF; workbooks are copied as
    stored. A listed file without stored bytes has no copy.
    """
    plan = scan.plan()
    failed = (plan.where((F.col("status") == FAILED) & F.col("reason").isin(*QUARANTINE_REASONS))
              .select("file_id", "reason").distinct())
    listed = stored(failed.join(scan.files.select("file_id", "path", "size_bytes", "kind"), "file_id"), "quarantined")
    names = listed.select("file_id", F.concat_ws("_", "file_id", file_name("path")).alias("name"))
    lines = scan.folder.lines.join(names, "file_id")
    first = lines.groupBy("file_id").agg(F.min("line_no").alias("first_line"))
    csv = lines.join(first, "file_id").select("name", F.col("line_no").alias("piece_no"), F.when(
        F.col("line_no") == F.col("first_line"), F.col("line"))
        .otherwise(F.concat(F.lit(bytearray(b"\n")), "line")).alias("content"))
    books = scan.folder.workbooks.join(names, "file_id").select("name", F.lit(0).cast("bigint").alias("piece_no"), "content")
    loose_files.write_files(csv.unionByName(books), out_dir)
    bad = scan.bad_records().groupBy("file_id").agg(F.count(F.lit(1)).alias("n_bad"))
    return listed.join(bad, "file_id", "left").select(
        "file_id", "path", "reason", "size_bytes",
        F.when(F.col("reason") == MALFORMED, F.coalesce("n_bad", F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("n_bad_records"))


def _possible_rivals(files: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen files and all that could form a table name of theirs.

    A table name starts with its file's stem, so the stem of one of two rivals
    starts with that of the other.
    """
    def stems(df: DataFrame) -> DataFrame:
        return df.select("file_id", safe_table_name(F.col("stem")).alias("stem"))

    def prefixes(df: DataFrame) -> DataFrame:
        return stems(df).select("file_id", F.explode(F.transform(
            F.sequence(F.lit(1), F.length("stem")), lambda n: F.col("stem").substr(F.lit(1), n))).alias("stem"))

    shorter = stems(files).join(prefixes(chosen).select("stem").distinct(), "stem", "left_semi")
    longer = prefixes(files).join(stems(chosen).select("stem").distinct(), "stem", "left_semi")
    return files.join(shorter.select("file_id").union(longer.select("file_id")), "file_id", "left_semi")


def ingest_since(spark: SparkSession, folder: RawFolder, root: str, cutoff, schema: str = "bronze") -> DataFrame:
    """Incremental run: load only current deliveries listed after ``cutoff``.

    Decisions and name collisions are those of a full run over the whole
    folder, but only the new deliveries and files that could compete with them
    for a table name are parsed. Other tables stay as they are.
    """
    files = landing_src.folder_with_flags(folder.landing, folder.raw_dir)
    recent = files.where(F.col("listed_at") > F.lit(cutoff))
    scan = FolderScan(folder, stored(_possible_rivals(files, recent), "rivals"))
    plan = scan.plan("table_name", LOADED).join(recent.select("file_id"), "file_id", "left_semi")
    return load_plan(spark, scan, plan, f"{root.rstrip('/')}/{schema}", schema, True, LOADED)
