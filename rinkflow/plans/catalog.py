"""Catalog tables and views with safe replacement.

Tables are external Parquet tables over versioned folders. Replacing one
writes a new version folder first, checks it, registers it under a staging
name and only then swaps names, so a failed or interrupted write never
touches the table readers see. Old version folders stay in place; this
module never deletes data.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.sources.files import exact_path

STAGING_MARK, REPLACED_MARK = "__staging_", "__replaced_"
SWAP_RECORD = "rinkflow.swap"
STOPPED_AFTER_SECONDS = 600


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(schema: str | None, name: str) -> str:
    return f"{quote_ident(schema)}.{quote_ident(name)}" if schema else quote_ident(name)


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create the schema if it is missing."""
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(schema)} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(schema)}")


def object_kind(spark: SparkSession, schema: str | None, name: str) -> str | None:
    """'table', 'view' or None for a persistent catalog object."""
    full = qualified(schema, name)
    if schema and not spark.catalog.databaseExists(schema):
        return None
    if not spark.catalog.tableExists(full):
        return None
    t = spark.catalog.getTable(full)
    if t.isTemporary:
        return None
    return "view" if t.tableType == "VIEW" else "table"


def drop_object(spark: SparkSession, schema: str | None, name: str) -> None:
    """Drop a table or view entry; external table data stays where it is."""
    kind = object_kind(spark, schema, name)
    if kind == "view":
        spark.sql(f"DROP VIEW IF EXISTS {qualified(schema, name)}")
    elif kind == "table":
        spark.sql(f"DROP TABLE IF EXISTS {qualified(schema, name)}")


def write_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as Snappy Parquet into a new version folder of a table."""
    path = f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex[:16]}"
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)
    return path


def swap_in(spark: SparkSession, schema: str, name: str, path: str, table_schema=None) -> None:
    """Point ``schema.name`` at the Parquet folder ``path``.

    When a table of that name already has the same columns, its location is
    moved in one catalog operation, so readers see the old rows or the new
    ones and never a missing table. A name that is free is taken in one operation too. Otherwise the folder is registered under
    a staging name first. Then the old object is renamed aside, the staged one
    takes its name, and the old one is dropped. Both carry a record of their temporary name and the time,
    by which ``finish_swaps`` puts right what a stop between these steps leaves.
    """
    if table_schema is None:
        table_schema = spark.read.parquet(path).schema
    full = qualified(schema, name)
    kind = object_kind(spark, schema, name)
    if kind is None:
        spark.sql(f"CREATE TABLE {full} ({table_schema.toDDL()}) USING parquet LOCATION '{path}'")
        return
    if kind == "table" and spark.table(full).schema == table_schema:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {full}")
        return
    token = uuid.uuid4().hex[:8]
    staging, replaced = f"{name}{STAGING_MARK}{token}", f"{name}{REPLACED_MARK}{token}"
    spark.sql(f"CREATE TABLE {qualified(schema, staging)} ({table_schema.toDDL()}) USING parquet "
              f"TBLPROPERTIES ({_swap_record(staging)}) LOCATION '{path}'")
    spark.sql(f"ALTER {kind} {full} SET TBLPROPERTIES ({_swap_record(replaced)})")
    rename_object(spark, schema, name, replaced)
    rename_object(spark, schema, staging, name)
    drop_object(spark, schema, replaced)


def rename_object(spark: SparkSession, schema: str, old: str, new: str) -> None:
    """Rename a table or view; nothing happens if there is none."""
    kind = object_kind(spark, schema, old)
    if kind:
        spark.sql(f"ALTER {kind} {qualified(schema, old)} RENAME TO {qualified(schema, new)}")


def _swap_record(temporary_name: str) -> str:
    return f"'{SWAP_RECORD}' = '{int(time.time())} {temporary_name}'"


def finish_swaps(spark: SparkSession, schema: str, older_than: float = STOPPED_AFTER_SECONDS) -> None:
    """Give tables that a stopped swap left aside their names back, then drop its other leftovers.

    Only entries whose own record names them as part of a swap are touched, and only if the swap began over
    ``older_than`` seconds ago. A swap takes a few catalog steps, so a younger one may belong to a running job.
    """
    if not spark.catalog.databaseExists(schema):
        return
    for table in spark.catalog.listTables(schema, f"*{STAGING_MARK}*|*{REPLACED_MARK}*"):
        entry = table.name
        if table.isTemporary:
            continue
        record = spark.sql(f"SHOW TBLPROPERTIES {qualified(schema, entry)}").where(f"key = '{SWAP_RECORD}'").first()
        began, _, temporary_name = (record["value"] if record else "").partition(" ")
        if temporary_name != entry or time.time() - int(began) < older_than:
            continue
        name = entry.rpartition(REPLACED_MARK)[0]
        if name and object_kind(spark, schema, name) is None:
            rename_object(spark, schema, entry, name)
        else:
            drop_object(spark, schema, entry)


def replace_table(spark: SparkSession, df: DataFrame, schema: str, name: str, root: str,
                  expected_rows: int | None = None) -> DataFrame:
    """Fully replace ``schema.name`` with the rows of ``df``; reruns are idempotent.

    The schema is created if missing. If ``expected_rows`` is given and the
    written folder holds another count, the old table is kept and an error
    raised.
    """
    ensure_schema(spark, schema)
    path = write_version(df, f"{root.rstrip('/')}/{schema}/{name}")
    if expected_rows is not None:
        written = spark.read.parquet(path).count()
        if written != expected_rows:
            raise RuntimeError(f"{schema}.{name}: wrote {written} rows, expected {expected_rows}")
    swap_in(spark, schema, name, path)
    return spark.table(qualified(schema, name))


def materialize_table(spark: SparkSession, sql: str, name: str, root: str,
                      schema: str | None = None) -> DataFrame:
    """Store a query's result as a table; it stays fixed until rebuilt."""
    target_schema = schema or spark.catalog.currentDatabase()
    return replace_table(spark, spark.sql(sql), target_schema, name, root)


def materialize_view(spark: SparkSession, sql: str, name: str, schema: str | None = None) -> DataFrame:
    """Store a query as a view that reads current upstream data.

    Schema evolution lets ``SELECT *`` pick up columns added upstream. A
    table of the same name is dropped first, since a view cannot replace it.
    """
    target_schema = schema or spark.catalog.currentDatabase()
    if object_kind(spark, target_schema, name) == "table":
        drop_object(spark, target_schema, name)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(target_schema, name)} WITH SCHEMA EVOLUTION AS {sql}")
    return spark.table(qualified(target_schema, name))


def read_model(spark: SparkSession, name: str, schema: str | None = None) -> DataFrame:
    """Read a model's stored output by name."""
    return spark.table(qualified(schema or spark.catalog.currentDatabase(), name))


def table_names(spark: SparkSession, schema: str) -> DataFrame:
    """Names of the tables and views in ``schema``, temporary views excluded."""
    return spark.createDataFrame([(t.name,) for t in spark.catalog.listTables(schema) if not t.isTemporary],
                                 "table_name string")


def table_inventory(spark: SparkSession, schema: str) -> DataFrame:
    """Row counts of every table and view in ``schema``, temporary views excluded.

    All Parquet tables are counted by one scan, which reads no column and so only the files' footers. Views and
    partitioned or other tables are counted one by one.
    """
    facts = {name: F.regexp_extract("information", rf"(?m)^{label}: (.*)$", 1).alias(name) for name, label in (
        ("provider", "Provider"), ("location", "Location"), ("partitions", "Partition Columns"))}
    tables = spark.sql(f"SHOW TABLE EXTENDED IN {quote_ident(schema)} LIKE '*'").where("not isTemporary").select(
        F.col("tableName").alias("table_name"), *facts.values()).collect()
    plain = [t for t in tables if t["provider"] == "parquet" and t["location"] and t["partitions"] in ("", "[]")]
    counts = [spark.table(qualified(schema, t["table_name"])).agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(t["table_name"]).alias("table_name"), "n_rows") for t in tables if t not in plain]
    if plain:
        counts.append(_parquet_counts(spark, {t["table_name"]: t["location"] for t in plain}))
    return reduce(DataFrame.unionByName, counts, spark.createDataFrame([], "table_name string, n_rows bigint"))


def _parquet_counts(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    def folder(path: Column) -> Column:
        return F.regexp_replace(path, "^file:/+", "file:/")

    names = spark.createDataFrame(list(locations.items()), "table_name string, location string").select(
        "table_name", folder(F.col("location")).alias("folder"))
    rows = spark.read.schema("no_column int").parquet(*(exact_path(p) for p in sorted(set(locations.values()))))
    # Spark gives paths as in a URL, where a plus sign stands for itself
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    held = rows.groupBy(folder(F.regexp_replace(path, "/[^/]*$", "")).alias("folder")).agg(F.count(F.lit(1)).alias("n_rows"))
    return names.join(held, "folder", "left").select("table_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
