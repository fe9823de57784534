"""Real folders and loose files: reading a raw folder, copying files, moving written datasets."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkflow.functions.names import EXCEL_SUFFIXES

LISTING_SCHEMA = "file_id bigint, path string, size_bytes bigint, modified_at timestamp_ntz, listed_at timestamp_ntz"
LINES_SCHEMA, BOOKS_SCHEMA = "file_id bigint, line_no bigint, line binary", "file_id bigint, content binary"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it knows it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_folder(spark: SparkSession, folder: str) -> list[tuple[str, int, datetime]]:
    """Name, size and modification time of each file directly in ``folder``; none if it is missing."""
    fs, path = _file_system(spark, folder)
    if not fs.exists(path):
        return []
    return sorted((s.getPath().getName(), s.getLen(),
                   datetime.fromtimestamp(s.getModificationTime() / 1000, timezone.utc).replace(tzinfo=None))
                  for s in fs.listStatus(path) if s.isFile())


def dataset_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` that end in '.parquet'; none if it is missing."""
    fs, path = _file_system(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(n for n in (s.getPath().getName() for s in fs.listStatus(path)) if n.endswith(".parquet"))


def exact_path(path: str) -> str:
    """A path whose brackets and stars Spark's readers take as they are, not as patterns."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def move_folder(spark: SparkSession, source: str, target: str, aside: str) -> None:
    """Move ``source`` to ``target``. What was there before moves to ``aside`` and is kept."""
    fs, source_path = _file_system(spark, source)
    _, target_path = _file_system(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        _, aside_path = _file_system(spark, aside)
        fs.mkdirs(aside_path.getParent())
        if not fs.rename(target_path, aside_path):
            raise OSError(f"could not move {target} aside")
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling run wrote itself."""
    fs, path = _file_system(spark, folder)
    fs.delete(path, True)


def read_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The files directly in a folder as three tables: listing, CSV lines and workbook bytes.

    Lines keep their bytes and order; only a byte-order mark at the start of a file, which
    Spark's text reader removes, is missing. ``line_no`` grows along a file and has gaps.
    A large CSV file is read by several tasks. Spark doesn't read files whose names start
    with '_' or '.', so these are listed without content.
    """
    folder = folder.rstrip("/")
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    found = list_folder(spark, folder)
    listing = spark.createDataFrame(
        [(i, f"{folder}/{name}", size, modified, now) for i, (name, size, modified) in enumerate(found)],
        LISTING_SCHEMA)
    if not found:
        return listing, spark.createDataFrame([], LINES_SCHEMA), spark.createDataFrame([], BOOKS_SCHEMA)
    ids = listing.select("file_id", F.substring_index("path", "/", -1).alias("name"))
    # Spark gives names as in a URL, where a plus sign stands for itself
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("name")

    def paths(*suffixes: str) -> list[str]:
        return [exact_path(f"{folder}/{n}") for n, _, _ in found if n.endswith(suffixes) and n[0] not in "_."]

    if not paths(".csv"):
        lines = spark.createDataFrame([], LINES_SCHEMA)
    else:
        lines = _csv_lines(spark, paths(".csv"), name, ids)
    if not paths(*EXCEL_SUFFIXES):
        books = spark.createDataFrame([], BOOKS_SCHEMA)
    else:
        books = spark.read.format("binaryFile").load(paths(*EXCEL_SUFFIXES)).select(name, "content").join(ids, "name")
    return listing, lines, books.select("file_id", "content")


def _csv_lines(spark: SparkSession, paths: list[str], name: Column, ids: DataFrame) -> DataFrame:
    text = spark.read.option("lineSep", "\n").text(paths).select(
        name, F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("line"))
    # A task reads its block of a file in order. A block holds no more lines than bytes, so
    # start plus place within the block grows along the file. Only the first block can hold
    # one line more, as the line at a block's end belongs to it.
    place = F.row_number().over(Window.partitionBy("name", "start").orderBy("place"))
    line_no = F.col("start") + place - F.when(F.col("start") == 0, 1).otherwise(0)
    return text.withColumn("line_no", line_no.cast("bigint")).join(ids, "name").select("file_id", "line_no", "line")


def write_files(pieces: DataFrame, folder: str) -> None:
    """Write loose files into ``folder``: columns name (may hold subfolders), piece_no and content.

    A file's pieces are written in order by one task, which holds only a batch of them. A
    repeated task writes its files anew.
    """
    def write(batches):
        import pandas as pd
        from pyarrow import fs

        target, root = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        name, out = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.name != name:
                    if out is not None:
                        out.close()
                    name = row.name
                    target.create_dir(f"{root}/{name}".rsplit("/", 1)[0], recursive=True)
                    out = target.open_output_stream(f"{root}/{name}")
                out.write(row.content)
        if out is not None:
            out.close()
        yield pd.DataFrame({"done": [True]})

    (pieces.select("name", "piece_no", "content").repartition("name").sortWithinPartitions("name", "piece_no")
     .mapInPandas(write, "done boolean").write.format("noop").mode("overwrite").save())
