"""Memory of Python workers."""

from __future__ import annotations

import ctypes
import re
from functools import cache

import pyarrow as pa
from pyspark.sql import SparkSession

TRIM_THRESHOLD, MMAP_THRESHOLD = -1, -3  # parameters of the C library's mallopt
LARGE_BLOCK = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


@cache
def return_freed_blocks() -> None:
    """Have this process give large blocks back to the system as soon as they are free.

    Spark keeps its Python workers from stage to stage. Left alone, the C library raises its limit for
    returning a block to up to 32 MB and Arrow keeps a pool, so a worker holds on to what its largest task took.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    library = ctypes.CDLL(None)
    if hasattr(library, "mallopt"):
        library.mallopt(MMAP_THRESHOLD, LARGE_BLOCK)
        library.mallopt(TRIM_THRESHOLD, 4 * LARGE_BLOCK)


def send_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to BATCH_BYTES, so long texts don't fill memory outside the heap.

    A lower limit of the session stays. Batches end earlier, but every row is still sent. The setting
    holds for the session's later queries too, as Spark reads it when a query runs.
    """
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", spark.conf.get(BATCH_SETTING).lower()).groups()
    if int(number) << 10 * " kmgtp".index(unit or " ") > BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
