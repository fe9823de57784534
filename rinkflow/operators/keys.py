"""Columns that identify a record in a dataset."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.session import stored

MOST_COLUMNS = 3
SAMPLE_RECORDS = 500


def key_candidates(records: DataFrame, names: DataFrame) -> DataFrame:
    """Minimal sets of up to MOST_COLUMNS columns without missing cells in which no two distinct records agree.

    `records` has dataset and vals (comparable text per column, null if missing); `names` has dataset and names. Returns dataset,
    key_columns in column order and n_records.

    Two records that agree in some columns prove that these are no key, so up to SAMPLE_RECORDS records of each dataset rule out
    most sets. The rest are tested on all records, small sets first, and those that hold a key are dropped untested.
    """
    records = stored(records.distinct(), "distinct-records")
    sizes = stored(records.groupBy("dataset").agg(F.count("*").alias("n_records")), "distinct-counts")
    left = stored(_unrefuted(records, sizes), "possible-keys")
    keys = left.limit(0)
    for size in range(1, MOST_COLUMNS + 1):
        tried = left.where(F.size("places") == size).join(
            keys.select("dataset", F.col("places").alias("smaller")),
            (left["dataset"] == keys["dataset"]) & (F.size(F.array_except("smaller", left["places"])) == 0), "left_anti")
        # every record is shuffled once for each set, so a set goes by a number
        tried = stored(tried.withColumn("set_no", F.monotonically_increasing_id()), "tried-keys")
        values = F.transform("places", lambda i: F.col("vals")[i])
        shared = (records.join(tried, "dataset").groupBy("set_no", values.alias("own")).agg(F.count("*").alias("n"))
                  .where("n > 1").select("set_no").distinct())
        keys = stored(keys.union(tried.join(shared, "set_no", "left_anti").select("dataset", "places")), "keys")
    return keys.join(names, "dataset").join(sizes, "dataset").select(
        "dataset", F.transform("places", lambda i: F.col("names")[i]).alias("key_columns"), "n_records")


def _unrefuted(records: DataFrame, sizes: DataFrame) -> DataFrame:
    """Sets of columns, by place, without a missing cell anywhere and without a repeated value in the sample."""
    missing = F.filter(F.sequence(F.lit(0), F.size("vals") - 1), lambda i: F.col("vals")[i].isNull())
    gaps = (records.select("dataset", missing.alias("gaps")).distinct()
            .groupBy("dataset").agg(F.array_distinct(F.flatten(F.collect_set("gaps"))).alias("gaps")))
    # about as many records as the sample takes are picked by hash where they lie, and only these are shuffled
    near = records.join(sizes, "dataset").where(F.pmod(F.xxhash64("vals"), "n_records") < SAMPLE_RECORDS).drop("n_records")
    place = F.row_number().over(Window.partitionBy("dataset").orderBy(F.xxhash64("vals"), "vals"))
    sample = near.withColumn("place", place).where(F.col("place") <= SAMPLE_RECORDS).drop("place")
    return sample.join(gaps, "dataset").groupBy("dataset").applyInArrow(_sets_without_repeats(MOST_COLUMNS),
                                                                        "dataset string, places array<int>")


def _sets_without_repeats(most: int) -> Callable[[pa.Table], pa.Table]:
    def find(sample: pa.Table) -> pa.Table:
        gaps = set(sample["gaps"][0].as_py())
        columns = {i: pd.factorize(np.array(column, object))[0].astype(np.int64)
                   for i, column in enumerate(zip(*sample["vals"].to_pylist(), strict=True)) if i not in gaps}
        n, found = len(sample), []
        for size in range(1, most + 1):
            for places in combinations(columns, size):
                codes = np.zeros(n, np.int64)
                for i in places:
                    codes = codes * n + columns[i]
                if len(np.unique(codes)) == n:
                    found.append(list(places))
        return pa.table({"dataset": pa.array([sample["dataset"][0].as_py()] * len(found), pa.string()),
                         "places": pa.array(found, pa.list_(pa.int32()))})

    return find
