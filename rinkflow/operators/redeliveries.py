"""Records that a re-delivered CSV file gained or lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.functions.values import null_if_token


def last_two_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per path with two or more deliveries: file_id of the current one and previous_file_id of the one before."""
    order = Window.partitionBy("path").orderBy(F.desc("listed_at"), F.desc("file_id"))
    latest = deliveries.select("path", "listed_at", "file_id").withColumn("age", F.row_number().over(order)).where("age <= 2")
    return (latest.groupBy("path").agg(F.max(F.when(F.col("age") == 1, F.col("file_id"))).alias("file_id"),
                                       F.max(F.when(F.col("age") == 2, F.col("file_id"))).alias("previous_file_id"))
            .where("previous_file_id is not null").drop("path"))


def record_changes(pairs: DataFrame, records: DataFrame, headers: DataFrame) -> DataFrame:
    """The signed difference of two deliveries as bags of records: one row per record whose number of copies differs.

    Records are compared over the columns that both deliveries have, by text after null spellings became null.
    Pairs with a delivery that has no header here, or without a shared column, are left out. Copies are counted before
    the exchange, so a file of equal records makes no large group.
    """
    own = headers.select("file_id", "names")
    before = headers.select(F.col("file_id").alias("previous_file_id"), F.col("names").alias("old_names"))
    pairs = (pairs.join(own, "file_id").join(before, "previous_file_id")
             .withColumn("column_names", F.array_intersect("names", "old_names")).where(F.size("column_names") > 0))

    def side(file_id: str, names: str, is_new: bool) -> DataFrame:
        places = F.transform("column_names", lambda n: F.array_position(names, n).cast("int"))
        return pairs.select(F.col(file_id).alias("read_id"), "file_id", "previous_file_id", places.alias("places"),
                            F.lit(is_new).alias("is_new"))

    sides = side("file_id", "names", True).union(side("previous_file_id", "old_names", False))
    values = F.transform("places", lambda p: null_if_token(F.try_element_at("fields", p)))
    data = (records.where("record_no >= 1").withColumnRenamed("file_id", "read_id").select("read_id", "fields")
            .join(sides, "read_id"))
    counts = data.groupBy("file_id", "previous_file_id", values.alias("values")).agg(
        F.count_if(~F.col("is_new")).alias("n_before"), F.count_if("is_new").alias("n_after"))
    return (counts.where("n_before <> n_after").join(pairs.select("file_id", "column_names"), "file_id")
            .select("file_id", "previous_file_id", "column_names", "values", "n_before", "n_after"))
