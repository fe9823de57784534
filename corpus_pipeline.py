"""From raw documents to token ids: five stages over the whole corpus.

Each stage takes (spark, docs, data_dir) and works on all that the one before it kept. All but the last
return the columns of `documents`. `run` writes every stage's result as Parquet below the
session's checkpoint folder and reads it back for the next. Stages that hand texts to Python limit the
session's Arrow batches to a few megabytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm import byte_bpe, language_id, ngram_join, passage_dedup, source_mix, token_codec
from rinkflow.llm.components import stored
from rinkflow.llm.worker_memory import send_small_batches

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; `lang` becomes the language found.

    Rows with a null or repeated doc_id are judged like any other.
    """
    send_small_batches(spark)
    found = language_id.identify_languages(docs.selectExpr("doc_id", "text", "source", "n_chars", "lang as declared",
                                                           "source as host"), carry=("text", "source", "n_chars"))
    return found.where("kept").select("doc_id", "text", F.col("language").alias("lang"), "source", "n_chars")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    A null doc_id comes after all others. Of rows that are equal in every column one stays, also without words.
    """
    send_small_batches(spark)
    return ngram_join.one_of_each_group(docs.select(*COLUMNS))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go.

    Rows with a null doc_id stay whole, and rows with the same doc_id cut nothing from each other.
    """
    send_small_batches(spark)
    cut = passage_dedup.remove_repeated_passages(docs, carry=("lang", "source"))
    return (cut.where("n_removed = 0 or n_removed < n_words")
            .select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars")))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat each document as often as the mix takes it, and drop those it doesn't take.

    The one document of a source at which its budget ends stays whole, with all rows equal to it in doc_id and text.
    """
    return source_mix.repeat_by_mix(docs.select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with fingerprints of the ids and of the text decoded from them."""
    send_small_batches(spark)
    return token_codec.encode_documents(docs, byte_bpe.default_path())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
