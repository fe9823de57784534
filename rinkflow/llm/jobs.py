"""Jobs that apply the corpus operators to whole tables: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm import (byte_bpe, centroids, hash_tree, language_id, license_scan, line_quality, ngram_join,
                          passage_dedup, quality_rules, source_mix, token_codec, token_counts, url_filter, vector_search)
from rinkflow.llm.components import stored

TOKEN_LIMIT = 512
GOOD_SCORE = 0.7
ADDRESS_RULES = (url_filter.address_rule("net/", allow=False), url_filter.address_rule("example.net/en/", allow=True),
                 url_filter.address_rule("example.com/de/", allow=False), url_filter.address_rule("org/fr/", allow=True))


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rules and a decision list learned from `labels`, over every document."""
    counts = stored(quality_rules.text_counts(_read(spark, data_dir, "documents")), "text-counts")
    return quality_rules.judge(counts, quality_rules.rules_from_labels(counts, _read(spark, data_dir, "labels")))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with its declared language and its source as evidence."""
    return language_id.identify_languages(_read(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang as declared", "source as host"))


def identify_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, with the language of its markup and its host as evidence."""
    pages = language_id.page_documents(_read(spark, data_dir, "pages"))
    return language_id.identify_languages(pages).withColumnRenamed("doc_id", "page_id")


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = _read(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def count_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document, and whether they exceed a context of TOKEN_LIMIT tokens."""
    counts = token_counts.count_tokens(_read(spark, data_dir, "documents"), tokenizer or byte_bpe.default_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by shingle sets that are at least 80 % alike."""
    return ngram_join.similar_groups(_read(spark, data_dir, "documents"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address, else by words of its URL."""
    return url_filter.judge_urls(_read(spark, data_dir, "pages"), ADDRESS_RULES + url_filter.SPAM_RULES)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return passage_dedup.remove_repeated_passages(_read(spark, data_dir, "documents"), with_text=False)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    return source_mix.mix_sources(_read(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; fingerprints of both results."""
    return token_codec.encode_documents(_read(spark, data_dir, "documents"), tokenizer or byte_bpe.default_path(),
                                        with_ids=False)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document, learned without a quarter of the labels, which is held out."""
    held_out = F.expr("pmod(crc32(cast(doc_id as string)), 4) = 2")
    documents, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    scores = line_quality.score(documents, line_quality.fit(documents, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or holds: places of the three best-known names, and labels of all templates."""
    named = len(license_scan.NAMES)
    found = license_scan.scan_licenses(_read(spark, data_dir, "documents"),
                                       license_scan.NAMES + license_scan.NOTICES + license_scan.TEXTS)
    names = F.filter("found", lambda x: x["template"] < named)
    first_words = F.transform(names, lambda x: x["first_word"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(first_words).alias("first_word"),
        F.array_max(first_words).alias("last_word"), labels(names).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"))


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, with how tight the clusters are."""
    assigned, centres = centroids.cluster_vectors(_read(spark, data_dir, "embeddings"), dims=64)
    sums = {r["cluster"]: r["sum"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    facts = [(i, own, sum(sums.values()), hashlib.sha256(",".join(map(str, centres[i].tolist())).encode()).hexdigest())
             for i, own in sums.items()]
    # one row per cluster
    facts = F.broadcast(spark.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return assigned.join(facts, "cluster").select("vec_id", *[c for c in assigned.columns if c != "vec_id"],
                                                  "cluster_inertia", "inertia", "centroid_sha256")


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents, and a drill: do proofs notice a fifth of the texts in lower case?"""
    capitals = "".join(map(chr, range(65, 91)))
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    text = F.when(changed, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))

    def digest(text):
        return hash_tree.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    leaves = _read(spark, data_dir, "documents").select(
        "doc_id", "source", digest(F.col("text")).alias("leaf"), F.when(changed, digest(text)).alias("claimed"))
    proofs = hash_tree.build_manifest(leaves, carry=("claimed",))
    folded = hash_tree.folded(F.coalesce("claimed", "leaf"), F.col("path"))
    return proofs.select("doc_id", "leaf", "subroot", "root", hash_tree.path_digest(F.col("path")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
