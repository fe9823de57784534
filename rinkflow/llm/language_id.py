"""Language identification that weighs text, declared language and address together."""

from __future__ import annotations

import html
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkflow.llm import spans
from rinkflow.llm.components import stored
from rinkflow.llm.url_filter import host_of

GRAMS = 1 << 16
TRUST_DECLARED = 0.9
SMOOTHING = 20.0
GRAM_SMOOTHING = 1000.0
LEAST_CONFIDENCE = 0.5
EVIDENCE_CHARS = 60.0


def page_documents(pages: DataFrame) -> DataFrame:
    """Web pages as `identify_languages` takes them: doc_id, text, declared, host, from page_id, url and html.

    text is what lies outside tags, comments, scripts and styles, with entities resolved. declared is the
    language of the html tag without its region. host is without user name and port.
    """
    visible = F.regexp_replace("html", r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[^>]*>", " ")
    resolved = F.udf(lambda text: text and html.unescape(text), "string")
    host = F.regexp_replace(host_of(F.col("url")), r"^.*@|:[0-9]*$", "")
    return pages.select(
        F.col("page_id").alias("doc_id"), resolved(visible).alias("text"),
        F.regexp_extract("html", r"""(?is)<html\b[^>]*?\slang\s*=\s*["']?\s*([a-z]+)""", 1).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"))


def identify_languages(docs: DataFrame, accepted: tuple[str, ...] | None = None,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Each document's language: doc_id, language, confidence, kept, and the columns named in `carry`.

    `docs` has doc_id, text, declared (the language that the markup states) and host.
    Three kinds of evidence are multiplied by Bayes' rule:

    - text: frequencies of three-byte sequences per language, learned from all
      texts by their declared language and smoothed towards those of all declared texts;
    - the declared language, right with probability TRUST_DECLARED;
    - a prior of the host: languages that its texts show, smoothed towards those of its
      address suffix (what follows the last dot), and these towards those of all documents.

    Languages are all those that a document with text declares, however few. A document is rejected (kept
    is false) if it has no letters, if no language reaches LEAST_CONFIDENCE, or if its language is not
    `accepted`. A null or empty text, host or declaration gives no evidence. With no
    language to learn from, language is null and nothing is kept. One row comes back for
    each row, also where doc_id is null or repeated; other columns are ignored.
    """
    others = [F.col(name).alias(f"carry_{name}") for name in carry if name != "text"]
    carried = [F.col("text" if name == "text" else f"carry_{name}").alias(name) for name in carry]
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.lower(F.trim("declared")).alias("declared"),
                       F.lower("host").alias("host"), *others)
    languages, shares, grams = _gram_model(docs)
    if not languages:
        return docs.select("doc_id", F.lit(None).cast("string").alias("language"),
                           F.lit(0.0).alias("confidence"), F.lit(False).alias("kept"), *carried)
    model = docs.sparkSession.sparkContext.broadcast(grams)
    names = F.array(*map(F.lit, languages))
    suffix = F.coalesce(F.regexp_extract("host", r"\.([^.]+)$", 1), F.lit(""))
    # a language of few texts needs evidence beyond what common ones show too
    likely = F.zip_with("evidence", F.array(*map(F.lit, shares)), lambda e, share: e + F.log(share))
    seen = (_with_evidence(docs.select("host", "text"), model, False).where("letters")
            .select("host", suffix.alias("suffix"), likely.alias("likely"))
            .groupBy("host", "suffix", F.array_position("likely", F.array_max("likely")).alias("best")).count())
    numbers = F.array(*(F.sum(F.when(F.col("best") == i + 1, F.col("count")).otherwise(0)).cast("double")
                        for i in range(len(languages))))
    whole = F.sum("count").alias("whole")
    seen = stored(seen, "language-hosts")
    overall = seen.agg(numbers.alias("own"), whole).first()
    total = (overall.whole or 0) + len(languages)
    base = F.array(*(F.lit(((x or 0.0) + 1.0) / total) for x in overall.own))

    def smoothed(wider):
        return F.zip_with("own", wider, lambda n, p: (n + SMOOTHING * p) / (F.col("whole") + SMOOTHING))

    suffixes = seen.groupBy("suffix").agg(numbers.alias("own"), whole).select("suffix", smoothed(base).alias("wider"))
    hosts = (seen.where("host is not null").groupBy("host", "suffix").agg(numbers.alias("own"), whole)
             .join(suffixes, "suffix").select("host", smoothed("wider").alias("prior")))
    other = max((1 - TRUST_DECLARED) / max(1, len(languages) - 1), 1e-6)
    told = F.when(F.array_contains(names, F.col("declared")), F.transform(names, lambda name: F.log(
        F.when(name == F.col("declared"), TRUST_DECLARED).otherwise(other)))).otherwise(
            F.transform(names, lambda name: F.lit(0.0)))
    weights = F.zip_with(F.zip_with("evidence", told, lambda a, b: a + b),
                         F.coalesce("prior", base), lambda a, p: a + F.log(p))
    chances = F.transform("weights", lambda w: F.exp(w - F.col("most")))
    kept = F.col("letters") & (F.col("confidence") >= LEAST_CONFIDENCE)
    if accepted is not None:
        kept = kept & F.col("language").isin(*accepted)
    return (_with_evidence(docs, model, "text" in carry).join(hosts, "host", "left")
            .withColumn("weights", weights).withColumn("most", F.array_max("weights"))
            .withColumn("language", F.element_at(names, F.array_position("weights", F.col("most")).cast("int")))
            .withColumn("confidence", 1 / F.aggregate(chances, F.lit(0.0), lambda a, x: a + x))
            .select("doc_id", "language", "confidence", kept.alias("kept"), *carried))


def _grams(chunk: spans.Chunk) -> np.ndarray:
    """A 16-bit code of the three bytes that start at each byte, letters lower-cased."""
    data = chunk.data[:-6].copy()
    data[(data >= 65) & (data <= 90)] += 32
    data[data < 65] = 32
    wide = data.astype(np.uint32)
    return (((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)) >> np.uint32(16)).astype(np.uint16)


def _gram_model(docs: DataFrame) -> tuple[list[str], list[float], np.ndarray]:
    """The declared languages that have text, their shares of these texts, and log-probabilities of the codes in each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, total = Counter(), {}
        for batch in batches:
            declared = batch.column("declared").to_pylist()
            texts.update(declared)
            for chunk in spans.chunks(batch.column("text")):
                codes, own = _grams(chunk), defaultdict(list)
                for i, name in enumerate(declared[chunk.first:chunk.first + len(chunk)]):
                    own[name].append(codes[chunk.offsets[i]:chunk.offsets[i + 1]])
                for name, parts in own.items():
                    found = np.bincount(np.concatenate(parts), minlength=GRAMS)
                    total[name] = total[name] + found if name in total else found
        half = TaskContext.get().partitionId() % 64
        for name, counts in total.items():
            yield pa.RecordBatch.from_pylist(
                [{"language": name, "half": half, "texts": texts[name], "counts": counts.tobytes()}], pa.schema(
                    [("language", pa.string()), ("half", pa.int64()), ("texts", pa.int64()), ("counts", pa.binary())]))

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table.column("counts"))
        return pa.table({"language": table.column("language")[:1], "half": table.column("half")[:1],
                         "texts": pa.array([sum(table.column("texts").to_pylist())], pa.int64()),
                         "counts": pa.array([total.tobytes()], pa.binary())})

    # tables of partial counts meet in two steps, so no task adds up what all tasks found
    kind = "language string, half long, texts long, counts binary"
    halfway = (docs.where("declared <> '' and text <> ''").select("declared", "text").mapInArrow(count, kind)
               .groupBy("language", "half").applyInArrow(add, kind))
    rows = sorted(halfway.groupBy("language").applyInArrow(add, kind).collect(), key=lambda row: row.language)
    overall = np.full(GRAMS, 0.5)
    for row in rows:
        overall += np.frombuffer(row.counts, np.int64)
    overall *= GRAM_SMOOTHING / overall.sum()
    model = np.empty((len(rows), GRAMS), np.float32)
    for own, row in zip(model, rows, strict=True):
        counts = np.frombuffer(row.counts, np.int64) + overall
        own[:] = np.log(counts / counts.sum())
    texts = sum(row.texts for row in rows)
    return [row.language for row in rows], [row.texts / texts for row in rows], model


def _with_evidence(docs: DataFrame, model: Broadcast, with_text: bool) -> DataFrame:
    """Add `letters`, whether the text has any, and `evidence`, its log-probability in each language."""
    kept = [field for field in docs.schema if field.name != "text" or with_text]
    schema = T.StructType([*kept, T.StructField("letters", T.BooleanType()),
                           T.StructField("evidence", T.ArrayType(T.DoubleType()))])
    return docs.mapInArrow(lambda batches: _text_evidence(batches, model.value, schema.names), schema)


def _text_evidence(batches: Iterator[pa.RecordBatch], model: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in spans.chunks(batch.column("text")):
            codes, data = _grams(chunk), chunk.data[:-8]
            sizes = np.diff(chunk.offsets)
            evidence = np.zeros((len(chunk), len(model)))
            some = np.flatnonzero(sizes)
            if len(some):
                for i, own in enumerate(model):
                    evidence[some, i] = np.add.reduceat(own[codes], chunk.offsets[some])
            # overlapping sequences repeat each other, so a long text counts as EVIDENCE_CHARS independent ones
            evidence *= (np.minimum(sizes, EVIDENCE_CHARS) / np.maximum(sizes, 1))[:, None]
            letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 0xC3)
            letters = np.diff(np.r_[0, np.cumsum(letter)][chunk.offsets]) > 0
            own = [batch.column(name).slice(chunk.first, len(chunk)) for name in names[:-2]]
            values = pa.ListArray.from_arrays(
                pa.array(np.arange(len(chunk) + 1, dtype=np.int32) * len(model)), pa.array(evidence.ravel()))
            yield pa.RecordBatch.from_arrays([*own, pa.array(letters), values], names=names)
