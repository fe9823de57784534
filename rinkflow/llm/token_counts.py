"""Token counts of whole texts without making their token ids.

A pre-token here is a word with the white space before it. How many tokens it
has does not depend on the rest of the text, so each distinct one is encoded
once and its count is joined to the documents' frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm import byte_bpe, spans
from rinkflow.llm.packed import groups, pack, packed_table, unpack
from rinkflow.llm.passage_dedup import text_bytes

SAMPLE_DOCS = 4_000
COMMON_PIECES = 200_000
BYTES_PER_PART = 64 << 20
NO_ID = -(1 << 63)
PACKED = ("part int, hash binary, doc binary, times binary, text_hash binary, text_length binary, text binary, "
          "own_doc binary, own_bytes binary, own_tokens binary")


def count_tokens(docs: DataFrame, tokenizer: str, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Tokens of every text by the tokenizer in the JSON file: doc_id, n_bytes, n_tokens.

    Pre-tokens frequent in a sample of about `sample_docs` documents are counted
    first, in a table of at most COMMON_PIECES entries that every task holds. All others
    go through a shuffle to where each is encoded once. The sample changes
    the shuffled volume only, never a count. A null text has no bytes and no
    tokens. Rows that repeat a doc_id, or lack one, are parts of one document and
    give one row with their totals. Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    definition = spark.sparkContext.broadcast(byte_bpe.read_definition(tokenizer))
    n_docs, n_bytes = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(1, n_bytes // BYTES_PER_PART)
    step = max(1, n_docs // max(1, sample_docs))
    common = spark.sparkContext.broadcast(_common(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0),
                                                  definition))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = common.value
        for batch in batches:
            ids = np.asarray(batch.column("doc_id").fill_null(NO_ID))
            for chunk in spans.chunks(batch.column("text")):
                yield from _frequencies(chunk, ids[chunk.first:chunk.first + len(chunk)], hashes, counts, parts)

    def total(table: pa.Table) -> pa.Table:
        own_ids, own_bytes = unpack(table, "own_doc", "i8"), unpack(table, "own_bytes", "i8")
        own_tokens = unpack(table, "own_tokens", "i8")
        hashes, ids, times = unpack(table, "hash", "u8"), unpack(table, "doc", "i8"), unpack(table, "times", "u4")
        if len(hashes):
            known, lengths = unpack(table, "text_hash", "u8"), unpack(table, "text_length", "u4")
            text, stops = unpack(table, "text", "u1").tobytes(), np.cumsum(lengths, dtype=np.int64)
            known, where = np.unique(known, return_index=True)
            texts = [text[stops[i] - lengths[i]:stops[i]] for i in where]
            counts = token_lengths(byte_bpe.codec(definition.value), texts)
            order = np.argsort(ids, kind="stable")
            counted = (counts[np.searchsorted(known, hashes)] * times)[order]
            starts, _ = groups(ids[order])
            own_ids = np.r_[own_ids, ids[order][starts]]
            own_tokens = np.r_[own_tokens, np.add.reduceat(counted, starts)]
            own_bytes = np.r_[own_bytes, np.zeros(len(starts), np.int64)]
        return packed_table(spans.spark_hashes(own_ids) % parts, {
            "doc": own_ids, "bytes": own_bytes, "tokens": own_tokens.astype(np.int64)})

    def add(table: pa.Table) -> pa.Table:
        ids, place = np.unique(unpack(table, "doc", "i8"), return_inverse=True)
        sums = {"n_bytes": np.zeros(len(ids), np.int64), "n_tokens": np.zeros(len(ids), np.int64)}
        np.add.at(sums["n_bytes"], place, unpack(table, "bytes", "i8"))
        np.add.at(sums["n_tokens"], place, unpack(table, "tokens", "i8"))
        return pa.table({"doc_id": pa.array(ids, mask=ids == NO_ID), **sums})

    return (docs.mapInArrow(emit, PACKED)
            .groupBy("part").applyInArrow(total, "part int, doc binary, bytes binary, tokens binary")
            .groupBy("part").applyInArrow(add, "doc_id long, n_bytes long, n_tokens long"))


def token_lengths(codec: byte_bpe.Codec, texts: list[bytes]) -> np.ndarray:
    """Numbers of tokens of pre-tokens.

    Those that begin with white space and end without are encoded a thousand at a
    time, as one text; the bytes that tokens cover tell where each pre-token ends.
    """
    counts = np.zeros(len(texts), np.int64)
    joinable = [i for i, x in enumerate(texts) if x[:1].isspace() and not x.decode()[-1:].isspace()]
    for i in set(range(len(texts))) - set(joinable):
        counts[i] = len(codec.encode(texts[i]))
    for at in range(0, len(joinable), 1000):
        own = joinable[at:at + 1000]
        ids = codec.library.encode(b"".join(texts[i] for i in own).decode(), add_special_tokens=False).ids
        reached = np.cumsum(codec.lengths[ids])
        stops = np.searchsorted(reached, np.cumsum([len(texts[i]) for i in own])) + 1
        counts[own] = np.diff(np.r_[0, stops])
    return counts


def _pre_tokens(chunk: spans.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, owner = byte_bpe.pieces(byte_bpe.safe_cuts(chunk), chunk.offsets)
    return starts, ends, owner, spans.hash_spans(chunk.data, starts, ends)


def _common(sample: DataFrame, definition) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the sample's most frequent pre-tokens, sorted, and their numbers of tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in spans.chunks(batch.column("text")):
                starts, ends, _, hashes = _pre_tokens(chunk)
                _, where, times = np.unique(hashes, return_index=True, return_counts=True)
                where, times = where[ends[where] - starts[where] <= 64], times[ends[where] - starts[where] <= 64]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk.data[starts[i]:ends[i]].tobytes() for i in where], pa.binary()),
                     pa.array(times)], names=["piece", "times"])

    top = (sample.mapInArrow(count, "piece binary, times long").groupBy("piece").agg(F.sum("times").alias("times"))
           .where("times > 1").orderBy(F.desc("times"), "piece").limit(COMMON_PIECES))
    texts = [bytes(row.piece) for row in top.select("piece").collect()]
    if not texts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    stops = np.cumsum([len(x) for x in texts])
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    hashes = spans.hash_spans(data, np.r_[0, stops[:-1]], stops)
    order = np.argsort(hashes)
    return hashes[order], token_lengths(byte_bpe.codec(definition.value), texts)[order]


def _frequencies(chunk: spans.Chunk, ids: np.ndarray, known: np.ndarray, counts: np.ndarray,
                 parts: int) -> Iterator[pa.RecordBatch]:
    """What a chunk's documents have of common pre-tokens, and the frequencies of all others."""
    starts, ends, owner, hashes = _pre_tokens(chunk)
    place = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
    common = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
    tokens = np.bincount(owner[common], weights=counts[place[common]] if len(known) else None,
                         minlength=len(chunk)).astype(np.int64)
    columns = {"own_doc": ids, "own_bytes": np.diff(chunk.offsets), "own_tokens": tokens}
    yield _filled(pack(spans.spark_hashes(ids) % parts, columns))
    rare = np.flatnonzero(~common)
    if not len(rare):
        return
    rare = rare[np.lexsort((hashes[rare], owner[rare]))]
    new = np.r_[True, (hashes[rare][1:] != hashes[rare][:-1]) | (owner[rare][1:] != owner[rare][:-1])]
    times = np.diff(np.r_[np.flatnonzero(new), len(rare)])
    rare = rare[new]
    part = (hashes[rare] >> np.uint64(32)) % np.uint64(parts)
    pairs = pack(part, {"hash": hashes[rare], "doc": ids[owner[rare]], "times": times.astype(np.uint32)})
    _, once = np.unique(hashes[rare], return_index=True)
    once = once[np.argsort(part[once], kind="stable")]
    texts = pack(part[once], {"text_hash": hashes[rare[once]],
                              "text_length": (ends - starts)[rare[once]].astype(np.uint32)})
    own, length = rare[once], (ends - starts)[rare[once]]
    stops = np.cumsum(length)
    data = chunk.data[np.repeat(starts[own] - (stops - length), length) + np.arange(stops[-1])].tobytes()
    sizes = np.bincount(part[once].astype(np.int64), weights=length)
    places = np.r_[0, np.cumsum(sizes[sizes > 0])].astype(np.int64)
    blobs = pa.array([data[a:b] for a, b in zip(places[:-1], places[1:], strict=True)], pa.binary())
    yield _filled(pa.RecordBatch.from_arrays([*pairs.columns, *texts.columns[1:], blobs],
                                             names=[*pairs.schema.names, *texts.schema.names[1:], "text"]))


def _filled(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with nulls in the packed columns that it lacks."""
    names = [field.split()[0] for field in PACKED.split(", ")]
    absent = pa.nulls(batch.num_rows, pa.binary())
    return pa.RecordBatch.from_arrays([batch.column(n) if n in batch.schema.names else absent for n in names],
                                      names=names)
