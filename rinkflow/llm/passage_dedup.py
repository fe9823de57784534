"""Removal of passages that an earlier document already holds."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkflow.llm import spans
from rinkflow.llm.packed import gathered, groups, in_company, pack, packed_table, unpack

WINDOW_WORDS = 13
BYTES_PER_PART = 12 << 20


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts, by which exchanges choose their number of groups."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS, carry: tuple[str, ...] = (),
                             with_text: bool = True) -> DataFrame:
    """Drop every word covered by a window that also starts in a document with a smaller doc_id.

    Rabin-Karp hashes of all windows of `width` words meet by hash. For each,
    the smallest doc_id is found, and the other documents get the
    hash back. They mark the windows in their texts; overlapping ones merge into
    maximal intervals, which go. Windows are judged on the input, so
    the order of removal does not matter. Of each million windows that a task reads, only the first
    document of a hash goes to the meeting, so a passage that very many documents share makes no
    large group; the others are sure to have an earlier one, and their marks travel by document.

    Returns doc_id, the columns named in `carry`, n_words, n_removed,
    kept_sha256 (of the kept words joined by one space) and, `with_text`, text: what
    is left, with its own white space. Null texts have no words and stay null.
    Rows with a null doc_id are kept whole and compared with nothing. Rows that
    repeat a doc_id count as one document, so neither removes words from the other.
    Columns of `docs` that are not named are ignored.
    """
    parts = max(1, -(-text_bytes(docs) // BYTES_PER_PART))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, windows in gathered(_windows(batches, width, parts)):
            yield from _settled(group, windows["hash"], windows["doc"], parts)

    def repeated(table: pa.Table) -> pa.Table:
        marked = table.filter(table.column("later")).select(["part", "hash", "doc"])
        met = pc.invert(table.column("later")).to_pylist()
        hashes, ids = unpack(table, "hash", "u8", met), unpack(table, "doc", "i8", met)
        _, later = _first_and_later(hashes, ids)
        return pa.concat_tables([marked, packed_table(spans.spark_hashes(ids[later]) % parts,
                                                      {"hash": hashes[later], "doc": ids[later]})])

    packed = "part int, hash binary, doc binary"
    marks = (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
             .mapInArrow(emit, f"{packed}, later boolean").groupBy("part").applyInArrow(repeated, packed))
    kept = docs.select("doc_id", "text", *carry,
                       F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
                              .otherwise(F.xxhash64(F.col("doc_id").cast("long"))), F.lit(parts))
                       .cast("int").alias("_part"))
    schema = T.StructType([f for f in kept.schema if f.name not in ("_part", "text")]
                          + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                             T.StructField("kept_sha256", T.StringType())]
                          + [T.StructField("text", T.StringType())] * with_text)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        return _cut(left, right, width, with_text, schema.names)

    return kept.groupBy("_part").cogroup(marks.groupBy("part")).applyInArrow(cut, schema)


def _windows(batches: Iterator[pa.RecordBatch], width: int, parts: int):
    for batch in batches:
        ids = np.asarray(batch.column("doc_id"))
        for chunk in spans.chunks(batch.column("text")):
            starts, ends, firsts = spans.words(chunk)
            at = spans.windows_inside(firsts, width)
            if len(at):
                own = spans.hash_spans(chunk.data, starts, ends)
                hashes = spans.rolling_hashes(own, width)[at]
                # the group comes from an independent hash, so more data means more bits that must agree
                group = spans.rolling_hashes(own, width, family=1)[at] % np.uint64(parts)
                yield group, {"hash": hashes, "doc": ids[chunk.first + spans.owners(firsts)[at]]}


def _first_and_later(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the smallest document of each hash, and of all larger ones.

    Most hashes occur once, so those are set aside before documents are compared.
    """
    order = np.argsort(hashes)
    several = in_company(hashes[order])
    alone, order = order[~several], order[several]
    order = order[np.lexsort((ids[order], hashes[order]))]
    starts, sizes = groups(hashes[order])
    later = order[ids[order] > np.repeat(ids[order[starts]], sizes)]
    return np.concatenate([alone, order[starts]]), later


def _settled(group: np.ndarray, hashes: np.ndarray, ids: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """The smallest document of each hash, for the hash's group, and marks of all larger ones, for the document's.

    Both keep the order of the texts, in which runs of equal ids compress well.
    """
    first, later = map(np.sort, _first_and_later(hashes, ids))
    for own, parted, flag in ((first, group[first], False), (later, spans.spark_hashes(ids[later]) % parts, True)):
        batch = pack(parted, {"hash": hashes[own], "doc": ids[own]})
        yield batch.append_column("later", pa.array(np.full(len(batch), flag)))


def _keys(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return spans.mix(spans.mix(ids.astype(np.uint64)) + hashes)


def _cut(left: pa.Table, right: pa.Table, width: int, with_text: bool, names: list[str]) -> pa.Table:
    marked_ids = unpack(right, "doc", "i8")
    marks = np.sort(_keys(marked_ids, unpack(right, "hash", "u8")))
    ids = left.column("doc_id")
    marked = np.isin(np.asarray(ids.cast(pa.int64()).fill_null(-1)), marked_ids) & np.asarray(ids.is_valid())
    row_ids = np.asarray(ids.cast(pa.int64()).fill_null(-1))
    absent = np.asarray(left.column("text").is_null())
    n_words, n_removed, digests, kept = [], [], [], []
    for chunk in spans.chunks(left.column("text")):
        starts, ends, firsts = spans.words(chunk)
        gone = np.zeros(len(starts) + 1, np.int32)
        mine = marked[chunk.first:chunk.first + len(chunk)]
        if mine.any():
            at = spans.windows_inside(firsts, width)
            owner = spans.owners(firsts)[at]
            at, owner = at[mine[owner]], owner[mine[owner]]
            if len(at):
                hashes = spans.rolling_hashes(spans.hash_spans(chunk.data, starts, ends), width)[at]
                keys = _keys(row_ids[chunk.first + owner], hashes)
                found = np.searchsorted(marks, keys)
                hit = at[marks[np.minimum(found, len(marks) - 1)] == keys]
                np.add.at(gone, hit, 1)
                np.subtract.at(gone, hit + width, 1)
        gone = np.cumsum(gone[:-1]) > 0
        n_words.append(np.diff(firsts))
        n_removed.append(np.diff(np.r_[0, np.cumsum(gone)][firsts]))
        texts = []
        for i in range(len(chunk)):
            a, b = firsts[i], firsts[i + 1]
            if n_removed[-1][i]:
                stay, stop = spans.runs(~gone[a:b], np.array([0, b - a]))
                text = b"".join(
                    chunk.data[(chunk.offsets[i] if s == 0 else ends[a + s - 1]):
                               (chunk.offsets[i + 1] if e == b - a else ends[a + e - 1])].tobytes()
                    for s, e in zip(stay, stop, strict=True))
            else:
                text = chunk.text(i)
            digests.append(hashlib.sha256(b" ".join(text.split())).hexdigest())
            if with_text:
                texts.append(text)
        if with_text:
            kept.append(pa.array(texts, pa.binary(), mask=absent[chunk.first:chunk.first + len(chunk)]))
    columns = {name: left.column(name) for name in names if name in left.column_names}
    columns["n_words"] = pa.array(np.concatenate(n_words) if n_words else [], pa.int64())
    columns["n_removed"] = pa.array(np.concatenate(n_removed) if n_removed else [], pa.int64())
    columns["kept_sha256"] = pa.array(digests, pa.string())
    if with_text:
        columns["text"] = pa.chunked_array(kept, pa.binary()).cast(pa.string())
    return pa.table([columns[name] for name in names], names=names)
