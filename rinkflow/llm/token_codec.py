"""Byte-level BPE encoding and decoding that reuses chunks shared by documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm import byte_bpe, spans

CHUNK_WORDS = 32
ROLL_WORDS = 4
CACHED_CHUNKS = 100_000


def encode_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True,
                     chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Encode every text and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers), decoded_sha256 (of the decoded text), and `with_ids` the ids themselves.

    A rolling hash over words chooses where texts are cut, so a passage that
    several documents share falls into the same chunks in each, whatever surrounds it.
    A task encodes a chunk when it first meets it and keeps the latest CACHED_CHUNKS.
    Where a cut could change tokens, the chunks on both sides are encoded as
    one, until the next cut that leaves them as they are in the whole text. A null text
    counts as empty. One row comes back for each row; other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(byte_bpe.read_definition(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, cache = byte_bpe.codec(definition.value), {}
        for batch in batches:
            for chunk in spans.chunks(batch.column("text")):
                counts, digests, decoded, ids = [], [], [], []
                for own in _encoded(chunk, coder, cache, chunk_words):
                    packed = b"".join(x[0] for x in own)
                    counts.append(len(packed) // 4)
                    digests.append(hashlib.sha256(packed).hexdigest())
                    text = b"".join(x[1] for x in own).decode("utf-8", "replace")
                    decoded.append(hashlib.sha256(text.encode()).hexdigest())
                    if with_ids:
                        ids.append(np.frombuffer(packed, "<u4").astype(np.int32))
                columns = [batch.column("doc_id").slice(chunk.first, len(chunk)), pa.array(counts, pa.int64()),
                           pa.array(digests), pa.array(decoded)]
                columns += [pa.array(ids, pa.list_(pa.int32()))] * with_ids
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
                        + ", ids array<int>" * with_ids))


def _encoded(chunk: spans.Chunk, coder: byte_bpe.Codec, cache: dict[int, tuple[bytes, bytes]],
             chunk_words: int) -> Iterator[list[tuple[bytes, bytes]]]:
    """For each text, its chunks' packed ids and decoded bytes."""
    cuts = byte_bpe.safe_cuts(chunk)
    if len(cuts) >= ROLL_WORDS:
        word_starts, word_ends, _ = spans.words(chunk)
        rolled = np.zeros(len(word_ends), np.uint64)
        rolled[ROLL_WORDS - 1:] = spans.rolling_hashes(
            spans.hash_spans(chunk.data, word_starts, word_ends), ROLL_WORDS)
        chosen = word_ends[rolled % np.uint64(chunk_words) == 1]
        cuts = np.intersect1d(cuts, chosen, assume_unique=True)
    else:
        cuts = cuts[:0]
    starts, ends, owner = byte_bpe.pieces(cuts, chunk.offsets)
    hashes = spans.hash_spans(chunk.data, starts, ends).tolist()
    firsts = np.searchsorted(owner, np.arange(len(chunk) + 1))
    data = chunk.data.tobytes()
    for i in range(len(chunk)):
        own = []
        for k in range(firsts[i], firsts[i + 1]):
            known = cache.get(hashes[k])
            if known is None:
                ids = coder.encode(data[starts[k]:ends[k]])
                known = np.array(ids, "<u4").tobytes(), coder.decode(ids)
                if len(cache) >= CACHED_CHUNKS:
                    cache.pop(next(iter(cache)))
                cache[hashes[k]] = known
            own.append(known)
        yield own
