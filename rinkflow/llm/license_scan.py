"""Licence texts, notices and names inside documents, found by votes of word n-grams for an alignment.

An n-gram that a document shares with a template votes for the difference of their two positions. An unchanged copy
gives all its votes to one difference; words added or left out move the rest to one near by.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rinkflow.llm import spans
from rinkflow.llm.components import stored

WIDTHS = (2, 5)
GRAMS_PER_ROW = 1 << 16
DRIFT = 0.05
COVERED = 0.8


@dataclass(frozen=True)
class Template:
    """A text to look for, of two words or more, and the label it gives.

    A long text may differ from its template by some words; one of under ten words must stand as it is.
    """

    label: str
    text: str


NAMES = (Template("mit", "mit license"), Template("apache", "apache license"), Template("gpl", "general public license"))

NOTICES = (
    Template("cc-by", "cc by 4.0"), Template("cc-by-nc", "cc by-nc"), Template("cc-by-nd", "cc by-nd"),
    Template("cc-by-sa", "cc by-sa"), Template("cc-by", "creative commons attribution"), Template("cc0", "cc0 1.0"),
    Template("mpl", "mozilla public license"), Template("bsd", "bsd license"), Template("isc", "isc license"),
    Template("unlicense", "released into the public domain"), Template("proprietary", "all rights reserved"),
)

TEXTS = (
    Template("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software."""),
    Template("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    Template("bsd", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer."""),
    Template("apache", """
        you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied."""),
    Template("gpl", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version."""),
)


def scan_licenses(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Every place where a document holds a template: doc_id, version, n_words, found.

    Words are runs of letters, digits and characters beyond ASCII; A-Z counts as a-z. found is an array of
    (template: its index, label, first_word, end_word, share), word numbers from 0. share tells how much of the template's words
    stand there in n-grams shared with it; spans under COVERED are dropped. A null text is empty.

    One row comes back for each row. `version` is a hash of the text: rows equal in doc_id and text share
    their places, while rows with the same doc_id and other texts don't. Other columns are ignored.

    The templates come as an argument, so their n-grams are few enough to send to every task. Only n-grams that
    match, and one row per document, leave the first join.
    """
    marks = stored(_matches(docs, templates), "license-matches")
    rows = marks.where("template is null").select("doc_id", "version", "n_words")
    spots = (_spans(marks.where("template is not null"), templates)
             .groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(F.struct(
                 "template", "label", "first_word", "end_word", "share"))).alias("found")))
    spots = spots.withColumnsRenamed({"doc_id": "_doc_id", "version": "_version"})
    joined = rows.join(spots, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("version") == F.col("_version")), "left")
    none = F.array().cast(spots.schema["found"].dataType)
    return joined.select("doc_id", "version", "n_words", F.coalesce("found", none).alias("found"))


def _grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, int]]:
    """Of every text: its index, number of words, and the hashes of its n-grams of each width."""
    for chunk in spans.chunks(texts):
        data = chunk.data
        data[(data - np.uint8(65)) < 26] += np.uint8(32)
        inside = ((data - np.uint8(97)) < 26) | ((data - np.uint8(48)) < 10) | (data > 127)
        starts, ends = spans.runs(inside[:-8], chunk.offsets)
        firsts = np.searchsorted(starts, chunk.offsets)
        words = spans.hash_spans(data, starts, ends)
        rolled = [spans.mix(spans.rolling_hashes(words, width) + np.uint64(width)).view(np.int64) for width in WIDTHS]
        for i in range(len(chunk)):
            a, b = firsts[i], firsts[i + 1]
            for width, hashes in zip(WIDTHS, rolled, strict=True):
                yield chunk.first + i, int(b - a), hashes[a:max(a, b - width + 1)], width


def _template_grams(templates: Sequence[Template]) -> list[tuple[int, int, int]]:
    """(hash, template, position) of the widest n-grams that each template has."""
    rows = []
    for i, n_words, hashes, width in _grams(pa.array([t.text for t in templates], pa.string())):
        if n_words < WIDTHS[0]:
            raise ValueError(f"a template needs {WIDTHS[0]} words: {templates[i].text!r}")
        if width == max(w for w in WIDTHS if w == WIDTHS[0] or 2 * w <= n_words):
            rows += [(int(h), i, place) for place, h in enumerate(hashes)]
    return rows


def _matches(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Shared n-grams (doc_id, version, n_words, place, template, position), and per document a row without template."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, counts, firsts, grams = [], [], [], []
            held = 0
            for i, n_words, hashes, width in _grams(batch.column("text")):
                if width == WIDTHS[0]:  # place -1 stands for the document itself
                    hashes = np.r_[np.int64(0), hashes]
                for at in range(0, len(hashes), GRAMS_PER_ROW):
                    rows.append(i)
                    counts.append(n_words)
                    firsts.append(at - (width == WIDTHS[0]))
                    grams.append(hashes[at:at + GRAMS_PER_ROW])
                    held += len(grams[-1])
                if held > GRAMS_PER_ROW * 4:
                    yield _batch(batch, rows, counts, firsts, grams)
                    rows, counts, firsts, grams, held = [], [], [], [], 0
            if rows:
                yield _batch(batch, rows, counts, firsts, grams)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rolled = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        emit, f"doc_id {kind}, version long, n_words long, first long, grams array<long>")
    each = rolled.select("doc_id", "version", "n_words", "first", F.posexplode("grams").alias("offset", "gram")).select(
        "doc_id", "version", "n_words", (F.col("first") + F.col("offset")).alias("place"), "gram")
    known = docs.sparkSession.createDataFrame(_template_grams(templates), "gram long, template int, position int")
    return (each.join(F.broadcast(known), "gram", "left").where("template is not null or place = -1").drop("gram"))


def _batch(batch: pa.RecordBatch, rows: list, counts: list, firsts: list, grams: list) -> pa.RecordBatch:
    offsets = np.r_[0, np.cumsum([len(g) for g in grams])].astype(np.int32)
    arrays = [batch.column("doc_id").take(pa.array(rows)), batch.column("version").take(pa.array(rows)),
              pa.array(counts, pa.int64()), pa.array(firsts, pa.int64()),
              pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(grams)))]
    return pa.RecordBatch.from_arrays(arrays, names=["doc_id", "version", "n_words", "first", "grams"])


def _spans(matches: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Votes by diagonal, neighbouring diagonals merged, and the spans that hold enough of their template."""
    facts = []
    for i, n_words, _, width in _grams(pa.array([t.text for t in templates], pa.string())):
        if width == WIDTHS[0]:
            used = max(w for w in WIDTHS if w == WIDTHS[0] or 2 * w <= n_words)
            facts.append((i, templates[i].label, n_words, used, int(n_words * DRIFT) if used > WIDTHS[0] else 0))
    known = F.broadcast(matches.sparkSession.createDataFrame(
        facts, "template int, label string, template_words int, width int, drift int"))
    text = ("doc_id", "version", "template")
    diagonals = (matches.withColumn("diagonal", F.col("place") - F.col("position")).groupBy(*text, "diagonal")
                 .agg(F.collect_set("position").alias("positions"), F.min("place").alias("first_word"),
                      F.max("place").alias("last")).join(known, "template"))
    order = W.partitionBy(*text).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.col("drift")
    merged = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("long"))
              .withColumn("span", F.sum("apart").over(order))
              .groupBy(*text, "span", "label", "template_words", "width")
              .agg(F.flatten(F.collect_list("positions")).alias("positions"), F.min("first_word").alias("first_word"),
                   (F.max("last") + F.col("width")).alias("end_word")))
    words = F.array_distinct(F.flatten(F.transform("positions", lambda p: F.sequence(p, p + F.col("width") - 1))))
    merged = merged.withColumn("share", F.size(words) / F.col("template_words"))
    return merged.where(F.col("share") >= F.when(F.col("width") == WIDTHS[0], 1.0).otherwise(COVERED))
