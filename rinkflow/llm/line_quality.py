"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line and its neighbours look like speaks for one or
the other, and so does the state of the lines next to it. The forward-backward
algorithm gives each line's chance to be good. A document's score is the mean of
these chances, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm import spans
from rinkflow.llm.quality_rules import SYMBOLS, repeated

TRAIN_DOCS = 3_000
STEPS = 250
RATE = 0.05
RIDGE = 1e-3
OWN = 10


@dataclass
class Model:
    """Weights of the line features for the good state, the reward for equal neighbours, and the
    scaling of features. `prior` is the share of good documents, which texts without words get."""

    weights: np.ndarray
    same: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    prior: float


def line_features(chunk: spans.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with words, their lengths in words, and each text's offsets into them."""
    data = chunk.data[:-8]
    starts, ends, _ = spans.words(chunk)
    a, b = spans.runs(data != 10, chunk.offsets)
    first, last = np.searchsorted(starts, a), np.searchsorted(starts, b)
    some = last > first
    a, b, first, last = a[some], b[some], first[some], last[some]
    lines = np.searchsorted(a, chunk.offsets)
    count = (last - first).astype(np.int64)

    def per_line(flags: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        return total[b] - total[a]

    hashes = spans.hash_spans(chunk.data, starts, ends)
    bounds = np.r_[first, len(starts)] if len(first) else np.zeros(1, np.int64)
    again, later = repeated(hashes, spans.owners(bounds))
    twin = np.r_[False, hashes[1:] == hashes[:-1]] if len(hashes) else np.zeros(0, bool)
    total = np.r_[0, np.cumsum(later)]
    twins = np.r_[0, np.cumsum(twin)]
    _, copy = repeated(spans.hash_spans(chunk.data, a, b), spans.owners(lines))
    upper = (data >= 65) & (data <= 90)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    letters = per_line((data & 0xC0) != 0x80)
    marks = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    features = np.stack([
        np.log1p(count), letters / count, np.minimum(per_line(marks) / count, 3), per_line(upper) / letters,
        np.minimum(per_line((data == 33) | (data == 63)) / count, 3), per_line((data >= 48) & (data <= 57)) / letters,
        (total[last] - total[first]) / count, (twins[last] - twins[first]) / count, copy.astype(float),
        np.minimum(per_line((data == 46) | (data == 44)) / count, 1)], axis=1) if len(a) else np.zeros((0, OWN))
    return features, count, lines


def _with_neighbours(features: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it in its text, and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    some = lines[:-1][np.diff(lines) > 0]
    before[some] = 0
    after[lines[1:][np.diff(lines) > 0] - 1] = 0
    return np.hstack([features, before, after, np.ones((len(features), 1))])


def _step(odds: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Log-odds that a line passes to its neighbour; `same` holds the rewards of bad-bad and good-good."""
    return np.logaddexp(odds + same[1], 0) - np.logaddexp(odds, same[0])


def chain_odds(own: np.ndarray, lines: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of the good state from each line with all before it, from all after it, and in full.

    All texts advance together, one line at a time.
    """
    size = np.diff(lines)
    order = np.argsort(-size, kind="stable")
    ahead, back = own.copy(), np.zeros_like(own)
    starts, stops, size = lines[:-1][order], lines[1:][order] - 1, size[order]
    for t in range(1, int(size[0]) if len(size) else 0):
        live = np.searchsorted(-size, -t, side="left")
        now = starts[:live] + t
        ahead[now] += _step(ahead[now - 1], same)
        now = stops[:live] - t
        back[now] = _step(own[now + 1] + back[now + 1], same)
    return ahead, back, ahead + back


def train(features: np.ndarray, lines: np.ndarray, good: np.ndarray) -> Model:
    """Fit by gradient ascent on the likelihood, all lines of a text having its label."""
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    table = _with_neighbours((features - centre) / spread, lines)
    state = np.repeat(good, np.diff(lines)).astype(float)
    # each text counts once, whatever its number of lines
    weight = np.repeat(1 / np.maximum(np.diff(lines), 1), np.diff(lines))
    inner = np.ones(len(table), bool)
    inner[lines[:-1][np.diff(lines) > 0]] = False
    inner = np.flatnonzero(inner)
    theta, first, second = np.zeros(table.shape[1] + 2), 0.0, 0.0
    for step in range(1, STEPS + 1):
        same = theta[-2:]
        own = table @ theta[:-2]
        ahead, back, odds = chain_odds(own, lines, same)
        slope = table.T @ (weight * (state - 1 / (1 + np.exp(-odds))))
        left, right = ahead[inner - 1], own[inner] + back[inner]
        pairs = np.stack([np.full(len(inner), same[0]), left, right, left + right + same[1]])
        pairs = np.exp(pairs - np.logaddexp.reduce(pairs, axis=0))
        slope = np.r_[slope, (weight[inner] * ((1 - state[inner]) - pairs[0])).sum(),
                      (weight[inner] * (state[inner] - pairs[3])).sum()] / max(1, len(good)) - RIDGE * theta
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        theta += RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return Model(theta[:-2], theta[-2:], centre, spread, float(good.mean()))


def score_chunk(chunk: spans.Chunk, model: Model) -> np.ndarray:
    features, count, lines = line_features(chunk)
    scores = np.full(len(chunk), model.prior)
    if len(features):
        own = _with_neighbours((features - model.centre) / model.spread, lines) @ model.weights
        chance = 1 / (1 + np.exp(-np.clip(chain_odds(own, lines, model.same)[2], -500, 500)))
        size = np.diff(np.r_[0, np.cumsum(count)][lines])
        some = size > 0
        scores[some] = np.diff(np.r_[0, np.cumsum(chance * count)][lines])[some] / size[some]
    return np.clip(scores, 0, 1)


def fit(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> Model:
    """Train on the texts of about `train_docs` rows of `labels` (doc_id, quality 0 or 1)."""
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    step = max(1, known.count() // train_docs)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in spans.chunks(batch.column("text")):
                features, _, lines = line_features(chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(n).slice(chunk.first, len(chunk)) for n in ("doc_id", "quality")]
                    + [pa.array([features[i:j].tobytes() for i, j in zip(lines[:-1], lines[1:], strict=True)],
                                pa.binary())], names=["doc_id", "quality", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .select(F.col("doc_id").cast("long"), F.col("quality").cast("long"), "text")
            .mapInArrow(measure, "doc_id long, quality long, features binary").where("length(features) > 0").collect())
    if not rows:
        return Model(np.zeros(3 * OWN + 1), np.zeros(2), np.zeros(OWN), np.ones(OWN), 0.5)
    rows.sort()
    tables = [np.frombuffer(row.features).reshape(-1, OWN) for row in rows]
    lines = np.r_[0, np.cumsum([len(x) for x in tables])]
    return train(np.concatenate(tables), lines, np.array([row.quality == 1 for row in rows]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Quality of each whole text from 0 to 1: doc_id, score.

    A null text and one without words have no lines; they get the share of good documents
    among the labels. One row comes back for each row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in spans.chunks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(chunk.first, len(chunk)),
                                                  pa.array(score_chunk(chunk, model))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
