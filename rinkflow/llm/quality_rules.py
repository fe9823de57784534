"""Quality rules for documents: fixed base rules, then a learned decision list.

The list is learned by sequential covering from labelled statistics and runs as one
Spark conditional expression over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.llm import spans

SAMPLE_ROWS = 50_000
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits",
          "n_marks")

# What rules test: a name and a Spark SQL expression over the counts.
FEATURES = {
    "n_words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, as longs: doc_id and COUNTS. A null text has none of anything.

    word_chars: characters in words. n_symbols: characters among # * $ % & | < >.
    n_dup_lines: lines with a word that equal an earlier line. n_repeat_words: words inside a
    three-word window that the text holds twice or more. n_lines: lines with a word.
    n_upper, n_digits, n_marks: capitals, digits, and ! or ?.
    One row comes back for each row; columns other than doc_id and text are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in spans.chunks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(chunk.first, len(chunk)),
                     *(pa.array(x.astype(np.int64)) for x in _counts(chunk))], names=["doc_id", *COUNTS])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)))


def sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])


def repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal another of their owner, and which equal an earlier one."""
    keys = hashes ^ spans.mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order] = np.r_[False, same] | np.r_[same, False] if len(keys) else False
    later[order[1:]] = same
    return again, later


def _counts(chunk: spans.Chunk) -> list[np.ndarray]:
    data = chunk.data[:-8]
    starts, ends, firsts = spans.words(chunk)
    letters = (data & 0xC0) != 0x80
    hashes = spans.hash_spans(chunk.data, starts, ends)
    at = spans.windows_inside(firsts, 3)
    covered = np.zeros(len(starts) + 1, np.int32)
    if len(at):
        again, _ = repeated(spans.rolling_hashes(hashes, 3)[at], spans.owners(firsts)[at])
        np.add.at(covered, at[again], 1)
        np.subtract.at(covered, at[again] + 3, 1)
    line_starts, line_ends = spans.runs(data != 10, chunk.offsets)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    lines = np.searchsorted(line_starts, chunk.offsets)
    _, later = repeated(spans.hash_spans(chunk.data, line_starts, line_ends), spans.owners(lines))
    upper = (data >= 65) & (data <= 90)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    return [np.diff(firsts), sums(letters & ~spans.is_space(data), chunk.offsets),
            sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), chunk.offsets), sums(later, lines),
            sums(np.cumsum(covered[:-1]) > 0, firsts), np.diff(lines), sums(upper, chunk.offsets),
            sums((data >= 48) & (data <= 57), chunk.offsets), sums((data == 33) | (data == 63), chunk.offsets)]


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values >= self.threshold if self.at_least else values <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule])


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition with the highest information gain until only bad rows are left."""
    rule, live = (), np.ones(len(bad), bool)
    while len(rule) < most and bad[live].any() and not bad[live].all():
        before, best = np.log2(bad[live].mean()), (0.0, None)
        for feature, values in table.items():
            for threshold in np.unique(np.quantile(values[live], np.linspace(0, 1, 65))):
                for at_least in (True, False):
                    condition = Condition(feature, at_least, float(threshold))
                    inside = live & condition.holds(table)
                    hits = np.count_nonzero(bad & inside)
                    if hits:
                        gain = hits * (np.log2(hits / np.count_nonzero(inside)) - before)
                        best = max(best, (gain, condition), key=lambda x: x[0])
        if best[1] is None:
            break
        rule += (best[1],)
        live &= best[1].holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 12, most_conditions: int = 4,
                precision: float = 0.9) -> list[Rule]:
    """An ordered list of conjunctions that tell bad rows.

    Each rule grows on two thirds of the rows that no earlier rule covers, and loses
    its last conditions as long as that helps on the other third. Learning stops at a
    rule that is right there less often than `precision`.
    """
    third = np.random.default_rng(7).integers(0, 3, len(bad)) == 0
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < most_rules and (bad & left & ~third).any():
        rows = left & ~third
        rule = _grow({k: v[rows] for k, v in table.items()}, bad[rows], most_conditions)
        check, value = left & third, {}
        for length in range(1, len(rule) + 1):
            inside = bad[check & _covers(rule[:length], table)]
            value[length] = (inside.mean() if len(inside) else 0.0, inside.sum())
        if not value:
            break
        length = max(value, key=lambda n: (round(value[n][0], 3), value[n][1], -n))
        if value[length][0] < precision:
            break
        rules.append(rule[:length])
        left &= ~_covers(rule[:length], table)
    return rules


def rejected(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: true for documents that a rule covers."""
    chain = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column()
        chain = chain.when(test, F.lit(True))
    return chain.otherwise(F.lit(False))


def rules_from_labels(counts: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from documents whose label `quality` is 0 or 1, at most about `sample_rows` of them."""
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    step = max(1, -(-known.count() // sample_rows))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)
    rows = counts.join(known, "doc_id").select(
        "quality", *(F.expr(e).cast("double").alias(name) for name, e in FEATURES.items())).toPandas()
    if not len(rows):
        return []
    rows = rows.sort_values(list(rows.columns))
    return learn_rules({name: rows[name].to_numpy() for name in FEATURES}, rows["quality"].to_numpy() == 0)


def judge(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add base_failed (under 50 words, or over half of the words repeated) and kept."""
    base = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return counts.withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & ~rejected(rules))
