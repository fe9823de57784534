"""Operators on documents against plain versions in Python, over small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rinkflow.llm import (jobs, language_id, line_quality, ngram_join, passage_dedup, quality_rules, source_mix,
                          spans, token_codec, token_counts)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, part int"


def _texts() -> list[str | None]:
    """Made up for the tests: near copies, shared passages, odd white space, empty and long texts."""
    dice = random.Random(3)
    vocabulary = ["".join(dice.choices("abcdeéñß", k=dice.randint(1, 7))) for _ in range(300)]

    def some(n: int) -> list[str]:
        return dice.choices(vocabulary, k=n)

    passage, base = some(30), some(120)
    texts = [None, "", " ", "\n\n", "one", "One  two\tthree", "one two three", "a a a a a a a a a a a a a a a a"]
    texts += [" ".join(some(40) + passage + some(dice.randint(0, 60))) for _ in range(6)]
    for _ in range(12):
        near = list(base)
        near[dice.randrange(len(near))] = "changed"
        texts.append(" ".join(near).replace(" changed", "\nCHANGED", 1))
    texts += [" ".join(base)] * 3 + [" ".join(some(30_000))]
    texts += ["x\u00a0 \n y\u3000", "<|endoftext|> a <|endoftext|>", "Привет, мир! 你好 it's 12", "a\x85\x1c b  "]
    texts += ["Same line here.\nSame line here.\nother #$ WORDS! 99 é"]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i * 3 - 6, text, "en", "s" + str(i % 4) if i % 5 else None, "clash", 7) for i, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, rows, nothing, monkeypatch):
    monkeypatch.setattr(passage_dedup, "BYTES_PER_PART", 20_000)
    words = {row[0]: WORD.findall(row[1] or "") for row in rows}
    first: dict[tuple, int] = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - 12):
            first.setdefault(tuple(words[doc][i:i + 13]), doc)
    got = {row.doc_id: row for row in passage_dedup.remove_repeated_passages(docs).collect()}
    assert len(got) == len(rows)
    for doc, own in words.items():
        gone = [False] * len(own)
        for i in range(len(own) - 12):
            if first[tuple(own[i:i + 13])] < doc:
                gone[i:i + 13] = [True] * 13
        kept = [w for w, g in zip(own, gone, strict=True) if not g]
        assert (got[doc].n_words, got[doc].n_removed) == (len(own), sum(gone))
        assert got[doc].kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert WORD.findall(got[doc].text or "") == kept
    assert got[-6].text is None
    assert passage_dedup.remove_repeated_passages(nothing).count() == 0


def test_near_duplicate_groups(docs, rows, nothing, monkeypatch):
    monkeypatch.setattr(passage_dedup, "BYTES_PER_PART", 20_000)
    monkeypatch.setattr(ngram_join, "BYTES_PER_PART", 20_000)
    monkeypatch.setattr(ngram_join, "SHARD_SHINGLES", 500)
    sets = {}
    for doc, text, *_ in rows:
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    root = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in ngram_join.similar_groups(docs).collect()}
    assert got == {doc: (len(own), root[doc]) for doc, own in sets.items()}
    assert len(set(root.values())) < len(root) - 10
    assert ngram_join.similar_groups(nothing).count() == 0


def test_count_tree_keeps_every_connection():
    dice = np.random.default_rng(1)
    base = [np.unique(dice.integers(0, 1 << 60, 60).astype(np.uint64)) for _ in range(30)]
    sets = [np.unique(np.r_[dice.permutation(own)[:dice.integers(48, 61)], dice.integers(0, 1 << 60, 3).astype(np.uint64)])
            for own in base for _ in range(8)]
    sets.sort(key=len)
    tree = ngram_join.CountTree(sets, np.array([len(x) for x in sets]), 80)
    tree.spanning_links()
    for i in range(len(sets)):
        for j in range(i):
            if tree.linked(i, j):
                assert tree.root(i) == tree.root(j)


def test_tokens(docs, rows, nothing):
    library = Tokenizer.from_file(TOKENIZER)
    counts = {row.doc_id: row for row in token_counts.count_tokens(docs, TOKENIZER, sample_docs=5).collect()}
    coded = {row.doc_id: row for row in token_codec.encode_documents(docs, TOKENIZER).collect()}
    for doc, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (counts[doc].n_bytes, counts[doc].n_tokens) == (len((text or "").encode()), len(ids))
        assert coded[doc].ids == ids and coded[doc].n_tokens == len(ids)
        assert coded[doc].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert coded[doc].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert token_counts.count_tokens(nothing, TOKENIZER).count() == 0
    assert token_codec.encode_documents(nothing, TOKENIZER).count() == 0


def test_text_counts(docs, rows, nothing):
    got = {row.doc_id: row for row in quality_rules.text_counts(docs).collect()}
    for doc, text, *_ in rows:
        text, own, seen, copies = text or "", WORD.findall(text or ""), set(), 0
        times = Counter(zip(own, own[1:], own[2:], strict=False))
        inside = {i + j for i in range(len(own) - 2) if times[tuple(own[i:i + 3])] > 1 for j in range(3)}
        for line in text.split("\n"):
            if WORD.search(line):
                copies += line in seen
                seen.add(line)
        row = got[doc]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(inside))
    assert quality_rules.text_counts(nothing).count() == 0


def test_rules_find_planted_thresholds():
    dice = np.random.default_rng(2)
    table = {name: dice.random(3000) for name in quality_rules.FEATURES}
    bad = (table["upper_share"] >= 0.8) | ((table["dup_line_share"] >= 0.7) & (table["n_words"] <= 0.5))
    rules = quality_rules.learn_rules(table, bad)
    told = np.logical_or.reduce([np.logical_and.reduce([c.holds(table) for c in rule]) for rule in rules])
    assert (told == bad).mean() > 0.97


def _labelled(spark):
    """Made up: good prose, and lines of shouted or symbol-laden words."""
    dice = random.Random(5)
    rows = []
    for i in range(400):
        lines = [" ".join("".join(dice.choices("abcdefgh", k=5)) for _ in range(12)) + "." for _ in range(5)]
        if i % 3 == 0:
            lines = [line.upper().replace(" ", "!! ") if i % 2 else line.replace(" ", "### ") for line in lines]
        rows.append((i, "\n".join(lines), int(i % 3 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_quality_models_on_held_out_rows(spark, docs):
    table = _labelled(spark)
    learn, held = table.where("doc_id % 4 <> 2"), table.where("doc_id % 4 = 2")
    model = line_quality.fit(table, learn.select("doc_id", "quality"))
    scores = line_quality.score(table, model).join(held.select("doc_id", "quality"), "doc_id").collect()
    assert sum((row.score >= 0.7) == (row.quality == 1) for row in scores) >= 0.95 * len(scores)
    assert all(0 <= row.score <= 1 for row in line_quality.score(docs, model).collect())
    counts = quality_rules.text_counts(table)
    rules = quality_rules.rules_from_labels(counts, learn.select("doc_id", "quality"))
    judged = quality_rules.judge(counts, rules).join(held.select("doc_id", "quality"), "doc_id").collect()
    assert sum(row.kept == (row.quality == 1) for row in judged) >= 0.95 * len(judged)


def test_no_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    counts = quality_rules.text_counts(docs)
    assert quality_rules.rules_from_labels(counts, none) == []
    assert quality_rules.judge(counts, []).count() == docs.count()
    assert {row.score for row in line_quality.score(docs, line_quality.fit(docs, none)).collect()} == {0.5}


def test_chain_matches_sums_over_all_states():
    own, same = np.array([0.3, -1.2, 0.8, 2.0]), np.array([0.4, 0.9])
    weights = {}
    for states in np.ndindex(2, 2, 2, 2):
        pairs = sum(same[a] for a, b in zip(states, states[1:], strict=False) if a == b)
        weights[states] = np.exp(np.dot(own, states) + pairs)
    odds = line_quality.chain_odds(own, np.array([0, 4]), same)[2]
    for i in range(4):
        good = sum(w for s, w in weights.items() if s[i]) / sum(weights.values())
        assert np.isclose(1 / (1 + np.exp(-odds[i])), good)


def test_languages(spark, nothing):
    # made up: two languages with letters of their own, and wrong or missing declarations
    dice = random.Random(9)
    rows = []
    for i in range(300):
        letters = "aeioustn" if i % 2 else "äöüchrzk"
        text = " ".join("".join(dice.choices(letters, k=5)) for _ in range(30))
        declared = ("xa" if i % 2 else "xb") if i % 10 else None
        rows.append((i, text, declared, "a.example" if i % 2 else "b.example"))
    rows += [(1000, None, "xa", None), (1001, "", None, ""), (1002, "123 456", "xa", "a.example"), (1003, rows[0][1], "xa", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")
    got = {row.doc_id: row for row in language_id.identify_languages(table).collect()}
    assert all(got[i].language == ("xa" if i % 2 else "xb") and got[i].kept for i in range(300))
    assert got[1003].language == "xb"
    assert not any(got[i].kept for i in (1000, 1001, 1002))
    empty = nothing.selectExpr("doc_id", "text", "lang as declared", "source as host")
    assert language_id.identify_languages(empty).count() == 0


def test_rare_languages_are_found(spark):
    # made up: two texts of a language among thousands of another, and one text in it that declares nothing
    dice = random.Random(11)

    def text(letters: str) -> str:
        return " ".join("".join(dice.choices(letters, k=5)) for _ in range(30))

    rows = [(i, text("aeioustn"), "xa" if i % 9 else None, f"{i % 7}.example") for i in range(3000)]
    rows += [(i, text("äöüz"), "xb" if i < 5002 else None, "1.example") for i in range(5000, 5003)]
    rows += [(6000, "", "xc", "1.example")]
    table = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string")
    got = language_id.identify_languages(table, carry=("text", "host")).collect()
    assert sorted((r.doc_id, r.text, r.host) for r in got) == [(i, text, host) for i, text, _, host in rows]
    assert all(r.kept and r.language == ("xb" if r.doc_id >= 5000 else "xa") for r in got if r.text)


def test_languages_of_pages(spark, sf001):
    # made up: markup with a region, a script, an entity, a user name and a port
    page = """<!DOCTYPE html><HTML class="a" lang='de-AT'><style>p{}</style><p>Gr&uuml;n<!-- <b>no</b> --></p><script>x</script>"""
    pages = spark.createDataFrame([(1, "http://me@A.example.at:80/x", page), (2, None, None)],
                                  "page_id long, url string, html string")
    first, second = sorted(language_id.page_documents(pages).collect())
    assert (first.text.split(), first.declared, first.host) == (["Grün"], "de", "a.example.at")
    assert (second.text, second.host) == (None, None)
    got = {row.page_id: row.language for row in jobs.identify_page_languages(spark, sf001).collect()}
    told = {row.page_id: row.url for row in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    assert got.keys() == told.keys()
    assert sum(f"/{got[i]}/" in (url or "") for i, url in told.items()) >= 0.9 * len(told)


def test_source_mix(docs, rows, nothing):
    got = source_mix.mix_sources(docs).collect()
    assert sorted((r.doc_id, r.taken) for r in source_mix.mix_sources(docs.repartition(5)).collect()) == sorted(
        (r.doc_id, r.taken) for r in got)
    size = {row[0]: len(WORD.findall(row[1] or "")) for row in rows}
    source = {row[0]: row[3] for row in rows}
    names = sorted(set(source.values()) - {None}) + [None]
    held = {name: sum(n for doc, n in size.items() if source[doc] == name) for name in names}
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    target, free = {}, set(names)
    while True:
        left = 1.5 * sum(held.values()) - sum(2 * held[n] for n in names if n not in free)
        target = {n: left * weight[n] / sum(weight[m] for m in free) if n in free else 2 * held[n] for n in names}
        over = {n for n in free if target[n] > 2 * held[n]}
        if not over:
            break
        free -= over
    taken = Counter()
    for row in got:
        assert row.size == size[row.doc_id] and 0 <= row.taken <= 2 * row.size
        assert row.target == pytest.approx(target[source[row.doc_id]])
        taken[source[row.doc_id]] += row.taken
    assert all(abs(taken[name] - target[name]) <= 1 for name in names)
    assert source_mix.mix_sources(nothing).count() == 0


def test_hashes_of_ids_are_those_of_spark(spark):
    ids = np.array([0, 1, -1, 42, 2 ** 63 - 1, -2 ** 63, 123_456_789_012], np.int64)
    rows = spark.createDataFrame([(int(i),) for i in ids], "i long").select(F.xxhash64("i")).collect()
    assert spans.spark_hashes(ids).tolist() == [r[0] for r in rows]


def test_verdicts_of_the_jobs_follow_from_their_figures(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for r in jobs.apply_quality_rules(spark, folder).collect():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert all(r.over_limit == (r.n_tokens > 512) for r in jobs.count_tokens(spark, folder).collect())
    for r in jobs.score_quality(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == int(r.score >= 0.7)
