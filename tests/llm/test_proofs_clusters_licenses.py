"""Hash trees, dimension-sharded clustering and licence scans against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np

from rinkflow.llm import centroids, hash_tree, jobs, license_scan


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*fields) -> str:
    return sha(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and every leaf's siblings on each level."""
    paths, owners, level = [[] for _ in digests], [[i] for i in range(len(digests))], digests
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run in runs:
            for node in run:
                step = ("".join(level[k] for k in run if k < node), "".join(level[k] for k in run if k > node))
                for leaf in owners[node]:
                    paths[leaf].append(step)
        owners = [[leaf for node in run for leaf in owners[node]] for run in runs]
        level = [sha(*(level[k] for k in run)) for run in runs]
    return level[0], paths


def test_manifest_equals_a_plain_tree(spark, tmp_path):
    rows = [(i, f"Text {i} é", "en", "hot", i) for i in range(530)]
    rows += [(1000 + i, f"t{i}", None, f"s{i:02}", None) for i in range(18)]
    rows += [(2000, None, None, None, None), (2001, "", "de", None, 0), (2002, "X" * 200_000, "en", "über", 1),
             (2003, "only", "en", "", 4)]
    data = [(*r, "clash", "clash") for r in rows]
    spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long, tree string, place string") \
        .repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.prove_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)

    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted(r for r in rows if r[3] == s) for s in sources}
    leaves = {s: [record(i, s, lang, n, text) for i, text, lang, _, n in own[s]] for s in sources}
    trees = {s: plain_tree(leaves[s]) for s in sources}
    root, tops = plain_tree([trees[s][0] for s in sources])
    for place, s in enumerate(sources):
        for (i, text, lang, _, n), leaf, path in zip(own[s], leaves[s], trees[s][1], strict=True):
            path = path + tops[place]
            changed = zlib.crc32(str(i).encode()) % 5 == 0 and text is not None
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text) if changed else text
            folded = record(i, s, lang, n, lower)
            for before, after in path:
                folded = sha(before, folded, after)
            assert tuple(got[i]) == (i, leaf, trees[s][0], root, sha(*(a + b for a, b in path)), folded, folded == root)
            assert (folded == root) == (lower == text)


def test_manifest_of_odd_leaves(spark):
    leaves = spark.createDataFrame([(None, "a", "x"), (1, "a", "y"), (1, "a", "y"), (1, "a", "b")],
                                   "doc_id long, source string, leaf string")
    got = hash_tree.build_manifest(leaves).collect()
    assert {r.subroot for r in got} == {r.root for r in got} == {sha("x", "b", "y", "y")} and len(got) == 4
    assert hash_tree.build_manifest(leaves.limit(0)).count() == 0
    assert hash_tree.build_manifest(leaves.limit(1)).first().root == "x"


def plain_clusters(vectors: dict[int, list[float]], clusters: int, rounds: int):
    points = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    centres = [points[i] for i in sorted(points, key=lambda i: sha(f"1:{i}"))[:clusters]]

    def assigned():
        out = {}
        for i, p in points.items():
            apart = [sum((x - y) ** 2 for x, y in zip(p, c, strict=True)) for c in centres]
            out[i] = apart.index(min(apart)), min(apart)
        return out

    for _ in range(rounds):
        near = assigned()
        for k in range(len(centres)):
            own = [points[i] for i, (c, _) in near.items() if c == k]
            if own:
                centres[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return assigned(), centres


def test_clusters_equal_a_plain_version(spark, tmp_path):
    dice = np.random.default_rng(3)
    vectors = {i: [float(x) for x in dice.normal(size=64).astype(np.float32)] for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 560)}  # a large group of copies
    odd = [(900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] * 64),
           (905, [1e30] * 64), (906, [])]
    spark.createDataFrame([(i, v, 0) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, cluster int") \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    near, centres = plain_clusters(vectors, 16, 3)
    got = jobs.cluster_vectors(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == near and len(got) == len(near)
    for r in got:
        assert r.inertia == sum(d for _, d in near.values())
        assert r.cluster_inertia == sum(d for c, d in near.values() if c == r.cluster)
        assert r.centroid_sha256 == sha(",".join(map(str, centres[r.cluster])))


def test_clusters_of_few_repeated_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.0, 1.0, 0.0]), (1, [0.0, 1.0, 0.0]), (None, [5.0, 5.0, 5.0])],
                                "vec_id long, embedding array<double>")
    got, centres = centroids.cluster_vectors(few, dims=3)
    assert sorted((r.vec_id or 0, r.distance) for r in got.collect()) == [(0, 0), (1, 0), (1, 0)] and len(centres) == 3
    got, centres = centroids.cluster_vectors(few.limit(0), dims=3)
    assert got.count() == 0 and len(centres) == 0


def test_license_names_equal_a_plain_search(spark, tmp_path):
    mit = license_scan.TEXTS[0].text
    edited = mit.replace("free of charge", "entirely free of any charge").replace("to deal in the Software", "to deal in this Software")
    texts = [None, "", "license", "MIT License", "mit\nlicense, MIT-LICENSE mit license!", "mit licenses", "the MIT é License",
             "Licensed under the Apache License, Version 2.0. General  Public\tLicense; GNU general public license",
             "word " * 70_000 + "apache license " * 3 + "x " * 5, "Licensed under CC BY-NC 4.0.", f"a b c {mit} d", f"start {edited} end",
             " ".join(mit.split()[:20]), "general general public public license", "mit apache license license"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, "MIT License", "clash"), (3, "other", ""), (None, "mit license", "")]
    spark.createDataFrame(rows, "doc_id long, text string, version string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.scan_licenses(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}

    def expected(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if tuple(words[i:i + len(phrase)]) == phrase]
        starts = [i for i, _ in places]
        return (len(words), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted({label for _, label in places})))

    want = sorted(repr((i, *expected(t))) for i, t, _ in rows)
    assert sorted(repr((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)) for r in got) == want
    labels = {r.doc_id: (r.labels, r.score) for r in got if r.doc_id is not None and r.doc_id > 3}
    assert labels[9] == ("cc-by-nc", 1.0) and labels[10] == ("mit", 1.0)
    assert labels[11][0] == "mit" and 0.8 <= labels[11][1] < 1
    assert labels[12] == ("", 0.0) and labels[5] == ("", 0.0)


def test_places_of_an_edited_license_merge_into_one_span(spark):
    mit = license_scan.TEXTS[0]
    words = re.findall("[a-z]+", mit.text.lower())
    text = " ".join(["intro"] * 4 + words[:40] + ["added", "words"] + words[40:])
    docs = spark.createDataFrame([(1, f"{text} {text}")], "doc_id long, text string")
    found = license_scan.scan_licenses(docs, [mit]).first().found
    assert [(x.first_word, x.end_word) for x in found] == [(4, len(words) + 6), (len(words) + 10, 2 * len(words) + 12)]
    assert license_scan.scan_licenses(docs.limit(0), [mit]).count() == 0
