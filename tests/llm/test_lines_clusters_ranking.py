"""Common lines, centroids and ranked documents against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesdesk.llm import centroids, lines, ranked

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _without_common_lines(docs, length, documents):
    keys = [[line.strip(lines.SPACE).translate(LOWER) for line in (text or "").split("\n")] for _, text in docs]
    holders = defaultdict(set)
    for (doc_id, _), own in zip(docs, keys):
        for key in own:
            if doc_id is not None and len(key) >= length:
                holders[key].add(doc_id)
    out = []
    for (doc_id, text), own in zip(docs, keys):
        kept = [
            line for line, key in zip((text or "").split("\n"), own)
            if doc_id is None or len(holders[key]) < documents or doc_id == max(holders[key])
        ]
        out.append((doc_id, len(own), len(own) - len(kept), "\n".join(kept)))
    return Counter(out)


def test_common_lines_equal_brute_force(spark):
    # Made-up texts: shared lines that differ in case and white space, repeated rows, null ids and texts.
    shared, other = "Subscribe to our newsletter É for more", "é all rights are reserved by the owner"
    rows = [
        (i, "\n".join([f"own line number {i} that nobody else has", *[[shared, f"\t{shared.upper()} \r", other][(i + k) % 3] for k in range(i % 4)]]))
        for i in range(40)
    ]
    rows += [(100, None), (101, ""), (102, "\n\n"), (3, rows[3][1]), (3, f"{other}\n{other}"), (None, shared), (103, "short\nshort"), (104, f"{shared}\n" * 30_000)]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, line long").repartition(4)
    for length, documents in ((30, 5), (10, 2)):
        got = lines.drop_common_lines(df, length, documents)
        assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept"]
        assert Counter(map(tuple, got.collect())) == _without_common_lines(rows, length, documents)
    assert sum(r.n_dropped for r in lines.drop_common_lines(df, 30, 5).collect()) > 0
    assert lines.drop_common_lines(df.where("false")).count() == 0


def test_walsh_hadamard_keeps_distances_and_puts_smooth_rows_first():
    matrix = centroids.walsh_hadamard(64)
    assert (matrix @ matrix.T == 64 * np.eye(64)).all()
    assert ((np.diff(matrix, axis=0) != 0).sum(0) == range(64)).all()
    with pytest.raises(ValueError):
        centroids.walsh_hadamard(48)


def test_closest_centre_is_the_first_of_equals():
    chance, matrix = np.random.default_rng(1), centroids.walsh_hadamard(16)
    points, centres = chance.integers(-3, 4, (500, 16)), chance.integers(-3, 4, (30, 16))
    centres[20:] = centres[:10]
    near, distance = centroids.closest(points @ matrix, centres @ matrix)
    whole = ((points[:, None] - centres[None]) ** 2).sum(2)
    assert (near == whole.argmin(1)).all() and (distance == 16 * whole.min(1)).all()


def _clusters(vectors, k, rounds):
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    data = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    centres = [data[i] for i in ids[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in data.values():
            members[near(v)[1]].append(v)
        for j, own in members.items():
            centres[j] = [sum(column) // len(own) for column in zip(*own)]
    found = {i: near(v) for i, v in data.items()}
    inertia = Counter()
    for distance, j in found.values():
        inertia[j] += distance
    return {(i, j, d, inertia[j], sum(inertia.values()), tuple(centres[j])) for i, (d, j) in found.items()}


def test_clusters_equal_brute_force(spark):
    chance = np.random.default_rng(2)
    vectors = {i: (chance.normal(size=64) + (i % 7)).tolist() for i in range(300)}
    odd = [(900, None), (901, [1.0] * 63), (902, [None] * 64), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (905, [])]
    df = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, cluster string")
    got = centroids.cluster(df.repartition(5), centroids=12, rounds=3).collect()
    assert {(*r[:5], tuple(r.centroid)) for r in got} == _clusters(vectors, 12, 3) and len(got) == 300
    few = centroids.cluster(df.where("vec_id < 3").union(df.where("vec_id = 1"))).collect()
    assert len(few) == 4 and {r.distance for r in few} == {0}
    assert centroids.cluster(df.where("vec_id > 899")).count() == 0
    with pytest.raises(Exception, match="too large"):
        centroids.cluster(spark.createDataFrame([(1, [1e9] * 64)], "vec_id long, embedding array<double>")).count()


def _ranking(docs, items, k):
    def words(text):
        return [w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counted = [(i, Counter(words(t))) for i, t in docs if i is not None]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    number, length = len(counted), sum(n for _, _, n in counted)
    holding = Counter(w for _, c, _ in counted for w in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(words(text))
    out = set()
    for item, own in asked.items():
        found = []
        for doc_id, times, n in counted:
            m = 10 + 90 * n * number // length
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * holding[w] + 1))) * (10**9 * times[w] // (1000 * times[w] + 8 * m))
                for w in own if times[w]
            )
            found += [(-score, doc_id)] if score > 0 else []
        if item is not None:
            out |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize("cells, group", [(1 << 23, 1024), (4_000, 3)])
def test_ranked_documents_equal_brute_force(spark, monkeypatch, cells, group):
    monkeypatch.setattr(ranked, "CELLS", cells)
    monkeypatch.setattr(ranked, "QUERY_GROUP", group)
    chance = np.random.default_rng(4)
    names = np.array([f"w{k}" for k in range(60)] + ["É", "Ünder", "x_y", "a\x00b"])

    def text(size):
        return " ".join(names[np.minimum(chance.zipf(1.3, size) - 1, len(names) - 1)])

    docs = [(i, text(int(chance.integers(1, 60)))) for i in range(700)]
    docs += [(i + 1000, docs[5][1]) for i in range(150)] + [(3000, None), (3001, ""), (3002, " -- "), (None, "w1 w2"), (3003, "W3 " * 70_000)]
    items = [(i, text(12)) for i in range(9)] + [(20, None), (21, ""), (22, "unheard"), (None, "w1"), (23, "w9"), (23, "w11 W9")]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n long").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = ranked.rank_documents(df, asked)
    assert {tuple(r) for r in got.collect()} == _ranking(docs, items, 10)
    assert ranked.rank_documents(df.where("false"), asked).count() == ranked.rank_documents(df, asked.where("false")).count() == 0


def test_search_leaves_out_branches_that_cannot_win():
    # Two groups of documents with different words: a query of one group need not score the other.
    times = np.zeros((1_000, 8), np.int32)
    times[::2, :4], times[1::2, 4:] = 1, 1
    times[:20, 0] = 9
    tree = ranked.DocumentTree(np.arange(1_000), np.full(1_000, 100), times)
    best = ranked.Best(5)
    scored = tree.search(np.array([0, 1]), np.array([10, 10]), best)
    assert best.ids.tolist() == [0, 2, 4, 6, 8] and scored <= 500
