"""Vector codes against a plain k-means, and how few cells clustered vectors visit in the near-duplicate join."""

from __future__ import annotations

import numpy as np

from bayt.llm import vector_codes, vector_join


def test_orchard_search_finds_the_nearest_entry():
    rng = np.random.default_rng(1)
    for size in (1, 2, 16, 40):
        entries, points = rng.integers(-9, 9, (size, 3)), rng.integers(-12, 12, (500, 3))  # small numbers give many ties
        far = ((points[:, None] - entries) ** 2).sum(axis=2)
        best, distance = vector_codes.orchard_search(points, entries)
        assert (best == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), [float(x) for x in v], "x") for i, v in zip(rng.permutation(300), rng.normal(size=(300, 8)))]
    odd = [(900, None, "x"), (901, [float("nan")] * 8, "x"), (902, [None] * 8, "x"), (903, [float("inf")] + [0.0] * 7, "x"), (904, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, code string")
    coded, books = vector_codes.compress_vectors(table, parts=4, size=5, rounds=3)
    rows.sort()
    x = np.floor(np.array([v for _, v, _ in rows]) * 4096).astype(int).reshape(300, 4, 2)
    entries = x[:5].transpose(1, 0, 2).copy()
    for turn in range(4):
        far = ((x[:, :, None] - entries[None]) ** 2).sum(axis=3)
        code = far.argmin(axis=2)
        for part in range(4):
            for k in range(5):
                if turn < 3 and (code[:, part] == k).any():
                    entries[part, k] = x[code[:, part] == k, part].sum(axis=0) // (code[:, part] == k).sum()
    assert (books.entries == entries).all()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == {
        i: (bytes(c.tolist()).hex(), e) for (i, _, _), c, e in zip(rows, code, far.min(axis=2).sum(axis=1).tolist())}


def test_codes_of_few_short_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert vector_codes.compress_vectors(spark.createDataFrame([], schema))[0].count() == 0
    coded, _ = vector_codes.compress_vectors(spark.createDataFrame([(1, [1e300, -1e300, 0.5]), (2, [0.25])], schema))
    assert sorted((r["vec_id"], r["error"]) for r in coded.collect()) == [(1, 0), (2, 0)]


def test_clustered_vectors_visit_few_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "CELL_ROWS", 50)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32))
    vectors = centres.repeat(50, axis=0) + rng.normal(scale=0.22, size=(2000, 32))
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    placed, written = [], vector_join.materialize

    def watch(df):
        out = written(df)
        if "cell" in out.columns:
            placed.append(out.selectExpr("sum(size(visits))").first()[0])
        return out

    monkeypatch.setattr(vector_join, "materialize", watch)
    found = {r["vec_id"]: r["n_links"] for r in vector_join.near_duplicate_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [found[i] for i in range(2000)] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist() and max(found.values()) > 5
    assert placed[0] < 4 * 2000  # of 40 cells


def test_vectors_without_clusters_are_placed_once(spark, monkeypatch):
    for name, value in (("CELL_ROWS", 50), ("BLOCK_ROWS", 60)):
        monkeypatch.setattr(vector_join, name, value)
    rng = np.random.default_rng(4)
    loose = rng.normal(size=(500, 6))  # no clusters: every vector visits most cells
    vectors = np.concatenate([loose, rng.normal(size=6) + rng.normal(scale=0.1, size=(200, 6))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))], "vec_id long, embedding array<float>")
    placed, written = [], vector_join.materialize

    def watch(df):
        out = written(df)
        if "cell" in out.columns:
            placed.append(out.count())
        return out

    monkeypatch.setattr(vector_join, "materialize", watch)
    found = {r["vec_id"]: r["n_links"] for r in vector_join.near_duplicate_vectors(table).collect()}
    exact = vectors.astype(np.float32).astype(np.float64)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    assert [found[i] for i in range(700)] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
    assert placed == [700]
