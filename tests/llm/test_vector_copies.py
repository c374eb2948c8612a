"""Near copies of vectors against a comparison of all pairs; the vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from hazeline.llm import vector_copies


def all_pairs(rows: list[tuple], cosine: float) -> dict[int, tuple[int, int]]:
    """Links and least reachable id per id, from every pair."""
    sound = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, label in rows if sound(v) and label is not None}
    labels = {i: label for i, _, label in rows}
    near = {i: {j for j in unit if i in unit and j != i and labels[i] == labels[j] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine} for i, *_ in rows}
    least = {i: i for i in near}
    for _ in rows:
        least = {i: min([least[i], *(least[j] for j in near[i])]) for i in near}
    return {i: (len(near[i]), least[i]) for i in near}


def vectors(seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, 24))
    rows = []
    for i in range(260):
        v = centres[i % 6] + rng.standard_normal(24) * (0.02 if i % 3 else 0.12)
        rows.append((i, [float(np.float32(x)) for x in v * (1 + i % 4)], i % 2))
    copies = [(1000 + i, rows[3][1], 1) for i in range(40)]
    odd = [None, [], [0.0] * 24, [1.0, None], [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0] * 5, [2.0] * 5, [1e30] * 24, [1e30] * 24]
    return rows + copies + [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000 + i, rows[3][1], None) for i in range(3)]


@pytest.mark.parametrize("block", [2048, 16])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_copies, "BLOCK_VECTORS", block)
    rows = vectors(5)
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "vec_id long, embedding array<float>, label int, least string, node int").repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_copies.near_copies(table).collect()}
    assert got == all_pairs(rows, 0.98)


def test_repeated_ids_and_rows_without_id(spark):
    v, w = [1.0, 2.0, 3.0], [3.0, -2.0, 1.0]
    table = spark.createDataFrame([(5, v, 1), (5, v, 1), (None, v, 1), (5, w, 1), (None, w, 2)], "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, vector_copies.near_copies(table).collect()), key=str)
    assert got == sorted([(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (5, 0, 5, True), (None, 0, None, False)], key=str)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_copies.near_copies(table).collect() == []


def test_tables_follow_from_the_share_missed():
    for vectors_, cosine in ((10, 0.9), (5000, 0.98), (10**8, 0.99)):
        tables, hashes, width = vector_copies.table_sizes(vectors_, cosine)
        chance = vector_copies.meeting_chance((2 - 2 * cosine) ** 0.5, width) ** hashes
        assert (1 - chance) ** tables <= vector_copies.MISSED
