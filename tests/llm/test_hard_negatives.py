"""Hard negatives against brute force, on small made-up vectors."""

import random

import pytest

from hearth.llm import hard_negatives


def brute_force(rows, is_anchor, positives, negatives, least, most):
    found = []
    for anchor, label, a in rows:
        if not is_anchor(anchor):
            continue
        scored = [(-sum(x * y for x, y in zip(a, b)), i, l) for i, l, b in rows if i != anchor and len(a) == len(b)]
        for p, i, _ in sorted(s for s in scored if s[2] == label)[:positives]:
            fits = sorted(s for s in scored if s[2] != label and least * -p <= 100 * -s[0] <= most * -p)
            found += [(anchor, i, rank + 1, j, -p, -s) for rank, (s, j, _) in enumerate(fits[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("width,spread", [(16, 1.0), (21, 0.3), (3, 1.0)])
def test_matches_brute_force(spark, monkeypatch, width, spread):
    monkeypatch.setattr(hard_negatives, "LEAST_CELL_ROWS", 64)  # several cells
    rnd = random.Random(width)
    middles = [[rnd.gauss(0, 0.3) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(600):
        vector = [rnd.gauss(m, spread * 0.2) for m in middles[i % 6]]
        rows.append((i, rnd.randrange(4), vector))
    rows += [(1000 + i, rnd.randrange(4), rows[0][2]) for i in range(80)]  # copies tie
    index = hard_negatives.index_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"))
    whole = [(r.id, r.label, r.vector) for r in index.collect()]
    got = hard_negatives.hard_negatives(index, "id % 50 = 0").collect()
    want = brute_force(whole, lambda i: i % 50 == 0, 5, 10, 30, 90)
    assert sorted(tuple(r) for r in got) == want and want


def test_pruned_tiles_keep_every_result(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_PAIRS", 200)  # thresholds rise from tile to tile
    rnd = random.Random(1)
    rows = [(i, i % 2, [float(rnd.choice([-1, 1]) * (i % 7))] * 32 + [rnd.random()] * 32) for i in range(500)]
    index = hard_negatives.index_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"))
    whole = [(r.id, r.label, r.vector) for r in index.collect()]
    got = hard_negatives.hard_negatives(index, "id < 10", positives=3, negatives=4, least=50).collect()
    assert sorted(tuple(r) for r in got) == brute_force(whole, lambda i: i < 10, 3, 4, 50, 90)


def test_odd_and_empty_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 1.0], 5), (1, 1, [1.0, 1.0], 5), (1, 1, [1.0, 1.0], 5), (2, 2, [0.5, 1.0], 5), (3, None, [0.5, 1.0], 5), (4, 2, None, 5),
            (5, 2, [], 5), (6, 2, [0.5, None], 5), (7, 2, [0.5, nan], 5), (8, 2, [0.5, -inf], 5), (9, 2, [0.5], 5), (None, 2, [0.5, 1.0], 5)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, id int")  # id is another column
    index = hard_negatives.index_vectors(df)
    assert {r.id for r in index.collect()} == {0, 1, 2, 9}
    got = hard_negatives.hard_negatives(index, "id = 0").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 131072, 98304)]
    assert hard_negatives.hard_negatives(index.where("false"), "id = 0").count() == 0
