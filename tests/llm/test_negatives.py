"""Mined negatives equal a search over all pairs."""

from __future__ import annotations

import math
import random

from starmart.llm.negatives import mine

COLUMNS = "vec_id long, embedding array<double>, label int, rank string"
EVERY_EIGHTH = "id % 8 = 0"


def plain(rows, is_anchor):
    rows = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
            if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, (a, own) in rows.items():
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, (v, label) in rows.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == own][:5]:
            below = [s for s in scores if s[2] != own and 80 * -p <= 100 * -s[0] <= 100 * -p]
            found += [(anchor, positive, rank, n[1], -p, -n[0]) for rank, n in enumerate(below[:5], 1)]
    return sorted(found)


def test_equals_search_over_all_pairs(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in centres[i % 4]], rng.choice([i % 4, 0, 1])) for i in range(400)]
    rows += [(400 + i, rows[8][1], i % 3) for i in range(60)]  # many equal vectors
    rows += [(500, None, 1), (501, [1.0, None, 0, 0, 0, 0], 1), (502, [math.nan] * 6, 1), (503, [0.0] * 6, None), (504, [0.0] * 6, 1),
             (505, [math.inf] * 6, 2), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(i, v and [x if x is None else float(x) for x in v], label, "clash") for i, v, label in rows], COLUMNS)
    want = plain(rows, lambda i: i % 8 == 0)
    assert len(want) > 500
    for blocks in ({}, {"rows_in_block": 90, "anchors_in_block": 20}):
        got = mine(table.union(table.limit(30)).repartition(5), EVERY_EIGHTH, **blocks)
        assert sorted(map(tuple, got.collect())) == want


def test_odd_tables(spark):
    assert mine(spark.createDataFrame([], COLUMNS), EVERY_EIGHTH).count() == 0
    lone = spark.createDataFrame([(0, [1.0, 2.0], 1, ""), (1, [1.0], 1, ""), (2, [], 2, ""), (3, [1e30, 1.0], 2, "")], COLUMNS)
    assert mine(lone, EVERY_EIGHTH).count() == 0
