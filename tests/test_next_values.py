"""The next row of a key that is split over several tasks."""

from __future__ import annotations

import random

from marketlens.functions.ranking import next_values


def test_next_value_across_slices(spark):
    rng = random.Random(2)
    rows = [(1 if rng.random() < 0.9 else rng.randint(2, 9), k * 3, rng.randint(0, 4)) for k in range(900)]
    last, want = {}, {}
    for key, order, value in sorted(rows, reverse=True):
        want[order] = last.get(key)
        last[key] = value
    rng.shuffle(rows)
    found = next_values(spark.createDataFrame(rows, "key long, at long, value int"), "key", "at", "value", "after").collect()
    assert {r["at"]: r["after"] for r in found} == want
