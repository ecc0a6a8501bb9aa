"""Distributed positions and running maxima against direct Python computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from streamstats.operators.ranking import ordered_positions, running_max
from tests.conftest import rows_of


def test_positions_and_running_max_across_blocks(spark):
    rng = random.Random(7)
    # One hot group and a few small ones, with repeated order values broken by a unique id.
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randrange(4)}", rng.randrange(50), i,
             rng.choice([None, rng.randrange(1000)])) for i in range(400)]
    df = spark.createDataFrame(rows, "grp string, t int, id int, v int")
    ranked = ordered_positions(df, ["grp"], ["t", "id"], name="k")
    got = running_max(ranked, ["grp"], "k", {"m": F.col("v")}, block=5)
    result = {r["id"]: (r["k"], r["m"]) for r in rows_of(got)}
    by_group = {}
    for g, t, i, v in rows:
        by_group.setdefault(g, []).append((t, i, v))
    for items in by_group.values():
        best = None
        for k, (_, i, v) in enumerate(sorted(items)):
            if v is not None:
                best = v if best is None else max(best, v)
            assert result[i] == (k, best)
