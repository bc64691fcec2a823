"""Running values over sorted ranges equal plain loops, wherever the ranges cut a series."""

import random

import numpy as np
import pytest

from immunage.operators import ordered
from immunage.sources.stages import StageStore


@pytest.fixture
def series(spark):
    rng = random.Random(3)
    rows = [(key, at, rng.choice([None, 1, 2, 5])) for key, count in (("a", 60), ("b", 1), (None, 9)) for at in range(count)]
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, "key string, at int, value int")


@pytest.mark.parametrize("ranges", [1, 3, 40])
def test_running_values_equal_loops(spark, series, ranges):
    rows, table = series
    placed = ordered.sorted_ranges(StageStore.fresh(spark, "ordered"), "placed", table, ["key", "at"], ranges)
    got = ordered.number_rows(ordered.next_known(ordered.last_known(ordered.sum_before(
        placed, "value", "before", ["key"]), "value", "last", ["key"]), "value", "next", ["key"]))
    found = {(r["key"], r["at"]): (r["number"], r["before"], r["last"], r["next"]) for r in got.collect()}
    want, in_order = {}, sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    for number, (key, at, _) in enumerate(in_order, 1):
        own = [v for k, t, v in in_order if k == key]
        past, future = [v for v in own[:at + 1] if v is not None], [v for v in own[at:] if v is not None]
        want[key, at] = (number, sum(v or 0 for v in own[:at]), past[-1] if past else None, future[0] if future else None)
    assert found == want


def test_ranks_of_values_share_ties(spark):
    values = [5, 1, 1, None, 9, 5, 5]
    table = spark.createDataFrame([(v,) for v in values], "value int")
    ranks = ordered.value_ranks(StageStore.fresh(spark, "ranks"), "ranks", table, "value")
    assert {r["value"]: (r["n"], r["before"], r["rank"]) for r in ranks.collect()} == {1: (2, 0, 1.5), 5: (3, 2, 4.0), 9: (1, 5, 6.0)}


def test_quantiles_of_counted_values_equal_numpy(spark):
    rng = random.Random(5)
    rows = [(key, rng.randrange(30)) for key, count in (("a", 101), ("b", 4), (None, 1)) for _ in range(count)]
    ranks = ordered.value_ranks(StageStore.fresh(spark, "ranks"), "ranks", spark.createDataFrame(rows, "key string, v int"), "v", ["key"])
    got = ordered.interpolated_quantiles(ranks, "v", [0, 0.25, 0.5, 0.9, 1], ["key"]).collect()
    for row in got:
        assert row["edges"] == pytest.approx(np.quantile([v for k, v in rows if k == row["key"]], [0, 0.25, 0.5, 0.9, 1]))
    assert len(got) == 3
