"""Depth summaries against exact quantiles, and periods against trying every division."""

import datetime as dt
import itertools
import math
import tempfile

import numpy as np
import pytest

from immunage.functions.changepoints import best_breaks
from immunage.operators.periods import find_periods
from immunage.plans import depth
from immunage.sources.schemas import CELL_OBS


def division_cost(values, breaks):
    parts = np.split(values, breaks)
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + len(parts) * values.var() * math.log(len(values))


@pytest.mark.parametrize("seed", range(12))
def test_no_division_is_better(seed):
    rng = np.random.default_rng(seed)
    values = np.repeat(rng.normal(0, 3, 4), 3)[:11] + rng.normal(0, rng.choice([0.01, 1]), 11)
    least = min(division_cost(values, list(b)) for k in range(11) for b in itertools.combinations(range(1, 11), k))
    assert division_cost(values, best_breaks(values)[1:]) == pytest.approx(least)
    assert best_breaks(values) == best_breaks(-2 * values + 100)


def test_planted_periods_are_found_for_each_series(spark):
    start, levels = dt.date(2020, 1, 6), {"a": [0, 5, 1], "b": [3, 3, 3], "c": [1, 1, 9]}
    rows = [(k, start + dt.timedelta(7 * w), level[w // 40] + 0.1 * math.sin(9 * w) * (k != "b"))
            for k, level in levels.items() for w in range(120)]
    found = find_periods(spark.createDataFrame(rows, "k string, week date, v double"), "v", "week", ["k"]).orderBy("k", "period").collect()
    assert [(r["k"], r["period"], (r["first_date"] - start).days // 7, r["n"]) for r in found] == [
        ("a", 1, 0, 40), ("a", 2, 40, 40), ("a", 3, 80, 40), ("b", 1, 0, 120), ("c", 1, 0, 80), ("c", 2, 80, 40)]


def test_summaries_of_days_merge_within_the_stated_error_and_old_cells_are_not_read_again(spark):
    rng = np.random.default_rng(1)
    rows = [(i, int(rng.lognormal(8, 1)) if i % 5 else 77, dt.datetime(2024, 1, 1 + i % 4, i % 24)) for i in range(20_000)]
    rows += rows[:500]  # copies
    names = CELL_OBS.fieldNames()
    table = spark.createDataFrame([tuple({"obs_pos": p, "total_counts": c, "ingested_at": t}.get(n) for n in names)
                                   for p, c, t in rows], CELL_OBS)
    folder = f"{tempfile.mkdtemp(prefix='immunage-depth-')}/days"
    depth.add_days(table.where("ingested_at < timestamp_ntz'2024-01-02 12:00:00'"), folder)
    # the first day's cells are gone; the table still has their summary, and the second day goes on
    got = depth.running_quantiles(depth.add_days(table.where("ingested_at >= timestamp_ntz'2024-01-02'"), folder)).collect()
    assert [r["arrival_day"].day for r in sorted(got)] == [1, 2, 3, 4]
    for row in got:
        seen = np.array([c for p, c, t in rows[:20_000] if t.date() <= row["arrival_day"]])
        assert (row["n_day"], row["n_total"]) == (5_000, len(seen))
        for name, q in depth.QUANTILES.items():
            assert (seen < row[name]).sum() <= (q + 0.01) * len(seen) + 1 and (seen <= row[name]).sum() >= (q - 0.01) * len(seen) - 1
