"""Numbers, running sums and carried values of ordered rows, for series too long for one task.

Rows are sorted into ranges, one for each task, and written.  Each range then works on its own rows; what
it needs from the ranges before it is one row for each range, however many rows a series has.  So a key that
holds most of a table is spread over all tasks, and the tables that are broadcast have at most as many rows
as there are ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunage.operators.normalize import join_back
from immunage.sources.stages import StageStore

RANGE, PLACE = "__range", "__place"


def sorted_ranges(store: StageStore, name: str, rows: DataFrame, order: Sequence[Column | str],
                  ranges: int | None = None) -> DataFrame:
    """``rows`` sorted by ``order`` over all tasks, with the number of their range and their place in it.

    Written as stage ``name``, so that both stay the same however often they are read.  Rows that are equal in
    all of ``order`` share a range.
    """
    def build() -> DataFrame:
        dealt = rows.repartitionByRange(*([ranges] if ranges else []), *order).sortWithinPartitions(*order)
        # both numbers in one, so that they come from the same task
        at = F.monotonically_increasing_id()
        return dealt.withColumn(PLACE, at).withColumn(RANGE, F.shiftright(PLACE, 33).cast("int")).withColumn(
            PLACE, F.col(PLACE).bitwiseAND(F.lit((1 << 33) - 1)))

    return store.stage(name, build)


def _across(placed: DataFrame, keys: Sequence[str], summary: Column, combine: Callable[[Column], Column], later: bool,
            out: str) -> DataFrame:
    """``placed`` with ``combine`` of the summaries of the same key in all earlier (or ``later``) ranges."""
    order = F.desc(RANGE) if later else F.asc(RANGE)
    others = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    found = placed.groupBy(RANGE, *keys).agg(summary.alias("__summary")).withColumn(
        out, combine(F.col("__summary")).over(others)).where(F.col(out).isNotNull())
    # a key is in a second range only where that range begins (or ends), so there are no more rows than ranges
    named = found.select(F.col(RANGE).alias("__to"), *[F.col(k).alias(f"__to_{k}") for k in keys], out)
    same = F.col(RANGE) == F.col("__to")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"__to_{k}"))
    return placed.join(F.broadcast(named), same, "left").drop("__to", *[f"__to_{k}" for k in keys])


def sum_before(placed: DataFrame, value: str, out: str, keys: Sequence[str] = ()) -> DataFrame:
    """Sum of ``value`` over the rows of the same key that stand before each row; 0 for the first."""
    own = Window.partitionBy(RANGE, *keys).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1)
    carried = _across(placed, keys, F.sum(value), F.sum, False, "__carried")
    zero = F.lit(0).cast(placed.schema[value].dataType)
    return carried.withColumn(out, F.coalesce(F.sum(value).over(own), zero) + F.coalesce("__carried", zero)).drop("__carried")


def last_known(placed: DataFrame, value: str, out: str, keys: Sequence[str] = ()) -> DataFrame:
    """The last ``value`` that isn't NULL at or before each row of the same key."""
    own = Window.partitionBy(RANGE, *keys).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.max_by(value, F.when(F.col(value).isNotNull(), F.col(PLACE)))
    carried = _across(placed, keys, latest, lambda s: F.last(s, ignorenulls=True), False, "__carried")
    return carried.withColumn(out, F.coalesce(F.last(value, ignorenulls=True).over(own), "__carried")).drop("__carried")


def next_known(placed: DataFrame, value: str, out: str, keys: Sequence[str] = ()) -> DataFrame:
    """The first ``value`` that isn't NULL at or after each row of the same key."""
    own = Window.partitionBy(RANGE, *keys).orderBy(PLACE).rowsBetween(0, Window.unboundedFollowing)
    first = F.min_by(value, F.when(F.col(value).isNotNull(), F.col(PLACE)))
    carried = _across(placed, keys, first, lambda s: F.last(s, ignorenulls=True), True, "__carried")
    return carried.withColumn(out, F.coalesce(F.first(value, ignorenulls=True).over(own), "__carried")).drop("__carried")


def number_rows(placed: DataFrame, out: str = "number") -> DataFrame:
    """Each row's number over all ranges, from 1."""
    counts = placed.groupBy(RANGE).agg(F.count("*").alias("__rows"))
    before = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(RANGE).alias("__to"), F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    return placed.join(F.broadcast(starts), F.col(RANGE) == F.col("__to")).withColumn(
        out, F.col("__start") + F.col(PLACE) + 1).drop("__to", "__start")


def value_ranks(store: StageStore, name: str, rows: DataFrame, value: str, keys: Sequence[str] = (),
                count: Column | None = None) -> DataFrame:
    """Per key and distinct ``value``: rows ``n``, rows with smaller values ``before`` and the mean ``rank`` of its rows.

    Rows are counted per value before anything is sorted, so a value that most rows have is one row.  ``count`` is an
    aggregate that counts them where ``rows`` are counts already.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        (F.count("*") if count is None else count).alias("n"))
    placed = sum_before(sorted_ranges(store, name, counts, [*keys, value]), "n", "before", keys)
    return placed.select(*keys, value, "n", "before", (F.col("before") + (F.col("n") + 1) / 2).alias("rank"))


def interpolated_quantiles(ranks: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = ()) -> DataFrame:
    """Per key: the exact quantiles (array ``edges``) of the rows that ``value_ranks`` counted, linearly interpolated."""
    total = ranks.groupBy(*keys).agg(F.sum("n").alias("__total"))
    joined = join_back(ranks, total, keys)

    def at(place: Column) -> Column:  # the value with so many others before it
        return F.min(F.when(F.col("before") + F.col("n") > place, F.col(value)))

    edges = []
    for p in probs:
        place = (F.col("__total") - 1) * p
        low, high = at(F.floor(place)), at(F.ceil(place))
        edges.append(low + (high - low) * (F.first(place) - F.floor(F.first(place))))
    return joined.groupBy(*keys).agg(F.array(*edges).alias("edges"))
