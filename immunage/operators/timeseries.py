"""Calendar grids, as-of interpolation and per-series positions.

Series operators partition their windows by the series keys; one series is one calendar of
weeks, so a window partition is bounded by the calendar span, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunage.operators.ordered import last_known, next_known, sorted_ranges
from immunage.sources.stages import StageStore


def monday_on_or_after(d: Column) -> Column:
    return F.next_day(F.date_sub(d, 1), "Mon")


def monday_on_or_before(d: Column) -> Column:
    """The Monday that starts the ISO week containing ``d``."""
    return F.date_trunc("week", d).cast("date")


def weekly_grid(anchors: DataFrame, date_col: str, keys: Sequence[str] = (),
                out: str = "week_date") -> DataFrame:
    """Every Monday from the first Monday on or after the earliest anchor date to the latest
    anchor date, inclusive, per key.  Spans that hold no Monday give no rows."""
    span = (anchors.filter(F.col(date_col).isNotNull())
            .groupBy(*keys)
            .agg(F.min(date_col).alias("__lo"), F.max(date_col).alias("__hi"))
            .withColumn("__first", monday_on_or_after(F.col("__lo")))
            .filter(F.col("__first") <= F.col("__hi")))
    return span.select(*keys, F.explode(F.sequence(F.col("__first"), F.col("__hi"),
                                                   F.expr("INTERVAL 7 DAYS"))).alias(out))


def interpolate_asof(anchors: DataFrame, grid: DataFrame, date_col: str, value_col: str,
                     tiebreak: Sequence[str] = (), keys: Sequence[str] = (),
                     grid_date: str = "week_date", out: str = "value", store: StageStore | None = None) -> DataFrame:
    """Linear interpolation of anchor values onto grid dates, by day number.

    For grid date t the left anchor is the last anchor dated on or before t (anchors ordered by
    date then ``tiebreak``), the right anchor the first dated after t.  Outside the anchors the
    nearest end value is taken.

    Of the anchors of one date only the last can be a left one and only the first a right one, so two
    values per date reach the window, however many anchors there are.  Grid and dates are united and the
    values carried forward and backward with ``last``/``first`` ignoring NULLs: one sort per series
    instead of a range join.

    One task holds a series.  For series too long for that give a ``store``: dates are then dealt to tasks by
    ranges, and the anchors next to a range are carried into it.
    """
    dated = anchors.filter(F.col(date_col).isNotNull())
    v = F.col(value_col).cast("double")
    place = F.struct(*[F.col(c) for c in tiebreak], v)
    day = F.unix_date("__d").alias("day")
    anchor_rows = dated.groupBy(*keys, F.col(date_col).alias("__d")).agg(
        F.min_by(v, place).alias("__first"), F.max_by(v, place).alias("__last")).select(
        *keys, "__d", F.lit(0).alias("__kind"), F.struct(day, F.col("__first").alias("v")).alias("__first"),
        F.struct(day, F.col("__last").alias("v")).alias("__last"))
    none = F.lit(None).cast("struct<day:int,v:double>")
    grid_rows = grid.select(*keys, F.col(grid_date).alias("__d"), F.lit(1).alias("__kind"), none.alias("__first"),
                            none.alias("__last"))
    rows = anchor_rows.unionByName(grid_rows)
    if store:
        placed = sorted_ranges(store, f"{out}_by_date", rows, [*keys, "__d", "__kind"])
        both = next_known(last_known(placed, "__last", "__left", keys), "__first", "__right", keys)
    else:
        w = Window.partitionBy(*keys).orderBy("__d", "__kind") if keys else Window.orderBy("__d", "__kind")
        left = F.last("__last", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        right = F.first("__first", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
        both = rows.withColumn("__left", left).withColumn("__right", right)
    both = both.filter(F.col("__kind") == 1)
    t = F.unix_date(F.col("__d"))
    lv, ld = F.col("__left.v"), F.col("__left.day")
    rv, rd = F.col("__right.v"), F.col("__right.day")
    value = (F.when(F.col("__left").isNull(), rv)
             .when(F.col("__right").isNull(), lv)
             .otherwise(lv + (rv - lv) * (t - ld) / (rd - ld)))
    return both.select(*keys, F.col("__d").alias(grid_date), value.alias(out))


def with_time_index(df: DataFrame, order: str | Sequence[str], keys: Sequence[str] = (),
                    out: str = "time_idx", start: int = 0) -> DataFrame:
    """Dense position of each row within its series by ``order``, counting from ``start``."""
    order = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    return df.withColumn(out, (F.row_number().over(w) - 1 + start).cast("bigint"))
