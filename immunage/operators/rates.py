"""Rates of weekly counts that follow a season and a covariate."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEAR_DAYS = 365.25


def has_one_maximum(design: np.ndarray, counts: np.ndarray) -> bool:
    """True if one finite set of coefficients makes the counts most likely in a Poisson model.

    Coefficients can only run away, or be moved freely, in a direction that leaves all positive counts' rates alone and
    doesn't raise the rate of any zero count.
    """
    _, sizes, directions = np.linalg.svd(design[counts > 0], full_matrices=True)
    free = directions[np.count_nonzero(sizes > 1e-9 * sizes[0]):]
    if not len(free):
        return True
    moved = design[counts == 0] @ free[0]
    return len(free) == 1 and bool(len(moved)) and moved.min() < -1e-9 and moved.max() > 1e-9


def fit_rates(design: np.ndarray, counts: np.ndarray, exposure: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most likely coefficients of a Poisson model with log link, and their errors allowing for overdispersion."""
    def deviance(beta: np.ndarray) -> float:
        linear = design @ beta
        return float((exposure * np.exp(linear)).sum() - counts @ linear)

    beta = np.zeros(design.shape[1])
    beta[0] = np.log(counts.sum() / exposure.sum())
    now = deviance(beta)
    for _ in range(200):
        rates = exposure * np.exp(design @ beta)
        step = np.linalg.solve(design.T @ (design * rates[:, None]), design.T @ (counts - rates))
        while True:
            with np.errstate(over="ignore"):
                new = deviance(beta + step)
            if new <= now + 1e-12 * abs(now) or np.abs(step).max() < 1e-12:
                break
            step = step / 2
        beta, now = beta + step, new
        if np.abs(step).max() < 1e-11:
            break
    rates = exposure * np.exp(design @ beta)
    dispersion = ((counts - rates) ** 2 / rates).sum() / (len(counts) - len(beta))
    return beta, np.sqrt(np.diag(np.linalg.inv(design.T @ (design * rates[:, None]))) * dispersion)


def seasonal_association(df: DataFrame, count: str, exposure: str, value: str, date: str, keys: Sequence[str] = (),
                         min_weeks: int = 52, min_positive: int = 10) -> DataFrame:
    """Per series: how the rate ``count`` / ``exposure`` changes with ``value``, adjusted for a yearly wave.

    Returns ``n_weeks`` (those with exposure), ``effect`` (log rate ratio per unit of ``value``), ``rate_ratio`` and
    ``std_error``, which are NULL if no single effect is most likely.  Series with fewer than ``min_weeks`` such weeks or
    ``min_positive`` positive counts are left out.  A series has one row for each week and is fitted by one task.
    """
    rows = df.where((F.col(exposure) > 0) & F.col(value).isNotNull()).select(*keys, F.unix_date(date).alias("day"), *[
        F.col(c).cast("double").alias(name) for c, name in ((count, "count"), (exposure, "exposure"), (value, "value"))])
    fields = [f for f in rows.schema.fields if f.name in keys]
    out = T.StructType([*fields, *T.StructType.fromDDL("n_weeks bigint, effect double, rate_ratio double, std_error double")])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        counts, x = pdf["count"].fillna(0).to_numpy(), pdf["value"].to_numpy()
        if len(pdf) < min_weeks or (counts > 0).sum() < min_positive:
            return pd.DataFrame(columns=out.fieldNames())
        effect = ratio = error = None
        if np.ptp(x) > 0:
            wave, scale = 2 * np.pi * pdf["day"].to_numpy() / YEAR_DAYS, x.std()
            design = np.column_stack([np.ones(len(x)), (x - x.mean()) / scale, np.sin(wave), np.cos(wave)])
            if has_one_maximum(design, counts):
                beta, errors = fit_rates(design, counts, pdf["exposure"].to_numpy())
                effect, error = beta[1] / scale, errors[1] / scale
                ratio = float(np.exp(effect))
        return pd.DataFrame([(*[pdf[f.name].iloc[0] for f in fields], len(pdf), effect, ratio, error)], columns=out.fieldNames())

    return rows.groupBy(*keys).applyInPandas(fit, out)
