"""Principal components of many rows with a bounded number of features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components below this part of the total variance are rounding errors.
LEAST_SHARE = 1e-9


def _dense(values: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(values), size))
    for row, entries in enumerate(values):
        for entry in entries if entries is not None else ():
            out[row, entry["at"]] = entry["value"]
    return out


def principal_components(rows: DataFrame, values: str, size: int, count: int = 10) -> tuple[list[float], DataFrame]:
    """Variance shares of the leading components, and ``rows`` with an array ``scores`` of their scores on them.

    ``values`` is an array of (at, value) for features 0 to ``size`` - 1; missing ones are 0.  Every task adds up the
    products of its rows, features are summed over tasks side by side, and the table of ``size`` x ``size`` sums reaches
    the driver.  Fewer than two rows or constant ones give no component.
    """
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for at in range(0, len(batch), 256):
                block = np.hstack([_dense(batch[values].iloc[at:at + 256], size), np.ones((len(batch.iloc[at:at + 256]), 1))])
                total += block.T @ block
        if total[-1, -1]:
            yield pd.DataFrame({"feature": np.arange(size + 1), "sums": list(total)})

    def added(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"feature": part["feature"].iloc[:1], "sums": [np.sum(list(part["sums"]), axis=0)]})

    schema = "feature int, sums array<double>"
    found = sorted(rows.select(values).mapInPandas(products, schema).groupBy("feature").applyInPandas(added, schema).collect())
    none = F.array().cast("array<double>")
    if not found or found[-1]["sums"][-1] < 2:
        return [], rows.withColumn("scores", none)
    gram = np.array([r["sums"] for r in found])
    n, mean = gram[-1, -1], gram[-1, :-1] / gram[-1, -1]
    spread, axes = np.linalg.eigh(gram[:-1, :-1] / n - np.outer(mean, mean))
    total = spread.sum()
    if total <= 1e-12 * max(1.0, float(mean @ mean)):
        return [], rows.withColumn("scores", none)
    kept = [i for i in range(size - 1, max(-1, size - 1 - count), -1) if spread[i] >= LEAST_SHARE * total]
    axes = axes[:, kept]

    @F.pandas_udf("array<double>")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(list((_dense(column, size) - mean) @ axes), dtype=object)

    return (spread[kept] / total).tolist(), rows.withColumn("scores", score(values))
