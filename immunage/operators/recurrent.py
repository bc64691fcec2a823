"""Distributed training and use of the recurrent next-step model.

Training is data-parallel weight averaging (McMahan et al., 2017): every epoch broadcasts the
current weights, each partition of the windows runs one pass of minibatch Adam over its own
windows, and the driver averages the returned weights by window count.  Only the weight
vectors (a fixed size, independent of the data) reach the driver.  Windows are spread over
shards by a hash of their key, so reruns see the same shards and give the same model.

Scoring, recursive forecasts and permutation importance apply the model in Arrow batches; the order
of a permutation comes from a hash, so it is the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immunage.functions import lstm
from immunage.functions.hashing import hash_int

#: Windows that a shard holds at most, unless more shards are asked for.
SHARD_WINDOWS = 200_000
#: Windows, each counted once for every variable, that a task measures the importance of inputs on.
TASK_WINDOWS = 300


def _windows_array(series: pd.Series, n_inputs: int) -> np.ndarray:
    """Windows flattened in Spark (one row of ``n_inputs`` values after another) as an array of
    shape (windows, steps, inputs)."""
    return np.stack([np.asarray(w, dtype=float) for w in series]).reshape(len(series), -1, n_inputs)


def train_federated(windows: DataFrame, n_inputs: int, key_cols: Sequence[str], hidden: int = 64,
                    layers: int = 2, epochs: int = 20, lr: float = 1e-3, batch: int = 32, seed: int = 0,
                    shards: int = 8) -> tuple[np.ndarray, list[float]]:
    """Flat weights of the trained model and the pooled training loss of every epoch.

    There are ``shards`` shards, or more if one would hold over ``SHARD_WINDOWS`` windows.  A task trains on its
    shard as it is read, one Arrow batch after the other.
    """
    spark = windows.sparkSession
    shards = max(shards, -(-windows.count() // SHARD_WINDOWS))
    data = (windows.select(*key_cols, F.flatten("inputs").alias("inputs"), "label")
            .repartition(shards, F.xxhash64(*[F.col(c).cast("string") for c in key_cols]))
            .sortWithinPartitions(*key_cols)  # so that reruns see the same batches
            .withColumn("__shard", F.spark_partition_id())
            .persist())
    weights = lstm.flatten(lstm.init_params(n_inputs, hidden, layers, seed), layers)
    history, moments, steps = [], np.zeros((2, len(weights))), {}
    for epoch in range(epochs):
        bc = spark.sparkContext.broadcast((weights, moments, steps))

        def local(batches, bc=bc, epoch=epoch):
            params, *means = (lstm.unflatten(v, n_inputs, hidden, layers) for v in (bc.value[0], *bc.value[1]))
            seen, total, done, shard = 0, 0.0, 0, None
            for number, pdf in enumerate(b for b in batches if not b.empty):
                X, y = _windows_array(pdf["inputs"], n_inputs), pdf["label"].to_numpy(dtype=float)
                shard = int(pdf["__shard"].iloc[0])
                params, means, loss = lstm.train(params, X, y, hidden, layers, lr=lr, batch=batch, moments=means,
                                                 seed=seed * 1_000_003 + epoch * 1009 + shard + number * 7_919,
                                                 steps=bc.value[2].get(shard, 0) + done)
                seen, total, done = seen + len(y), total + loss * len(y), done - (-len(y) // batch)
            if seen:
                state = np.stack([lstm.flatten(p, layers) for p in (params, *means)]).tobytes()
                yield pd.DataFrame({"n": [seen], "loss": [total / seen], "state": [state], "shard": [shard], "steps": [done]})

        parts = sorted(data.mapInPandas(
            local, "n bigint, loss double, state binary, shard int, steps int").collect())
        bc.unpersist()
        total = sum(r["n"] for r in parts)
        if not total:  # no series is long enough for a window
            break
        weights, *moments = sum(np.frombuffer(r["state"]).reshape(3, -1) * r["n"] for r in parts) / total
        steps = {r["shard"]: steps.get(r["shard"], 0) + r["steps"] for r in parts}
        history.append(float(sum(r["loss"] * r["n"] for r in parts) / total))
    data.unpersist()
    return weights, history


def predict(windows: DataFrame, weights: np.ndarray, n_inputs: int, hidden: int, layers: int,
            inputs: str = "inputs", out: str = "prediction") -> DataFrame:
    """The model's prediction for every window.

    A scalar Pandas UDF over the flattened window: only that column crosses to Python, in Arrow
    batches, while the other columns stay in the JVM; the weights are broadcast once.
    """
    bc = windows.sparkSession.sparkContext.broadcast(np.asarray(weights))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        params = lstm.unflatten(bc.value, n_inputs, hidden, layers)
        for flat in batches:
            if flat.empty:
                yield pd.Series([], dtype="float64")
                continue
            yield pd.Series(lstm.predict(params, _windows_array(flat, n_inputs), hidden, layers))

    return windows.withColumn(out, score(F.flatten(F.col(inputs))))


def recursive_forecast(last_rows: DataFrame, weights: np.ndarray, features: Sequence[str], order: str,
                       keys: Sequence[str], hidden: int, layers: int, extra: Sequence[str] = (),
                       steps: int = 12) -> DataFrame:
    """Per series from its last window: predict, append [prediction, 0, ...], drop the oldest row."""
    weights = np.asarray(weights)
    n_in = len(features)
    key_fields = [f for f in last_rows.schema.fields if f.name in keys or f.name in extra]
    schema = T.StructType(key_fields + [T.StructField("step", T.IntegerType()),
                                        T.StructField("prediction", T.DoubleType())])

    def roll(pdf: pd.DataFrame) -> pd.DataFrame:
        params = lstm.unflatten(weights, n_in, hidden, layers)
        window = pdf.sort_values(order)[list(features)].to_numpy(dtype=float)
        preds = []
        for _ in range(steps):
            p = float(lstm.predict(params, window[None, :, :], hidden, layers)[0])
            preds.append(p)
            window = np.vstack([window[1:], np.r_[p, np.zeros(n_in - 1)]])
        head = {f.name: [pdf[f.name].iloc[0]] * steps for f in key_fields}
        head.update({"step": list(range(1, steps + 1)), "prediction": preds})
        return pd.DataFrame(head)

    return last_rows.groupBy(*keys).applyInPandas(roll, schema)


def permutation_importance(windows: DataFrame, weights: np.ndarray, features: Sequence[str], keys: Sequence[str],
                           order: str, hidden: int, layers: int, length: int = 12, repeats: int = 10,
                           seed: int = 0, min_rows: int = 24) -> DataFrame:
    """Per series and (variable, lag) input: mean and population SD over ``repeats`` of the MSE
    increase when that input is permuted across the series' windows.  Series with fewer than
    ``min_rows`` rows (``length`` more than windows) give no rows.

    A series has one window for each step of its calendar.  Each variable of a series is measured on its own, so
    that few series keep many cores busy.  Steps before a permuted input are the same as without the permutation
    and are computed once.
    """
    weights, n_in = np.asarray(weights), len(features)
    rows = windows.select(*keys, F.col(order).alias("__order"), F.xxhash64(F.col(order).cast("string")).alias("__hash"),
                          F.flatten("inputs").alias("__inputs"), F.col("label").alias("__label"),
                          F.explode(F.sequence(F.lit(0), F.lit(n_in - 1))).alias("__variable"))
    out = T.StructType([*[f for f in rows.schema.fields if f.name in keys], *T.StructType.fromDDL(
        "variable string, lag int, importance_mean double, importance_sd double, n_repeats bigint, input string")])

    def measure(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_rows - length:
            return pd.DataFrame(columns=out.fieldNames())
        pdf = pdf.sort_values("__order")
        params, label, hashes = lstm.unflatten(weights, n_in, hidden, layers), pdf["__label"].to_numpy(float), pdf["__hash"].to_numpy()
        X, j = _windows_array(pdf["__inputs"], n_in), int(pdf["__variable"].iloc[0])
        gates, squares = lstm.gate_weights(params, hidden, layers), np.zeros((length, repeats))
        mixed = np.empty((length, repeats, len(X)))
        for lag in range(1, length + 1):
            for repeat in range(repeats):
                places = hash_int(seed, hash_int(repeat, hash_int(lag, hash_int(j, hashes)))).astype(np.int64)
                # the window with the k-th hash gets the k-th value
                mixed[lag - 1, repeat, np.argsort(places, kind="stable")] = X[:, length - lag, j]
        baseline = 0.0
        for at in range(0, len(X), lstm.BLOCK):
            part = slice(at, at + lstm.BLOCK)
            before: list = []
            own = lstm.advance(gates, params, X[part], lstm.initial_state(len(X[part]), hidden, layers), before)
            baseline += np.sum((own - label[part]) ** 2)
            for lag in range(1, length + 1):
                rest = X[part, length - lag:].copy()
                for repeat in range(repeats):
                    rest[:, 0, j] = mixed[lag - 1, repeat, part]
                    found = lstm.advance(gates, params, rest, before[length - lag])
                    squares[lag - 1, repeat] += np.sum((found - label[part]) ** 2)
        gains = (squares - baseline) / len(X)
        return pd.DataFrame([(*[pdf[k].iloc[0] for k in keys], features[j], lag, gains[lag - 1].mean(), gains[lag - 1].std(),
                              repeats, f"{features[j]}_t-{lag}") for lag in range(1, length + 1)], columns=out.fieldNames())

    # a fixed number of partitions: these few bytes take long, and adaptive execution would put them into one task
    tasks = max(1, -(-windows.count() * n_in // TASK_WINDOWS))
    return rows.repartition(tasks, *keys, "__variable").groupBy(*keys, "__variable").applyInPandas(measure, out)
