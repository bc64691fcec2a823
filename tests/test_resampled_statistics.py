"""Bootstrap lines and permutation importance against versions that copy every row."""

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from immunage.functions import lstm
from immunage.functions.hashing import hash_int
from immunage.operators.recurrent import permutation_importance
from immunage.operators.stats import bootstrap_lines


def test_hashes_go_on_where_spark_stopped(spark):
    rows = spark.range(20).select(F.xxhash64("id").alias("a"), F.xxhash64("id", F.lit(7), F.lit(-3)).alias("b")).collect()
    got = hash_int(-3, hash_int(7, np.array([r["a"] for r in rows]))).astype(np.int64)
    assert got.tolist() == [r["b"] for r in rows]


def test_bootstrap_lines_equal_those_of_copied_rows(spark):
    rng, boot = np.random.default_rng(2), 30
    rows = [(k, i, float(rng.normal()), float(rng.normal())) for k, n in (("a", 1200), (None, 9), ("c", 1)) for i in range(n)]
    fit = spark.createDataFrame(rows, "k string, __id int, __x double, __y double").repartition(3)
    got = {(r["k"], r["rep"]): (r["a"], r["b"]) for r in bootstrap_lines(fit, ["k"], boot, 4).collect()}
    # every row once for each replicate, with its count
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    copies = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(boot))).alias("rep")).select(
        "*", F.pmod(F.xxhash64("k", F.col("__id").cast("string"), "rep", F.lit(4)), F.lit(2 ** 53)).alias("u")).toPandas()
    copies["w"] = np.searchsorted(cdf, copies["u"] / 2.0 ** 53, side="right")
    want = {}
    for (k, rep), part in copies.groupby(["k", "rep"], dropna=False):
        x, y = (np.repeat(part[c], part["w"]) for c in ("__x", "__y"))
        if len(set(x)) > 1:
            b, a = np.polyfit(x, y, 1)
            want[None if k != k or k is None else k, rep] = (a, b)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_importance_equals_that_of_shuffled_copies(spark):
    rng, n, length, features, repeats = np.random.default_rng(6), 30, 3, ["u", "v"], 4
    X, y = rng.normal(size=(n, length, 2)), rng.normal(size=n)
    y += 3 * X[:, -1, 0]
    table = spark.createDataFrame([(k, i, X[i].tolist(), float(y[i])) for k in ("a", "b") for i in range(n if k == "a" else 4)],
                                  "k string, at int, inputs array<array<double>>, label double").repartition(4)
    params = lstm.init_params(2, 4, 1, 0)
    got = {(r["k"], r["variable"], r["lag"]): r for r in permutation_importance(
        table, lstm.flatten(params, 1), features, ["k"], "at", 4, 1, length, repeats, seed=5, min_rows=12).collect()}
    assert len(got) == len(features) * length  # the short series has none

    def error(windows):
        return np.mean((lstm.forward(params, windows, 4, 1)[0] - y) ** 2)

    for j, name in enumerate(features):
        for lag in range(1, length + 1):
            gains = []
            for repeat in range(repeats):
                order = Window.partitionBy("k").orderBy(F.xxhash64(F.col("at").cast("string"), F.lit(j), F.lit(lag), F.lit(repeat), F.lit(5)))
                partner = {r["at"]: r["p"] for r in table.where("k = 'a'").select("at", (F.row_number().over(order) - 1).alias("p")).collect()}
                shuffled = X.copy()
                shuffled[:, length - lag, j] = [X[partner[i], length - lag, j] for i in range(n)]
                gains.append(error(shuffled) - error(X))
            row = got["a", name, lag]
            assert (row["importance_mean"], row["importance_sd"]) == pytest.approx((np.mean(gains), np.std(gains)))
            assert row["input"] == f"{name}_t-{lag}" and row["n_repeats"] == repeats


def test_importance_is_measured_in_many_tasks(spark):
    rows = [(k, i, [[float(i % 5), float(i % 3)]] * 3, float(i)) for k in "abcdef" for i in range(400)]
    table = spark.createDataFrame(rows, "k string, at int, inputs array<array<double>>, label double")
    found = permutation_importance(table, lstm.flatten(lstm.init_params(2, 4, 1, 0), 1), ["u", "v"], ["k"], "at", 4, 1, 3, 1)
    spread = found.withColumn("task", F.spark_partition_id()).agg(F.count_distinct("task"), F.count("*")).first()
    assert spread[0] > 1 and spread[1] == 36  # though the windows are few bytes
