"""Importance resampling against a plain Python version, and quickselect against sorting."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from immunage.llm import resampling
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_texts_may_be_cut_anywhere():
    text = "Alpha beta1 -- \n GAMMA-delta Ü x " * 5
    for size in (1, 7, 50):
        parts = list(resampling.gram_buckets(text, part=size))
        assert (sum(n for n, _ in parts), Counter(b for _, found in parts for b in found.tolist())) == (
            runs(text)[0], Counter(runs(text)[1]))


def test_weights_and_draws_equal_plain_python(store, make_docs):
    rows = [r for r in ODD_TEXTS if r[0] != 4] + [(i, f"Alpha beta{i % 7} GAMMA-delta \n x{i}Ü " * (i % 9)) for i in range(100, 180)]
    target = ["alpha beta1 gamma", "delta x3ü", None]
    got = resampling.resample(store, make_docs(rows), make_docs(list(enumerate(target))), percent=30).collect()
    found = {i: runs(text) for i, text in rows}
    source, wanted = (Counter(b for _, buckets in side for b in buckets) for side in (found.values(), map(runs, target)))
    total, aim = source.total() + 10_000, wanted.total() + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * total / ((source[b] + 1) * aim))) for b in source}
    expected, candidates = {}, []
    for i, (words, buckets) in found.items():
        noise = int(sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2 ** 32)))
        expected[i] = [words, len(buckets), weight, score, None]
        if words >= 20:
            candidates.append((-score, i))
    for rank, (_, i) in enumerate(sorted(candidates)[:30 * len(candidates) // 100], 1):
        expected[i][4] = rank
    assert {r["id"]: list(r)[1:] for r in got} == expected


@pytest.mark.parametrize("pivots", [1, 4])
def test_quickselect_finds_every_place(spark, pivots):
    keys = spark.range(40).select(F.struct((F.col("id") % 3).alias("a"), F.when(F.col("id") > 2, F.col("id")).alias("b"), "id").alias("key"))
    ordered = [r[0] for r in keys.orderBy("key").collect()]
    for k in (1, 2, 17, 40):
        assert keys.where(F.col("key") == resampling.kth_key(keys, k, pivots)).first()[0] == ordered[k - 1]


def test_repeated_rows_and_empty_tables(store, make_docs):
    text = "one two three " * 10
    rows = resampling.resample(store, make_docs([(1, text)] * 4), make_docs([]), percent=50).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 0, 1, 2]
    assert resampling.resample(type(store).fresh(store.spark, "empty"), make_docs([]), make_docs([(1, text)])).count() == 0
