"""Importance resampling: draws the documents that look most like a target distribution.

Every text is a bag of hashed runs of one to three words.  Two counts of the hash buckets, over the
documents and over the target's texts, give each bucket a gain: how much likelier it is under the target.
A document's weight sums its gains.  Random (Gumbel) noise on the weights turns taking the best into drawing
without replacement.

The best are found by distributed quickselect: random keys split the candidates, exact counts tell which part
holds the last key drawn, and only that part is split again.  So no task ranks all documents; the drawn ones
alone are sorted.  What reaches the driver is one number for each bucket and a few keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunage.llm.common import text_slices
from immunage.operators.ordered import number_rows, sorted_ranges
from immunage.sources.stages import StageStore

BUCKETS = 10_000
#: Words are runs of ASCII letters (in lower case), digits and all other characters beyond ASCII.
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(128)) + bytes(range(128, 256))
#: Bytes of a text that are cut into words at once.
PART = 1 << 20
#: Keys that split the candidates in each round.
PIVOTS = 15


def gram_buckets(text: str, buckets: int = BUCKETS, part: int = PART) -> Iterator[tuple[int, np.ndarray]]:
    """For each part of a text: its number of words, and the bucket of every run of one to three words that ends there."""
    data, at, before = text.encode().translate(PLAIN), 0, []
    while at < len(data):
        end = data.find(b" ", at + part)
        end = len(data) if end < 0 else end
        words, at = data[at:end].split(), end
        if not words:
            continue
        row, known = before + words, len(before)
        joined = [b" " + word for word in row]
        # the checksum of a longer run goes on from that of the run without its last word
        one = list(map(crc32, row))
        two = list(map(crc32, joined[1:], one))
        three = list(map(crc32, joined[2:], two))
        sums = one[known:] + two[max(0, known - 1):] + three[max(0, known - 2):]
        yield len(words), np.array(sums, np.int64) % buckets
        before = row[-2:]


def bucket_counts(texts: DataFrame, text_col: str, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words fall into each bucket, over all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                found = [numbers for text in part for _, numbers in gram_buckets(text, buckets)]
                if found:
                    total += np.bincount(np.concatenate(found), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "runs"])

    counts = texts.select(text_col).mapInArrow(run, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs"))
    total = np.zeros(buckets, np.int64)
    for bucket, runs in counts.collect():  # one row for each bucket at most
        total[bucket] = runs
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the source."""
    size = len(source)
    rest, wanted = float(source.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * rest / ((s + 1.0) * wanted)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in (text for part in text_slices(batch.column(1)) for text in part):
                words = features = weight = 0
                for count, numbers in gram_buckets(text, len(gains)):
                    words, features, weight = words + count, features + len(numbers), weight + int(gains[numbers].sum())
                rows.append((words, features, weight))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]],
                                             names=["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that seed and id decide."""
    drawn = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), id_col.cast("string")), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.ln(-F.ln((drawn.cast("double") + 0.5) / 4294967296)))


def kth_key(keys: DataFrame, k: int, pivots: int = PIVOTS):
    """The k-th smallest value of the struct column ``key`` (k from 1), found by quickselect.  Keys must differ."""
    fields = keys.schema["key"].dataType.fields

    def literal(key) -> Column:
        return F.struct(*[F.lit(key[f.name]).cast(f.dataType).alias(f.name) for f in fields])

    left, turn = keys, 0
    while True:
        drawn = [r["key"] for r in left.orderBy(F.xxhash64("key", F.lit(turn))).limit(pivots).select("key").collect()]
        # an even part lies between two pivots, an odd one is a pivot; pivots are put in order by Spark's own rules
        ordered = keys.sparkSession.createDataFrame([(key,) for key in drawn], keys.select("key").schema).agg(
            F.sort_array(F.collect_list("key"))).first()[0]
        part = sum(((literal(p) < F.col("key")).cast("int") + (literal(p) <= F.col("key")).cast("int") for p in ordered),
                   F.lit(0))
        for number, rows in sorted(left.groupBy(part.alias("part")).count().collect()):
            if k <= rows:
                break
            k -= rows
        if number % 2:
            return literal(ordered[number // 2])
        if number:
            left = left.where(F.col("key") > literal(ordered[number // 2 - 1]))
        if number < 2 * len(ordered):
            left = left.where(F.col("key") < literal(ordered[number // 2]))
        turn += 1


def resample(store: StageStore, docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
             seed: int = 42, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
             buckets: int = BUCKETS) -> DataFrame:
    """Weight, score and rank of every document; ``percent`` of those with ``least_words`` words or more are drawn.

    Returns ``id``, ``n_words``, ``n_features`` (runs of words), ``weight``, ``score`` (weight with noise) and
    ``rank``: 1, 2, ... by falling score, then rising id, and NULL for documents that aren't drawn.  One row per input
    row.  Null texts have no words and weight 0.  Repeated rows count and are drawn each.  An empty target
    favours rare runs; an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_text_col, buckets))
    scored = store.stage("scored", lambda: weigh(docs, gains, id_col, text_col).select(
        "*", (F.col("weight") + gumbel_noise(F.coalesce(F.col("id").cast("string"), F.lit("")), seed)).alias("score"),
        F.monotonically_increasing_id().alias("row")))
    keyed = scored.withColumn("key", F.struct((-F.col("score")).alias("score"), "id", "row"))
    long_enough = F.col("n_words") >= least_words
    wanted = scored.where(long_enough).count() * percent // 100
    columns = ["id", "n_words", "n_features", "weight", "score"]
    none = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*columns, none)
    drawn = long_enough & (F.col("key") <= kth_key(keyed.where(long_enough).select("key"), wanted))
    best = number_rows(sorted_ranges(store, "drawn", keyed.where(drawn), ["key"]), "rank")
    return best.select(*columns, "rank").union(keyed.where(~drawn).select(*columns, none))
