"""Near-duplicate detection with SimHash fingerprints and covering bit masks.

A fingerprint takes the majority of every bit over the hashes of a text's word shingles.
Fingerprints within ``radius`` bits are found with covering locality-sensitive hashing: each bit
position gets a random non-zero vector of ``radius + 1`` bits, and each of the
``2 ** (radius + 1) - 1`` masks keeps the positions whose vector has odd overlap with the mask's
number.  Any ``radius`` positions leave at least one mask that ignores them all, so two fingerprints
that differ in at most ``radius`` bits share a masked value in at least one table: no pair is missed.

Equal fingerprints are collapsed first, so exact copies never meet in pairs.  Inside a bucket only
the links of a spanning forest are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunage.llm.common import keep_rows, row_key, text_slices
from immunage.llm.components import connected_components, spanning_links
from immunage.sources.stages import StageStore

BITS = 64
SEED = 42
#: Members of a bucket that one task compares; larger buckets are cut into pairs of blocks.
BLOCK = 16_384

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8) * 256


def fingerprint(text: str, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a text.

    ASCII capitals are lowered and words are runs without ASCII white space.  A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    else:
        pattern, digest = b" ".join([b"%b"] * shingle), xxhash.xxh64_intdigest
        hashes = [digest(pattern % group, SEED) for group in zip(*(words[i:] for i in range(shingle)))]
    lanes = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8) + _LANES
    ones = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """``id``, ``key`` and ``fingerprint`` (signed long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle) for texts in text_slices(batch.column(2)) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints, pa.int64())], names=["id", "key", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), row_key(F.col(id_col), F.col(text_col)).alias("key"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, key string, fingerprint long")


def covering_masks(radius: int, seed: int = 7) -> list[int]:
    """Signed 64-bit masks such that any ``radius`` bit positions are all ignored by at least one."""
    size = 2 ** (radius + 1)
    vectors = np.random.default_rng(seed).permutation(np.arange(BITS) % (size - 1) + 1)
    masks = []
    for number in range(1, size):
        kept = np.array([int(number & int(v)).bit_count() % 2 for v in vectors], dtype=np.uint8)
        masks.append(int(np.packbits(kept, bitorder="little").view("<i8")[0]))
    return masks


def fingerprint_links(store: StageStore, distinct: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has every fingerprint once.  Of the pairs within a bucket only a spanning forest is
    returned.  Buckets over ``block`` members are compared block by block in separate tasks.
    """
    masks = F.array(*[F.lit(m) for m in covering_masks(radius)])
    entries = distinct.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"))
    sizes = store.stage("bucket_sizes", lambda: entries.groupBy("table", "bucket").agg(
        F.count("*").alias("members")).where("members > 1"))
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    members = entries.join(sizes, ["table", "bucket"]).withColumn("blocks", blocks).withColumn("own", own)
    cells = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).groupBy(
        "table", "bucket", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")).agg(
        F.collect_list("fingerprint").alias("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for i in range(batch.num_rows):
                values = batch.column(0)[i].values.to_numpy(zero_copy_only=False).view(np.uint64)
                near = spanning_links(
                    lambda item, rest, v=values: np.bitwise_count(v[rest] ^ v[item]) <= radius, len(values))
                signed = values.view(np.int64)
                found.extend((int(signed[a]), int(signed[b])) for a, b in near)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return cells.where(F.size("members") > 1).select("members").mapInArrow(compare, "a long, b long")


def near_copies(store: StageStore, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = 3, radius: int = 3) -> DataFrame:
    """For every document, its fingerprint and its group of near-duplicates.

    Documents are linked when their fingerprints differ in at most ``radius`` bits.  Returns ``id``,
    ``key`` (see ``row_key``), ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id reachable over links; one row per input row, and none for an empty table.  Null and
    empty texts share fingerprint 0 and are linked like any others.
    """
    prints = store.stage("fingerprints", lambda: fingerprints(docs, id_col, text_col, shingle))
    distinct = store.stage("distinct_fingerprints", lambda: prints.groupBy("fingerprint").agg(
        F.min("id").alias("first_id")))
    groups = connected_components(store, fingerprint_links(store, distinct, radius)).withColumnRenamed(
        "node", "fingerprint")
    linked = distinct.join(groups, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    known = store.stage("fingerprint_groups", lambda: linked.join(smallest, "component").select(
        "fingerprint", "group_id").union(distinct.join(groups, "fingerprint", "left_anti")))
    return prints.join(known, "fingerprint").select(
        "id", "key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("group_id").alias("component_id"))


def drop_near_copies(store: StageStore, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one of the smallest id."""
    found = near_copies(store, docs, id_col, text_col, shingle, radius)
    judged = found.select("key", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    return keep_rows(store, docs, judged, id_col, text_col)
