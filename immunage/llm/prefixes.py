"""The tree of conversation beginnings, found by peeling turns off the ends.

Conversations that begin with the same turns share nodes.  Work starts with the longest: conversations that end
at a depth join the nodes left over from below, equal ones merge into one node, its totals are final, its last
turn is stripped and what remains is merged again one turn higher.  So nodes are discovered and summed in one
pass, and a beginning that many conversations share is carried on as one row.

Few conversations are very long.  Depths that hold few turns are therefore peeled together, each subtree within
one task; a depth that holds many is merged by all tasks, with sums before the exchange.  Texts are replaced by
checksums first.  A conversation is one row of them (about 50 bytes for each turn).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immunage.operators.ordered import PLACE, RANGE, sorted_ranges
from immunage.sources.stages import StageStore

#: Depths are peeled together while they hold so many turns at most.
TURNS_AT_ONCE = 20_000
#: Conversation ids that are joined into one text before they are hashed.
IDS = 10_000
PATH = "array<struct<key:binary,bytes:bigint>>"
NODE = f"depth int, key binary, parent binary, conv long, n_convs long, n_children long, n_leaves long, saved long, path {PATH}"


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def chained(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For the checksums of a conversation's turns, a checksum of each of its beginnings."""
    for column in columns:
        out = []
        for turns in column.to_pylist():
            key, keys = b"", []
            for turn in turns:
                key = blake2b(key + turn, digest_size=16).digest()
                keys.append(key)
            out.append(keys)
        yield pa.array(out, pa.list_(pa.binary()))


def beginnings(turns: DataFrame, conversations: DataFrame | None, conv_col: str, turn_col: str, role_col: str,
               text_col: str) -> DataFrame:
    """``conv`` and ``path``: key and last text's size of each beginning of every conversation."""
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), F.unhex(F.sha2(F.concat(F.sha2(role, 256), text), 256)).alias("sum"),
                    F.octet_length(text).cast("long").alias("bytes"))
    held = turns.groupBy(F.col(conv_col).cast("long").alias("conv")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        named = conversations.select(F.col(conv_col).cast("long").alias("conv")).distinct()
        held = named.join(held, "conv", "left").withColumn("turns", F.coalesce("turns", F.array().cast(held.schema["turns"].dataType)))
    path = F.zip_with(chained(F.col("turns.sum")), F.col("turns.bytes"), lambda key, size: F.struct(
        key.alias("key"), size.alias("bytes")))
    return held.select("conv", path.cast(PATH).alias("path"))


def key_at(path: Column, from_end: int) -> Column:
    """The key of a path's end, or of the node so many turns above it; the root's is empty."""
    depth = F.size(path) - from_end
    return F.when(depth > 0, F.get(path, depth - 1)["key"]).when(depth == 0, F.lit(b""))


def merged(rows: DataFrame) -> DataFrame:
    """The nodes of one depth: conversations that end there and nodes from below, merged by their path."""
    sums = rows.groupBy("path").agg(F.min("conv").alias("conv"), *[
        F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")])
    last = F.coalesce(F.get("path", F.size("path") - 1)["bytes"], F.lit(0))
    return sums.select(F.size("path").alias("depth"), key_at(F.col("path"), 0).alias("key"), key_at(F.col("path"), 1).alias("parent"),
                       "conv", "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
                       (F.col("saved") + (F.col("n_convs") - 1) * last).alias("saved"), "path")


def peeled(rows: DataFrame, above: int) -> DataFrame:
    """The nodes of all depths below ``above``, for rows that hold few turns there.

    Rows that share their beginning of ``above`` + 1 turns are peeled by one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                path = [(step["key"], step["bytes"]) for step in row["path"]]
                waiting.setdefault(len(path), []).append(
                    (path, row["conv"], row["n_convs"], row["n_children"], row["n_leaves"], row["saved"]))
        out = []
        for depth in range(max(waiting, default=above), above, -1):
            nodes: dict[bytes, list] = {}
            for path, conv, *sums in waiting.pop(depth, ()):
                node = nodes.setdefault(path[depth - 1][0], [path, conv, 0, 0, 0, 0])
                node[1:] = min(node[1], conv), *map(sum, zip(node[2:], sums))
            for key, (path, conv, convs, children, leaves, saved) in nodes.items():
                leaves, saved = max(leaves, 1), saved + (convs - 1) * path[depth - 1][1]
                top = depth == above + 1
                out.append({"depth": depth, "key": key, "parent": path[depth - 2][0] if depth > 1 else b"", "conv": conv,
                            "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved": saved,
                            "path": [{"key": k, "bytes": b} for k, b in path[:depth]] if top else None})
                if not top:
                    waiting.setdefault(depth - 1, []).append((path, conv, convs, 1, leaves, saved))
        step = pa.list_(pa.struct([("key", pa.binary()), ("bytes", pa.int64())]))
        whole = {c: pa.int64() for c in ("conv", "n_convs", "n_children", "n_leaves", "saved")}
        kinds = {"depth": pa.int32(), "key": pa.binary(), "parent": pa.binary(), **whole, "path": step}
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema(list(kinds.items())))

    return rows.repartition(F.get("path", F.lit(above))["key"]).mapInArrow(run, NODE)


def end_digests(store: StageStore, sequences: DataFrame) -> DataFrame:
    """``key`` and ``ends``: SHA-256 of the ids of all conversations that end at a node, ascending, comma-joined.

    Ids are sorted and joined by all tasks; only the digest itself, which can't be divided, is made text by text.
    """
    ended = sequences.select(key_at(F.col("path"), 0).alias("key"), "conv")
    placed = sorted_ranges(store, "ends", ended, ["key", "conv"])
    texts = placed.groupBy("key", RANGE, F.floor(F.col(PLACE) / IDS).alias("part")).agg(
        F.min("conv").alias("first"), F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, sha256()
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key == current:
                    digest.update(b"," + ids.encode())
                else:
                    done += [(current, digest.hexdigest())] if current is not None else []
                    current, digest = key, sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                             names=["key", "ends"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], names=["key", "ends"])

    return texts.repartition("key").sortWithinPartitions("key", "first").select("key", "ids").mapInArrow(run, "key binary, ends string")


def prefix_tree(store: StageStore, turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                turns_at_once: int = TURNS_AT_ONCE) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one (depth 0) included.

    Returns ``conv`` (the smallest id that begins so), ``depth``, ``parent_conv`` (the parent's ``conv``, NULL for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree), ``saved`` (bytes of text that
    sharing the nodes of its subtree saves) and ``ends`` (checksum of the ids of conversations that end there).

    Turns are ordered by ``turn_col``, null first; equal ones by a checksum.  Null roles and texts count as empty, and
    repeated rows are turns too.  ``conversations`` names all ids if some have no turn.  An empty table gives no rows.
    """
    sequences = store.stage("beginnings", lambda: beginnings(turns, conversations, conv_col, turn_col, role_col, text_col))
    lengths = dict(sequences.groupBy(F.size("path")).count().collect())  # one row for each length
    ended = sequences.select("path", "conv", F.lit(1).alias("n_convs"), *[
        F.lit(0).alias(c) for c in ("n_children", "n_leaves", "saved")])
    levels, below, depth, alive = [], None, max(lengths, default=-1), 0
    while depth >= 0:
        alive += lengths.get(depth, 0)
        above, held = depth - 1, alive
        while above > 0 and held + (longer := alive + sum(lengths.get(d, 0) for d in range(above, depth))) <= turns_at_once:
            held, above = held + longer, above - 1
        rows = ended.where(F.size("path").between(above + 1, depth))
        if below is not None:
            rows = rows.unionByName(below)
        several = above < depth - 1
        nodes = store.stage(f"nodes_{depth}", lambda: peeled(rows, above) if several else merged(rows))
        levels.append(nodes.drop("path"))
        below = nodes.where(F.col("depth") == above + 1).select(
            F.slice("path", 1, F.size("path") - 1).alias("path") if above >= 0 else "path", "conv", "n_convs",
            F.lit(1).alias("n_children"), "n_leaves", "saved")
        alive += sum(lengths.get(d, 0) for d in range(above + 1, depth))
        depth = above
    if not levels:
        return store.spark.createDataFrame([], "conv long, depth int, parent_conv long, n_convs long, n_children long, "
                                               "n_leaves long, saved long, ends string")
    nodes = reduce(DataFrame.unionByName, levels)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv").alias("parent_conv"))
    return nodes.join(parents, "parent", "left").join(end_digests(store, sequences), "key", "left").select(
        "conv", "depth", "parent_conv", "n_convs", "n_children", "n_leaves", "saved",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends"))
