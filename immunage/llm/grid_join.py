"""Near-duplicate vectors by an epsilon grid order join.

Vectors of unit length with cosine ``t`` or more lie within ``sqrt(2 - 2t)``.  They are projected on the
leading principal axes, where distances can only shrink, and sorted by the cells of a grid of that
width.  The sorted sequence is cut into blocks, and blocks are joined recursively: a pair of intervals is
split into pairs of smaller ones as long as their bounding boxes are near enough to hold a link.  Only
pairs of blocks that survive are compared, in double precision.

Each level of the recursion is a Spark join of small tables of boxes.  Equal vectors are collapsed
first and counted as copies.  A pair of blocks returns link counts and a spanning forest, not its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunage.llm.components import connected_components, spanning_links
from immunage.sources.stages import StageStore

AXES = 4
BLOCK = 512
FANOUT = 8


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _units(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int, axes: int = AXES) -> np.ndarray:
    """The leading principal axes of the unit vectors, one per column, from sums over all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.column_stack([_units(_matrix(batch.column(0), width)), np.ones(batch.num_rows)])
            total += rows.T @ rows
        i, j = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "value"])

    sums = vectors.select("vector").mapInArrow(run, "i long, j long, value double").groupBy("i", "j").agg(
        F.sum("value").alias("value")).collect()
    total = np.zeros((width + 1, width + 1))
    for row in sums:
        total[row["i"], row["j"]] = total[row["j"], row["i"]] = row["value"]
    count = max(total[width, width], 1.0)
    mean = total[width, :width] / count
    return np.linalg.eigh(total[:width, :width] / count - np.outer(mean, mean))[1][:, ::-1][:, :axes]


def grid_blocks(vectors: DataFrame, axes: np.ndarray, epsilon: float, block: int = BLOCK) -> DataFrame:
    """The vectors in epsilon grid order, packed into blocks of at most ``block`` with bounding boxes.

    ``vectors`` has ``space`` (only vectors of one space are compared), ``first_id``, ``copies``, ``vector``.
    """
    width, depth = axes.shape

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _units(_matrix(batch.column(3), width)) @ axes
            cells = np.floor(places / epsilon).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(cells), pa.list_(pa.int32())), pa.array(list(places), pa.list_(pa.float64()))],
                names=["space", "first_id", "copies", "vector", "cell", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held = TaskContext.get().partitionId(), 0, None
        names = ["part", "number", "space", "low", "high", "ids", "copies", "vectors"]

        def packed(rows: pa.Table) -> pa.RecordBatch:
            nonlocal number
            number += 1
            flat = rows.combine_chunks()
            places = _matrix(flat["place"].combine_chunks(), depth)
            data = _matrix(flat["vector"].combine_chunks(), width)
            values = [part, number, flat["space"][0].as_py(), places.min(0).tolist(), places.max(0).tolist(),
                      flat["first_id"].to_numpy().tobytes(), flat["copies"].to_numpy().tobytes(),
                      data.astype(np.float32).tobytes() if single else data.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=names)

        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
            spaces = held["space"].to_numpy(zero_copy_only=False)
            ends = [*(np.flatnonzero(spaces[1:] != spaces[:-1]) + 1).tolist(), len(spaces)]
            start = 0
            for end in ends:
                while end - start >= block or (end < len(spaces) and end > start):
                    yield packed(held.slice(start, min(block, end - start)))
                    start += min(block, end - start)
            held = held.slice(start) if start < len(spaces) else None
        if held:
            yield packed(held)

    single = vectors.schema["vector"].dataType.elementType.simpleString() == "float"
    kind = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.select("space", "first_id", "copies", "vector").mapInArrow(
        place, f"space string, first_id long, copies long, vector {kind}, cell array<int>, place array<double>")
    return placed.repartitionByRange("space", "cell", "first_id").sortWithinPartitions(
        "space", "cell", "first_id").mapInArrow(
        pack, "part long, number long, space string, low array<double>, high array<double>, "
              "ids binary, copies binary, vectors binary")


def near_blocks(store: StageStore, boxes: DataFrame, depth: int, epsilon: float, fanout: int = FANOUT) -> DataFrame:
    """Pairs (``a`` <= ``b``) of blocks of one space whose boxes lie within ``epsilon``.

    ``boxes`` has ``space``, ``node`` (0, 1, ... in grid order), ``low`` and ``high``.  Starts from pairs of the
    longest intervals and splits each interval into ``fanout`` until single blocks are left.
    """
    def widened(level: DataFrame) -> DataFrame:
        ends = [F.array(*[f(F.col(name)[i]) for i in range(depth)]).alias(name)
                for f, name in ((F.min, "low"), (F.max, "high"))]
        return level.groupBy("space", F.floor(F.col("node") / fanout).alias("node")).agg(*ends)

    def near(a: str, b: str) -> Column:
        gaps = [F.greatest(F.col(f"{a}.low")[i] - F.col(f"{b}.high")[i], F.col(f"{b}.low")[i] - F.col(f"{a}.high")[i],
                           F.lit(0.0)) for i in range(depth)]
        return sum((g * g for g in gaps), F.lit(0.0)) <= epsilon * epsilon

    levels = [boxes]
    longest = boxes.agg(F.max("node")).first()[0] or 0
    while longest >= fanout:
        levels.append(store.stage(f"boxes_{len(levels)}", lambda below=levels[-1]: widened(below)))
        longest //= fanout
    a, b = levels[-1].alias("a"), levels[-1].alias("b")
    pairs = a.join(b, (F.col("a.space") == F.col("b.space")) & (F.col("a.node") <= F.col("b.node")) & near("a", "b"))
    pairs = pairs.select("a.space", F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    for height in range(len(levels) - 2, -1, -1):
        above = store.stage(f"pairs_{height + 1}", lambda table=pairs: table).alias("p")
        up = levels[height].withColumn("above", F.floor(F.col("node") / fanout))
        a, b = up.alias("a"), up.alias("b")
        pairs = above.join(a, (F.col("p.space") == F.col("a.space")) & (F.col("p.a") == F.col("a.above"))).join(
            b, (F.col("p.space") == F.col("b.space")) & (F.col("p.b") == F.col("b.above"))
            & (F.col("a.node") <= F.col("b.node")) & near("a", "b")).select(
            "p.space", F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    return pairs


def compare_blocks(pairs: DataFrame, width: int, least: float, single: bool) -> DataFrame:
    """Links within pairs of blocks: rows (``a``, ``links``) count the partners of a vector, copies included, and
    rows (``a``, ``b``) connect the linked vectors."""
    kind = np.float32 if single else np.float64

    def read(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(row[f"{side}_vectors"], kind).reshape(-1, width).astype(float)
        return np.frombuffer(row[f"{side}_ids"], np.int64), np.frombuffer(row[f"{side}_copies"], np.int64), _units(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, copies, left = read(row, "a")
                linked = left @ left.T >= least
                np.fill_diagonal(linked, False)
                if not row["same"]:
                    more, more_copies, right = read(row, "b")
                    across = left @ right.T >= least
                    linked = np.block([[np.zeros_like(linked), across],
                                       [across.T, np.zeros((len(more), len(more)), bool)]])
                    ids, copies = np.concatenate([ids, more]), np.concatenate([copies, more_copies])
                some = np.flatnonzero(linked.any(axis=1))
                if not len(some):
                    continue
                linked, ids, copies = linked[np.ix_(some, some)], ids[some], copies[some]
                links = spanning_links(lambda item, rest, m=linked: m[item, rest], len(ids))
                a = [*ids.tolist(), *(int(ids[x]) for x, _ in links)]
                b = [*[None] * len(ids), *(int(ids[y]) for _, y in links)]
                counts = [*(linked @ copies).tolist(), *[0] * len(links)]
                yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in (a, b, counts)],
                                                 names=["a", "b", "links"])

    return pairs.mapInArrow(run, "a long, b long, links long")


def near_vectors(store: StageStore, vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label", block: int = BLOCK) -> DataFrame:
    """For every vector, its number of near-duplicates and its group.

    Vectors are linked if their labels are equal and not null and their cosine is ``least`` or more.
    Returns ``id``, ``n_links``, ``component_id`` (smallest id reachable over links) and ``kept``, one row per input
    row.  Vectors that are null, all zero, or hold null or non-finite components link with nothing, and
    so do vectors of different lengths.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                          F.when(usable(F.col(vector_col)), F.concat_ws(
                              ":", F.size(vector_col).cast("string"), F.col(label_col).cast("string"))).alias("space"),
                          F.col(label_col).isNotNull().alias("labelled"))
    good = rows.where("labelled and space is not null")
    distinct = store.stage("distinct_vectors", lambda: good.groupBy("space", "vector").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")))
    width = distinct.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    epsilon = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
    axes = principal_axes(distinct, width, min(AXES, width))
    blocks = store.stage("blocks", lambda: grid_blocks(distinct, axes, epsilon, block))
    order = F.row_number().over(Window.partitionBy("space").orderBy("part", "number")) - 1
    boxes = store.stage("boxes", lambda: blocks.select("space", "part", "number", "low", "high").withColumn(
        "node", order.cast("long")))
    pairs = store.stage("block_pairs", lambda: near_blocks(store, boxes, axes.shape[1], epsilon))
    packed = blocks.join(boxes.select("part", "number", "node"), ["part", "number"]).select(
        "space", "node", "ids", "copies", "vectors")
    a = packed.select("space", F.col("node").alias("a"), *[F.col(c).alias(f"a_{c}") for c in ("ids", "copies", "vectors")])
    b = packed.select("space", F.col("node").alias("b"), *[F.col(c).alias(f"b_{c}") for c in ("ids", "copies", "vectors")])
    single = distinct.schema["vector"].dataType.elementType.simpleString() == "float"
    found = store.stage("links", lambda: compare_blocks(
        pairs.join(a, ["space", "a"]).join(b, ["space", "b"]).withColumn("same", F.col("a") == F.col("b")),
        width, least, single))
    groups = connected_components(store, found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    known = store.stage("vector_groups", lambda: distinct.join(counts, "first_id", "left").join(
        groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "space", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id")))
    key = F.when(F.col("labelled"), F.col("space"))
    joined = rows.withColumn("space", key).join(known, ["space", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return joined.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
