"""Mixing sources, languages and topics to target shares of tokens by iterative proportional fitting.

Documents are summed into cells, one for each combination of the dimensions' values.  Raking then
scales the cells to the target of one dimension after the other until all agree.  A cell's factor is
the probability that each of its documents is drawn; it counts as 1 at most while raking, so the
other cells make up for cells that are too small for their target.  Documents are drawn by a hash of
their id: the draw is the same on every run and needs no sorting.

All steps are DataFrame aggregations and joins; only the cells are raked.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunage.llm.common import free_name, keep_rows, row_key
from immunage.llm.topics import with_topics, with_word_counts
from immunage.sources.stages import StageStore

LOG = logging.getLogger(__name__)


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text, at least 1: nearly proportional to its tokens in any language.  Null counts as empty."""
    return F.greatest(F.octet_length(F.coalesce(text, F.lit(""))), F.lit(1))


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares of a dimension's values: their token shares to the ``power``, made to sum to 1.

    Powers below 1 move weight from large values to small ones; 0 makes all values equal.
    """
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("part").alias("whole")))).select(
        dimension, (F.col("part") / F.col("whole")).alias("share"))


def report_gap(cells: DataFrame, targets: dict[str, DataFrame], wanted: float, tolerance: float) -> None:
    """Logs a warning that names the value furthest from its target, if any misses it by more than ``tolerance``."""
    drawn = F.sum(F.col("tokens") * F.least(F.col("factor"), F.lit(1.0)))
    gaps = [cells.groupBy(dimension).agg(drawn.alias("drawn")).join(target, dimension).where("share > 0").select(
        F.abs(F.col("drawn") / (F.col("share") * wanted) - 1).alias("gap"), F.lit(dimension).alias("dimension"),
        F.col(dimension).cast("string").alias("value")) for dimension, target in targets.items()]
    worst = reduce(DataFrame.unionByName, gaps).agg(F.max(F.struct("gap", "dimension", "value"))).first()[0]
    if worst and worst["gap"] > tolerance:
        LOG.warning("The mixture can't meet all targets: %s %r is %.1f %% off, the others less.",
                    worst["dimension"], worst["value"], 100 * worst["gap"])


def rake(store: StageStore, cells: DataFrame, targets: dict[str, DataFrame], keep: float,
         tolerance: float = 0.01) -> DataFrame:
    """The cells with the probability ``chance`` of drawing each of their documents.

    ``targets`` gives for each dimension a table of value and ``share``; values without a target are
    not drawn, and values with fewer tokens than their target are drawn whole.  ``keep`` is the part of all
    tokens to draw.  Rounds end when every marginal is within ``tolerance`` of its target, or when three
    rounds brought the largest gap down by less than a twentieth.  A gap that remains is logged.
    """
    wanted = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    current = cells.withColumn("factor", F.lit(keep)).withColumn("gap", F.lit(0.0))
    gaps: list[float] = []
    while not gaps or gaps[-1] > tolerance and (len(gaps) < 4 or gaps[-1] < 0.95 * gaps[-4]):
        current = current.withColumn("gap", F.lit(0.0))
        for dimension, target in targets.items():
            drawn = F.sum(F.col("tokens") * F.least(F.col("factor"), F.lit(1.0)))
            goal = F.least(F.col("share") * wanted, F.col("held"))
            ratios = current.groupBy(dimension).agg(drawn.alias("drawn"), F.sum("tokens").alias("held")).join(
                target, dimension, "left").select(
                dimension, F.coalesce(goal / F.col("drawn"), F.lit(0.0)).alias("ratio"))
            moved = current.join(ratios, dimension).withColumn("factor", F.col("factor") * F.col("ratio")).withColumn(
                "gap", F.greatest("gap", F.abs(F.col("ratio") - 1))).drop("ratio")
            current = store.stage(f"raked_{len(gaps)}_{dimension}", lambda table=moved: table)
        gaps.append(current.where("factor > 0").agg(F.max("gap")).first()[0] or 0)
    if wanted:
        report_gap(current, targets, wanted, tolerance)
    return current.select(*targets, F.least("factor", F.lit(1.0)).alias("chance"))


def draw_mixture(store: StageStore, docs: DataFrame, dimensions: dict[str, Column], keep: float = 0.7,
                 power: float = 0.9, id_col: str = "doc_id", text_col: str = "text", tokens: Column | None = None,
                 seed: int = 11) -> DataFrame:
    """``docs`` with two more columns: ``chance`` of being drawn and ``drawn`` (boolean).

    ``dimensions`` names the expressions whose marginals are raked; null values form a value of their
    own.  ``tokens`` gives a document's number of tokens; without it the size of its text stands for them.
    Rows that repeat an id are drawn alike.  An empty table stays empty.  Columns of ``docs`` that
    are called ``chance`` or ``drawn`` are replaced.
    """
    inner = {name: free_name(docs, f"mix_{name}") for name in dimensions}
    size = text_size(F.col(text_col)) if tokens is None else F.coalesce(tokens, F.lit(0))
    known = docs.withColumns({inner[n]: F.coalesce(c.cast("string"), F.lit("")) for n, c in dimensions.items()})
    cells = store.stage("cells", lambda: known.groupBy(*inner.values()).agg(
        F.sum(size).cast("double").alias("tokens")))
    targets = {c: store.stage(f"target_{n}", lambda c=c: tempered_targets(cells, c, power)) for n, c in inner.items()}
    chances = rake(store, cells, targets, keep)
    number = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(2 ** 40)) / float(2 ** 40)
    chance = free_name(docs, "mix_chance")
    joined = known.join(chances.withColumnRenamed("chance", chance), list(inner.values()), "left")
    own = [c for c in docs.columns if c.lower() not in ("chance", "drawn")]
    share = F.coalesce(F.col(chance), F.lit(0.0))
    return joined.select(*own, share.alias("chance"), (number < share).alias("drawn"), *inner.values())


def mixture_by_topic(store: StageStore, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     source_col: str = "source", lang_col: str = "lang", **options) -> DataFrame:
    """Per document: ``id``, ``key`` (see ``row_key``), ``source``, ``lang``, ``topic``, ``chance`` and ``drawn``.

    Sources, languages and topics learned from the words are raked together.  Texts are read once.
    """
    text = F.col(text_col)
    narrow = docs.select(F.col(id_col).alias("id"), row_key(F.col(id_col), text).alias("key"), text_size(text).alias(
        "size"), F.col(source_col).alias("source"), F.col(lang_col).alias("lang"), text.alias("text"))
    counted = store.stage("word_counts", lambda: with_word_counts(narrow).drop("text"))
    known = store.stage("topics", lambda: with_topics(store, counted).drop("word_counts"))
    dimensions = {name: F.col(name) for name in ("source", "lang", "topic")}
    return draw_mixture(store, known, dimensions, id_col="id", tokens=F.col("size"), **options).select(
        "id", "key", "source", "lang", "topic", "chance", "drawn")


def keep_mixture(store: StageStore, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 **options) -> DataFrame:
    """The rows of ``docs`` drawn by ``mixture_by_topic``, their columns unchanged; rows that repeat an id and text once."""
    drawn = mixture_by_topic(store, docs, id_col, text_col, **options)
    return keep_rows(store, docs, drawn.select("key", F.col("drawn").alias("kept")), id_col, text_col)
