"""Dealing documents into shards by balanced label propagation.

Linked documents (here: of equal text) should lie in one shard.  Every document starts in a shard given
by its id.  In each round every group without a home picks, among the shards that still have free places,
the one most of its documents are in, and moves there whole if there is room.  Rounds go on until all
groups that fit somewhere have a home.  Unlinked documents then fill the shards until row counts
differ by one at most.

Only groups larger than a whole shard are cut into units, by a hash of the row.  The few large units get a
shard with room for them first, and so do units that every shard has refused once no round places any more.  Besides these, only
sums per shard and lot pass through the driver.  Rows are numbered with counts per bucket, so no task sorts
a whole shard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunage.sources.stages import StageStore

#: Rows that one task puts in order when rows are numbered.
BUCKET_ROWS = 20_000
#: A unit is large if it has more than this part of a shard's rows.
LARGE = 1 / 8
#: So many refused units at most are placed one by one after the rounds.
FEW = 1_000
#: Lots that the units of a round are drawn in.
LOTS = 1_000


def document_sizes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A narrow row per document: id, size in bytes plus 1, checksum of the text and its group."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.struct(F.xxhash64(text).alias("hash"), F.octet_length(text).alias("bytes")).alias("group"))


def numbered(store: StageStore, rows: DataFrame, by: str, order: Column, name: str) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, 2, ... within each value of ``by``, rows of smaller ``order`` first.

    ``order`` is 0 or 1.  Rows are dealt into buckets of bounded size; a bucket's first number is the sum
    of the buckets before it.
    """
    total = rows.count()
    buckets = max(1, -(-total // BUCKET_ROWS))
    dealt = store.stage(f"{name}_dealt", lambda: rows.withColumn("bucket", F.struct(
        order.alias("order"), F.pmod(F.xxhash64("row"), F.lit(buckets)).alias("part"))))
    sizes = dealt.groupBy(by, "bucket").agg(F.count("*").alias("rows"))
    before = Window.partitionBy(by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(by, "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(by, "bucket").orderBy("row"))
    return dealt.withColumn("within", within).join(starts, [by, "bucket"]).withColumn(
        "slot", F.col("start") + F.col("within") - 1).drop("bucket", "within", "start")


def pack(units: DataFrame, free: list[int]) -> DataFrame:
    """``unit`` and ``home`` (its shard) of a few units, largest first, each where it leaves least room.

    Takes their rows from the ``free`` places of the shards.  Units that fit nowhere whole are left out.
    """
    homes = []
    for unit, rows in sorted(units.select("unit", "rows").collect(), key=lambda u: (-u["rows"], u["unit"])):
        fitting = [shard for shard, places in enumerate(free) if places >= rows]
        if fitting:
            home = min(fitting, key=lambda shard: free[shard])
            free[home] -= rows
            homes.append((unit, home))
    return units.sparkSession.createDataFrame(homes, "unit long, home int")


def propagate(store: StageStore, units: DataFrame, free: list[int]) -> DataFrame:
    """``unit`` and ``home`` for all ``units`` (``unit``, ``rows``, ``near``: rows in each shard) that fit somewhere whole.

    Takes their rows from the ``free`` places of the shards.  A shard admits those who want it lot by lot
    while they fit, so it is never overfilled and nobody ranks the candidates.
    """
    large = F.col("rows") > max(1.0, LARGE * sum(free) / len(free))
    homes = [pack(units.where(large), free)]
    left, turn = units.where(~large), 0
    while left.count():
        # shards with few places are left to the end, else most units would aim at them in vain
        roomy = [shard for shard, places in enumerate(free) if 2 * places * len(free) >= sum(free)]
        choices = [F.when(F.col("rows") <= free[shard], F.struct(
            F.col("near")[shard].alias("near"), F.xxhash64("unit", F.lit(shard), F.lit(turn)).alias("tie"),
            F.lit(shard).alias("shard"))) for shard in roomy]
        aimed = store.stage(f"aimed_{turn}", lambda: left.withColumns({
            "goal": F.array_max(F.array(*choices))["shard"], "lot": F.pmod(F.xxhash64(F.lit(turn), "unit"), F.lit(LOTS))}))
        lots = aimed.where("goal IS NOT NULL").groupBy("goal", "lot").agg(F.sum("rows").alias("rows")).collect()
        last, full = [-1] * len(free), set()
        for goal, lot, rows in sorted(lots):
            if goal not in full and rows <= free[goal]:
                free[goal] -= rows
                last[goal] = lot
            else:
                full.add(goal)
        if max(last) < 0:
            break
        admitted = F.coalesce(F.col("lot") <= F.element_at(F.array(*map(F.lit, last)), F.col("goal") + 1), F.lit(False))
        homes.append(aimed.where(admitted).select("unit", F.col("goal").alias("home")))
        left, turn = aimed.where(~admitted).select("unit", "rows", "near"), turn + 1
    homes.append(pack(left.orderBy(F.desc("rows"), "unit").limit(FEW), free))
    return reduce(DataFrame.unionByName, homes)


def even_out(store: StageStore, placed: DataFrame, full: list[int]) -> DataFrame:
    """``placed`` with ``full`` rows in each shard and gapless slots.

    Rows beyond a shard's count go to shards below theirs; ``linked`` rows go last.
    """
    shards = len(full)
    ranked = store.stage("ranked", lambda: numbered(
        store, placed, "shard", F.when(F.col("linked"), 0).otherwise(1), "first"))
    counts = {r["shard"]: r["count"] for r in ranked.groupBy("shard").count().collect()}

    def at(values: list[int], key: Column) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), key + 1)

    over = [max(0, counts.get(s, 0) - full[s]) for s in range(shards)]
    skipped = [sum(over[:s]) for s in range(shards)]
    moving = F.col("slot") >= at(full, F.col("shard"))
    number = F.col("slot") - at(full, F.col("shard")) + at(skipped, F.col("shard"))
    goal, end = F.lit(None).cast("int"), 0
    steps = []
    for shard in range(shards):
        free = max(0, full[shard] - counts.get(shard, 0))
        if free:
            steps.append((end, shard, counts.get(shard, 0)))
            end += free
    new_slot = F.lit(None).cast("long")
    for start, shard, used in steps:
        goal = F.when(number >= start, shard).otherwise(goal)
        new_slot = F.when(number >= start, number - start + used).otherwise(new_slot)
    return ranked.withColumn("to", F.when(moving, goal).otherwise(F.col("shard"))).withColumn(
        "slot", F.when(moving, new_slot).otherwise(F.col("slot"))).drop("shard").withColumnRenamed("to", "shard")


def deal_documents(store: StageStore, docs: DataFrame, shards: int = 16, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The shard of every document and its place there, one row per input row.

    Returns ``id``, ``size`` (bytes of the text plus 1), ``text_crc32``, ``shard`` and ``slot`` (0, 1, ...
    without gaps in each shard).  Row counts of shards differ by one at most; documents of equal text
    share a shard unless none has room for them all.  Null texts count as empty; repeated rows count each.
    """
    sizes = store.stage("sizes", lambda: document_sizes(docs, id_col, text_col))
    total = sizes.count()
    full = [total // shards + (shard < total % shards) for shard in range(shards)]
    whole = max(1, full[0])
    groups = store.stage("groups", lambda: sizes.groupBy("group").agg(F.count("*").alias("rows")).where("rows > 1"))
    start = F.pmod(F.xxhash64("id", "row"), F.lit(shards)).cast("int")
    # parts of up to a quarter of a shard, so that they fill what others leave
    cut = F.when(F.col("rows") > whole, F.pmod(F.xxhash64("row"), F.ceil(F.col("rows") * 4 / F.lit(whole)))).otherwise(0)
    linked = store.stage("linked", lambda: sizes.join(groups, "group").select(
        "row", F.xxhash64("group", cut).alias("unit"), start.alias("shard")))
    units = store.stage("units", lambda: linked.groupBy("unit").agg(
        F.count("*").alias("rows"), F.array(*[F.count_if(F.col("shard") == s) for s in range(shards)]).alias("near")))
    homes = propagate(store, units, list(full))
    moved = store.stage("moved", lambda: linked.join(homes, "unit").select("row", "home"))
    placed = sizes.join(moved, "row", "left").select(
        "row", "id", "size", "text_crc32", F.coalesce("home", start).alias("shard"),
        F.col("home").isNotNull().alias("linked"))
    return even_out(store, placed, full).select("id", "size", "text_crc32", "shard", "slot")
