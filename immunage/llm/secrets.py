"""Secret scanning with corpus-wide ownership frequency.

Patterns find candidates in every text.  The values of all candidates are then counted over the whole
corpus: a value that many owners or many documents hold is a copied example, a value that one owner holds
in a few documents, with the variety of a generated key, looks like a live credential.  Only hashes of
values are counted, once for each document, so a key pasted everywhere is spread over all tasks.

Everything is a DataFrame expression.  The place of a match is the sum of the lengths of all matches before it and
the parts between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunage.sources.stages import StageStore


@dataclass(frozen=True)
class Kind:
    """A kind of candidate: its pattern, the group that holds the value, the value's least length, and
    a cheap pattern that every text with such a candidate matches."""
    name: str
    pattern: str
    group: int = 0
    least: int = 1
    hint: str | None = None


ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
#: Candidates that are secrets by their form alone.
BASE_KINDS = (Kind("assign", ASSIGNMENT, group=2, least=12), Kind("access", r"AKIA[A-Z0-9]{14,}"),
              Kind("hex", r"[0-9a-f]{16,}"))
#: Long mixed strings: secrets only if one owner holds them in a few documents and they are varied enough.
OWNED = Kind("owned", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}", least=20,
             hint=r"[A-Za-z0-9+/_-]{20}")


def matches(text: Column, kind: Kind) -> Column:
    """All leftmost non-overlapping matches: array of (kind, value, gap, hit), where ``gap`` is the number of code points
    since the match before and ``hit`` that of the match."""
    pattern = F.lit(kind.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(kind.group))
    parts = F.slice(F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("hit"), values.alias("value")), 1, F.size(found))
    rows = F.transform(parts, lambda part: F.struct(F.lit(kind.name).alias("kind"), part["value"].alias("value"),
                                                    F.length(part["gap"]).alias("gap"), F.length(part["hit"]).alias("hit")))
    none = F.array().cast("array<struct<kind:string,value:string,gap:int,hit:int>>")
    return F.when(text.rlike(kind.hint or kind.pattern), rows).otherwise(none)


def find_candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str) -> DataFrame:
    """``row``, ``id``, ``owner`` and the ``parts`` (see ``matches``) of every document."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.concat(*[matches(text, kind) for kind in (*BASE_KINDS, OWNED)]).alias("parts"))


def placed(found: DataFrame) -> DataFrame:
    """One row per candidate that is long enough, with its ``start`` and ``end`` (exclusive) in code points.

    Places are running sums of the lengths before, so the work grows with the number of matches.
    """
    so_far = Window.partitionBy("row", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    each = found.where(F.size("parts") > 0).select("row", "id", "owner", F.posexplode("parts").alias("number", "part")).select(
        "row", "id", "owner", "number", "part.*")
    ends = each.withColumn("end", F.sum(F.col("gap") + F.col("hit")).over(so_far).cast("int"))
    least = F.expr(" ".join(["CASE kind", *(f"WHEN '{k.name}' THEN {k.least}" for k in (*BASE_KINDS, OWNED)), "END"]))
    return ends.where(F.length("value") >= least).select(
        "row", "id", "owner", "kind", (F.col("end") - F.col("hit")).alias("start"), "end", "value",
        F.sha2("value", 256).alias("value_hash"))


def ownership(candidates: DataFrame) -> DataFrame:
    """Per candidate value (its hash): in how many documents and with how many owners it occurs.

    Rows of one owner that repeat an id are one document; each row without an id is one.
    """
    document = F.struct("id", F.when(F.col("id").isNull(), F.col("row")).alias("row")).alias("document")
    values = candidates.select(document, "owner", "value_hash").distinct()
    return values.groupBy("value_hash", "owner").agg(F.count("*").alias("documents")).groupBy("value_hash").agg(
        F.sum("documents").alias("documents"), F.count("*").alias("owners"))


def looks_generated(value: Column) -> Column:
    """True if a value has small and capital letters and digits, with at least ten different characters."""
    return (value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
            & (F.size(F.array_distinct(F.split(value, ""))) >= 10))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(store: StageStore, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source", most_owners: int = 1, most_documents: int = 5) -> DataFrame:
    """The secrets of every document, one row per input row.

    Returns ``id``, ``base`` (array of kind, start, end, value, owners, documents: secrets by form),
    ``owned`` (the same for values that at most ``most_owners`` owners hold in at most ``most_documents``
    documents and that look generated) and ``live`` (how many secrets of both are held by so few).  Null texts count as empty and
    null owners as one owner; a text without candidates has empty arrays.
    """
    found = store.stage("matches", lambda: find_candidates(docs, id_col, text_col, owner_col))
    each = store.stage("candidates", lambda: placed(found))
    held = store.stage("ownership", lambda: ownership(each))
    rare = (F.col("owners") <= most_owners) & (F.col("documents") <= most_documents)
    known = each.join(held, "value_hash").where(
        (F.col("kind") != OWNED.name) | (rare & looks_generated(F.col("value"))))
    secret = F.struct("start", F.expr(" ".join(
        ["CASE kind", *(f"WHEN '{k.name}' THEN {i}" for i, k in enumerate((*BASE_KINDS, OWNED))), "END"])).alias("rank"),
        "kind", "end", "value", "owners", "documents")
    listed = known.groupBy("row").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    joined = found.select("row", "id").join(listed, "row", "left")
    none = F.array().cast(listed.schema["secrets"].dataType)
    full = joined.withColumn("secrets", F.coalesce("secrets", none))
    return full.select("id", F.filter("secrets", lambda s: s["kind"] != OWNED.name).alias("base"),
                       F.filter("secrets", lambda s: s["kind"] == OWNED.name).alias("owned"), "secrets",
                       F.size(F.filter("secrets", lambda s: (s["owners"] <= most_owners) & (
                           s["documents"] <= most_documents))).alias("live"))
