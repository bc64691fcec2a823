"""Toxic passages by maximum-scoring segment search over token log-odds.

*Lexicon.*  Labelled texts give each term (a word, or the beginning of longer words) the log-odds
of its rates in toxic and clean texts under a Dirichlet prior that is proportional to the term's rate
in both.  Terms whose log-odds are positive by several standard errors are kept; all other words
share one small negative score.

*Passages.*  A linear-time scan finds every maximal run of words whose summed score no shorter or
longer run beats (Ruzzo and Tompa).

*Calibration.*  The sum that chance produces in a clean text of n words follows an extreme-value law,
``P(sum >= s) = 1 - exp(-K n exp(-L s))``; K and L are fitted on clean labelled texts.  Sums of toxic texts
are taken as exponential.  A text's score is the probability of the toxic class given its sum and length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunage.llm.common import free_name, text_slices
from immunage.sources.stages import StageStore

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that stand for all longer words.
STEMS = (5, 6, 7, 8)
#: Bound of the labelled rows used in training (a fixed share by hash is taken beyond it).
MAX_LABELLED = 200_000
#: Distinct words that a worker counts or remembers before it starts anew.
MAX_HELD = 200_000

RESULT = "words int, total double, passages array<struct<start:int,end:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of the lexicon's terms, score of any other word, and the calibration."""
    terms: dict[str, float]
    other: float
    chance: float = 1.0  # K of the extreme-value law
    decay: float = 1.0  # L of the extreme-value law
    mean: float = 10.0  # mean sum of toxic texts that have a passage
    prior: float = 0.5  # share of toxic texts
    missed: float = 0.5  # share of toxic texts that have no passage


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                   max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Texts with their label (column ``toxic``: 0 or 1), at most about ``max_labelled`` of them.

    The labels are bounded before the join, so the planner can send them to the texts.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("id").isNotNull()).groupBy("id").agg(
        F.max("toxic").alias("toxic"))
    total = usable.count()
    if total > max_labelled:
        usable = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1e6 * max_labelled / total))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.join(F.broadcast(usable), "id").select("text", "toxic")


def term_counts(labelled: DataFrame) -> DataFrame:
    """Per term: uses in clean and toxic texts, and a bitmap of the words seen before it in toxic ones.

    Copies of a text repeat the word before a term, so the bitmap tells widely used terms from
    terms of one much-copied text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean, toxic, before = Counter(), Counter(), {}

        def held() -> pa.RecordBatch:
            words = list(clean.keys() | toxic.keys())
            rows = [words, [clean[w] for w in words], [toxic[w] for w in words], [before.get(w, 0) for w in words]]
            for kept in (clean, toxic, before):
                kept.clear()
            types = (pa.string(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types)],
                                              names=["word", "clean", "toxic", "before"])

        for batch in batches:
            flags = batch.column(1).to_pylist()
            texts = (text for part in text_slices(batch.column(0)) for text in part)
            for text, flag in zip(texts, flags):
                words = WORD.findall(text.lower())
                if flag:
                    toxic.update(words)
                    last = ""
                    for word in words:
                        before[word] = before.get(word, 0) | 1 << crc32(last.encode()) % 63
                        last = word
                else:
                    clean.update(words)
                if len(clean) + len(toxic) > MAX_HELD:
                    yield held()
        yield held()

    counted = labelled.select("text", "toxic").mapInArrow(
        count, "word string, clean long, toxic long, before long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.expr("bit_or(before)").alias("before"))
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("~"))) for n in STEMS]
    terms = F.explode(F.array_compact(F.array("word", *stems)))
    return counted.withColumn("term", terms).groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.expr("bit_or(before)").alias("before"))


def log_odds(counts: DataFrame, clean_words: int, toxic_words: int, prior_words: float = 500.0) -> DataFrame:
    """Log-odds of every term between toxic and clean texts, with its standard error.

    The prior adds ``prior_words`` words to each class, spread like the terms of both together, and half
    a use of every term.
    Uses in toxic texts count at most once for each distinct word before them.
    """
    seen = F.bit_count("before")
    contexts = F.when(seen < 63, -63 * F.log(1 - seen / 63.0)).otherwise(F.lit(1e18))
    uses = F.least(F.col("toxic").cast("double"), contexts)
    share = 0.5 + prior_words * (uses + F.col("clean")) / float(clean_words + toxic_words)
    in_toxic, in_clean = uses + share, F.col("clean") + share
    odds = (F.log(in_toxic / (toxic_words + prior_words - in_toxic))
            - F.log(in_clean / (clean_words + prior_words - in_clean)))
    return counts.where("toxic > 0").select("term", uses.alias("uses"), odds.alias("odds"),
                                            F.sqrt(1 / in_toxic + 1 / in_clean).alias("error"))


def fit_lexicon(store: StageStore, labelled: DataFrame, least_uses: float = 5.0, least_errors: float = 2.5,
                least_odds: float = 2.0, gap: float = 0.05) -> ToxicityModel:
    """All terms that mark toxic texts; an empty lexicon if no text or only one class is labelled.

    Their number is bounded by the words of the labelled toxic texts, each term needing ``least_uses`` of them.
    """
    counts = store.stage("term_counts", lambda: term_counts(labelled))
    words = counts.where(~F.col("term").endswith("~")).agg(F.sum("clean"), F.sum("toxic")).first()
    if not words[0] or not words[1]:
        return ToxicityModel({}, -gap)
    scored = log_odds(counts, words[0], words[1]).where(
        (F.col("uses") >= least_uses) & (F.col("odds") >= least_odds)
        & (F.col("odds") >= least_errors * F.col("error")))
    return ToxicityModel({row["term"]: row["odds"] for row in scored.select("term", "odds").collect()}, -gap)


def maximal_segments(marks: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """Every maximal-scoring segment of a word sequence, in order, in linear time.

    ``marks`` lists position and score of the words that score above 0; every other word scores
    ``other``, which is below 0.  Segments are (first position, last position, sum).
    """
    kept: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum up to its end, lower one
    total, last = 0.0, -1
    for at, score in marks:
        total += other * (at - last - 1)
        last = at
        first, left = at, total
        total += score
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= left:
                j = kept[j][4]  # those between start no lower, so they need no second look
            if j < 0 or kept[j][3] >= total:
                break
            first, left = kept[j][0], kept[j][2]
            del kept[j:]
        kept.append((first, at, left, total, j))
    return [(first, end, right - left) for first, end, left, right, _ in kept]


class WordScores(dict):
    """Score of any word, remembered after its first use: the word's own, else its longest stem's."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > MAX_HELD:
            self.clear()
        terms = self.model.terms
        score = terms.get(word)
        for n in reversed(STEMS):
            if score is None and len(word) > n:
                score = terms.get(word[:n] + "~")
        self[word] = score = score or 0.0
        return score


def passages(text: str, scores: WordScores) -> tuple[int, float, list[dict]]:
    """Number of words, summed score and toxic passages (character spans) of a whole text."""
    words = WORD.findall(text.lower())
    values = [scores[word] for word in words]
    if not any(values):
        return len(words), 0.0, []
    found = maximal_segments([(i, v) for i, v in enumerate(values) if v > 0], scores.model.other)
    spans = [m.span() for m in WORD.finditer(text)]
    if len(spans) != len(words):  # lowering may change the length of a few letters
        spans = [m.span() for m in WORD.finditer(text.lower())]
    return len(words), sum(s for _, _, s in found), [
        {"start": spans[a][0], "end": spans[b][1], "score": s} for a, b, s in found]


def with_passages(docs: DataFrame, model: ToxicityModel, text_col: str, name: str) -> DataFrame:
    """``docs`` with a struct column ``name``: words, total and passages of the whole text."""
    fields = pa.struct([("words", pa.int32()), ("total", pa.float64()), ("passages", pa.list_(pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])

    @F.arrow_udf(RESULT)
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(model)
        for column in columns:
            rows = [passages(text, scores) for texts in text_slices(column) for text in texts]
            yield pa.array([{"words": n, "total": t, "passages": p} for n, t, p in rows], fields)

    return docs.withColumn(name, scan(F.col(text_col)))


def calibrate(model: ToxicityModel, scored: DataFrame) -> ToxicityModel:
    """Fits the extreme-value law and the class shares on rows of ``words``, ``total`` and ``toxic``."""
    hit = F.when(F.col("total") > 0, F.col("total"))
    rows = scored.groupBy("toxic").agg(
        F.count("*").alias("texts"), F.count(hit).alias("hits"), F.sum("words").alias("words"),
        F.sum(hit).alias("sum"), F.min(hit).alias("least")).collect()
    by = {r["toxic"]: r for r in rows}
    if set(by) != {0, 1} or not by[1]["hits"]:
        return model
    clean, toxic = by[0], by[1]
    least = clean["least"] or toxic["least"]
    # excess over the least sum, with one more text of the mean excess of 2
    decay = (clean["hits"] + 1) / ((clean["sum"] or 0.0) - clean["hits"] * least + 2)
    chance = (clean["hits"] + 0.5) / max(clean["words"], 1) * math.exp(decay * least)
    return replace(model, chance=chance, decay=decay, mean=toxic["sum"] / toxic["hits"],
                   prior=toxic["texts"] / (clean["texts"] + toxic["texts"]),
                   missed=(toxic["texts"] - toxic["hits"] + 0.5) / (toxic["texts"] + 1))


def fit_toxicity(store: StageStore, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """A model learned from ``labels`` (columns ``id`` and ``toxic``) and the texts of ``docs``.

    Labels other than 0 and 1 and null ids are left out.  Without labels of both classes the model
    gives every text the score 0.5 or less and names no passage.
    """
    labelled = labelled_texts(docs, labels, id_col, text_col, max_labelled)
    model = fit_lexicon(store, labelled)
    scored = with_passages(labelled, model, "text", "found").select("toxic", "found.words", "found.total")
    return calibrate(model, scored)


def toxicity_score(model: ToxicityModel, found: str):
    """Column expression: the calibrated score of the struct column ``found``."""
    total, hit = F.col(f"{found}.total"), F.col(f"{found}.total") > 0
    rare = model.chance * F.col(f"{found}.words") * F.exp(-model.decay * total)
    toxic = F.when(hit, (1 - model.missed) / model.mean * F.exp(-total / model.mean)).otherwise(model.missed)
    clean = F.when(hit, model.decay * rare * F.exp(-rare)).otherwise(1.0)
    toxic, clean = model.prior * toxic, (1 - model.prior) * clean
    return toxic / F.greatest(toxic + clean, F.lit(1e-300))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``score`` (0 to 1) and ``passages`` of every document, one row per input row.

    Null and empty texts have no passage and get the score of a text without one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return with_passages(rows, model, "text", "found").select(
        "id", toxicity_score(model, "found").alias("score"), F.col("found.passages").alias("passages"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``, their columns unchanged."""
    name = free_name(docs, "toxic_found")
    return with_passages(docs, model, text_col, name).where(toxicity_score(model, name) < threshold).select(
        *docs.columns)
