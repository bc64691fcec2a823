"""Topics of documents, learned from their words.

Words are counted in hashed buckets, and each document's counts are compared with the mean of its
language, so that topics tell subjects apart and not languages.  K-means over the differences of all
documents gives the topics.  Everything runs on Spark's own functions and estimators; between rounds only the
centres travel.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunage.llm.common import free_name
from immunage.sources.stages import StageStore

#: Topic of texts without any word of 3 letters.
NO_WORDS = "none"


def with_word_counts(docs: DataFrame, text_col: str = "text", name: str = "word_counts", buckets: int = 64) -> DataFrame:
    """``docs`` with a vector ``name``: how many words of 3 letters or more fall into each bucket."""
    hashes = free_name(docs, "word_hashes")
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\P{L}+"), lambda w: F.length(w) > 2)
    count = HashingTF(inputCol=hashes, outputCol=name, numFeatures=buckets)
    return count.transform(docs.withColumn(hashes, F.transform(words, lambda w: F.hash(w)))).drop(hashes)


def with_topics(store: StageStore, counted: DataFrame, name: str = "topic", lang_col: str = "lang",
                counts_col: str = "word_counts", topics: int = 8, starts: int = 3, seed: int = 5) -> DataFrame:
    """``counted`` with a column ``name``: the number of the topic as a string, ``none`` for texts without words.

    ``counted`` is read many times, so it should be a written table of ``with_word_counts`` without the texts.
    Of ``starts`` groupings from different first centres, the tightest counts.
    Null languages count as one language.  Equal texts of one language get the same topic.  Fewer different
    texts than ``topics`` give fewer topics, and an empty table stays empty.  A column called ``name`` is replaced.
    """
    docs = counted.drop(name)
    unit, tongue, mean, apart, nearest = (free_name(docs, f"topic_{part}") for part in (
        "unit", "lang", "mean", "apart", "nearest"))
    has_words = F.exists(vector_to_array(F.col(counts_col)), lambda n: n > 0)
    scaled = Normalizer(inputCol=counts_col, outputCol=unit).transform(docs).withColumn(
        tongue, F.coalesce(F.col(lang_col).cast("string"), F.lit("")))
    means = store.stage("language_means", lambda: scaled.groupBy(tongue).agg(
        vector_to_array(Summarizer.mean(F.col(unit))).alias(mean)))
    difference = F.zip_with(vector_to_array(F.col(unit)), F.col(mean), lambda a, b: a - b)
    placed = scaled.join(means, tongue).withColumn(apart, array_to_vector(difference))
    known = store.stage("word_differences", lambda: placed.where(has_words).select(apart))
    if known.isEmpty():
        return docs.withColumn(name, F.lit(NO_WORDS))
    # the solver for blocks of rows fails where there are fewer different rows than topics
    fits = [KMeans(k=topics, featuresCol=apart, predictionCol=nearest, maxIter=10, seed=seed + n, solver="row").fit(known)
            for n in range(starts)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    topic = F.when(has_words, F.col(nearest).cast("string")).otherwise(NO_WORDS)
    return best.transform(placed).select(*docs.columns, topic.alias(name))
