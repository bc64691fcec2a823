"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  An n-gram's vector binds the vectors of its
letters: each is rotated by the letter's place and all are multiplied.  A text's vector bundles
(sums) the vectors of its n-grams, and a language's prototype bundles the texts of that language.  A
text gets the language whose prototype has the largest cosine with it.

Letter vectors are computed from the letter's number, so workers need no shared table of them.  Only
the prototypes, one vector per language, pass through the driver.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunage.llm.common import text_slices

#: Characters such as fractions and raised digits, which Python counts as parts of words but are no letters.
NUMBERS = frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
WORD = re.compile(r"[^\W\d_]+")
DIMENSIONS = 1024
GRAM = 3
#: N-grams whose vectors are held at once.
BLOCK = 4096


class LetterVectors:
    """Random vectors of letters, rotated for each place within an n-gram."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.known: dict[int, np.ndarray] = {}

    def rows(self, letters: np.ndarray, place: int) -> np.ndarray:
        found, where = np.unique(letters, return_inverse=True)
        if len(self.known) > 20_000:
            self.known.clear()
        for letter in found.tolist():
            if letter not in self.known:
                bits = np.random.default_rng(letter).integers(0, 2, self.dimensions, dtype=np.int8)
                self.known[letter] = bits * 2 - 1
        return np.roll(np.stack([self.known[x] for x in found.tolist()]), place, axis=1)[where]

    def grams(self, keys: np.ndarray) -> np.ndarray:
        """Vectors of n-grams given as packed letters of 21 bits each."""
        out = self.rows(keys & 0x1FFFFF, 0)
        for place in range(1, GRAM):
            out *= self.rows(keys >> (21 * place) & 0x1FFFFF, place)
        return out


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter n-grams of a whole text and their counts; words are set apart by one space."""
    text = text.lower()
    for number in NUMBERS.intersection(text):  # as a part of the pattern they would be compared with every character
        text = text.replace(number, " ")
    words = WORD.findall(text)
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4").astype(np.int64)
    keys = letters[GRAM - 1:].copy()
    for place in range(1, GRAM):
        keys |= letters[GRAM - 1 - place:len(letters) - place] << (21 * place)
    return np.unique(keys, return_counts=True)


def bundle(vectors: LetterVectors, parts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Weighted sums of n-gram vectors, a row for each part (its distinct n-grams and their weights).

    An n-gram's vector is computed once for all parts.
    """
    total = np.zeros((len(parts), vectors.dimensions), np.float32)
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    row, weights = np.repeat(np.arange(len(parts)), [len(k) for k, _ in parts]), np.concatenate([w for _, w in parts])
    order = np.argsort(where, kind="stable")
    for at in range(0, len(keys), BLOCK):
        own = order[slice(*np.searchsorted(where, [at, at + BLOCK], sorter=order))]
        table = np.zeros((len(parts), len(keys[at:at + BLOCK])), np.float32)
        table[row[own], where[own] - at] = weights[own]
        total += table @ vectors.grams(keys[at:at + BLOCK]).astype(np.float32)
    return total


def learn_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """One prototype of unit length for each language in ``labelled`` (columns ``text``, ``lang``).

    Every text has the same weight, whatever its length.  N-grams are counted per language within a
    task before they are bound, so a task hands on one vector for each language it has seen.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = LetterVectors(dimensions), {}
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(0)):
                held: dict[str, list] = {}
                for text, lang in zip(texts, batch.column(1).slice(at, len(texts)).to_pylist()):
                    keys, counts = gram_counts(text)
                    if len(keys):
                        held.setdefault(lang, []).append((keys, counts / np.linalg.norm(counts)))
                at += len(texts)
                for lang, parts in held.items():
                    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
                    weights = np.bincount(where, np.concatenate([c for _, c in parts]))
                    sums[lang] = sums.get(lang, 0) + bundle(vectors, [(keys, weights)])[0]
        places = list(range(dimensions))
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * dimensions), pa.array(places, pa.int32()), pa.array(total.astype(float))],
                names=["lang", "place", "value"])

    rows = labelled.where("lang is not null and text is not null").select("text", F.col("lang").cast("string"))
    summed = rows.mapInArrow(run, "lang string, place int, value double").groupBy("lang", "place").agg(
        F.sum("value").alias("value")).groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector")).collect()
    found = {row["lang"]: np.array([v["value"] for v in row["vector"]]) for row in summed}
    return {lang: v / max(np.linalg.norm(v), 1e-300) for lang, v in sorted(found.items())}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text", unknown: str = "und") -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` of every document, one row per input row.

    The score is the cosine with the predicted language's prototype, 0 at least.  Texts that are null
    or hold no letter get ``unknown`` and score 0, and so do all texts if there are no prototypes.
    Equal cosines go to the language that comes first by name.
    """
    names = list(prototypes)
    matrix = np.stack([prototypes[n] for n in names]).astype(np.float32) if names else np.zeros((0, DIMENSIONS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = LetterVectors(matrix.shape[1])
        for batch in batches:
            langs, scores = [], []
            for texts in text_slices(batch.column(1)):
                parts = [gram_counts(text) for text in texts]
                for (keys, _), own in zip(parts, bundle(vectors, parts)):
                    if not len(keys) or not names:
                        langs.append(unknown)
                        scores.append(0.0)
                        continue
                    cosines = matrix @ own / max(float(np.linalg.norm(own)), 1e-30)
                    best = int(cosines.argmax())
                    langs.append(names[best])
                    scores.append(min(1.0, max(0.0, float(cosines[best]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()),
                                              pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
