"""Mixtures, shards and near-duplicate vectors over small rows that the tests build."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from immunage.llm import grid_join, mixing, sharding
from tests.llm.conftest import ODD_TEXTS


def test_mixture_meets_its_targets(make_docs, store):
    rng = random.Random(1)
    rows = [(i, "word " * 10, "en" if rng.random() < 0.8 else "fr", "big" if rng.random() < 0.7 else "small")
            for i in range(6000)]
    docs = make_docs(rows)
    dimensions = {"source": F.col("source"), "lang": F.col("lang")}
    drawn = mixing.draw_mixture(store, docs, dimensions, keep=0.5, power=0.5).where("drawn").collect()
    for place, name in ((3, "source"), (2, "lang")):
        roots = {v: math.sqrt(n) for v, n in Counter(r[place] for r in rows).items()}
        got = Counter(r[name] for r in drawn)
        for value, root in roots.items():
            assert got[value] / len(drawn) == pytest.approx(root / sum(roots.values()), abs=0.03)
    assert len(drawn) == pytest.approx(3000, rel=0.1)


@pytest.mark.parametrize("rare,keep,reachable", [(45.0, 0.1, True), (10.0, 0.5, False)])
def test_raking_goes_on_while_it_helps_and_reports_what_is_left(spark, store, caplog, rare, keep, reachable):
    rows = [("a", "en", 1000.0), ("a", "fr", rare), ("b", "en", rare), ("b", "fr", 1000.0)]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens double").coalesce(1)
    targets = {"source": spark.createDataFrame([("a", 0.6), ("b", 0.4)], "source string, share double").coalesce(1),
               "lang": spark.createDataFrame([("en", 0.4), ("fr", 0.6)], "lang string, share double").coalesce(1)}
    chance = {(r["source"], r["lang"]): r["chance"] for r in mixing.rake(store, cells, targets, keep).collect()}
    drawn = sum(n * chance[s, v] for s, v, n in rows if s == "a")
    met = drawn == pytest.approx(0.6 * keep * sum(r[2] for r in rows), rel=0.01)
    assert met == reachable and ("can't meet all targets" in caplog.text) != reachable


def test_mixture_of_odd_and_empty_tables(make_docs, spark, store):
    docs = make_docs([*ODD_TEXTS, (30, "a", None, None)])
    kept = mixing.keep_mixture(store, docs, keep=1.0, power=1.0)
    assert kept.columns == docs.columns and kept.count() == len(ODD_TEXTS)  # one row is repeated
    fresh = type(store).fresh(spark, "llm-tests")
    assert mixing.keep_mixture(fresh, docs.limit(0)).count() == 0


def test_mixture_weighs_by_given_tokens(make_docs, store):
    docs = make_docs([(i, "word", "en", "ab"[i % 2]) for i in range(4000)])
    tokens = F.when(F.col("source") == "a", 9).otherwise(1)
    got = mixing.draw_mixture(store, docs, {"source": F.col("source")}, keep=0.1, power=0.0, tokens=tokens).collect()
    chance = {r["source"]: r["chance"] for r in got}
    assert 9 * chance["a"] == pytest.approx(chance["b"]) == pytest.approx(0.5)


@pytest.mark.parametrize("hot", [0, 300])
def test_shards_are_even_and_keep_copies_together(make_docs, store, hot):
    rows = [(i, f"text {i // 3 if i < 300 else i}") for i in range(900)] + [(1000 + i, "hot") for i in range(hot)]
    rows += [(2000, None), (2001, ""), (2001, "")]
    got = sharding.deal_documents(store, make_docs(rows), shards=5).collect()
    assert len(got) == len(rows)
    slots, groups = defaultdict(list), defaultdict(set)
    for row in got:
        slots[row["shard"]].append(row["slot"])
        groups[row["text_crc32"]].add(row["shard"])
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(g) > 1 for g in groups.values()) <= 10
    assert sharding.deal_documents(type(store)(store.spark, store.run_dir + "-e"), make_docs(rows).limit(0)).count() == 0


def split_groups(got):
    """How many groups of equal texts lie in more than one shard."""
    groups = defaultdict(set)
    for row in got:
        groups[row["text_crc32"]].add(row["shard"])
    return sum(len(g) > 1 for g in groups.values())


def test_groups_that_fit_a_shard_stay_whole(make_docs, store):
    sizes = [20, *[50] * 5, 62]  # of 1000 rows; a shard holds 62 or 63
    texts = [f"group {g}" for g, n in enumerate(sizes) for _ in range(n)]
    texts += [f"single {i}" for i in range(1000 - len(texts))]
    assert split_groups(sharding.deal_documents(store, make_docs(enumerate(texts))).collect()) == 0


def test_groups_refused_by_a_full_shard_find_another(make_docs, store):
    texts = ["hot"] * 3200 + [f"group {i // 20}" for i in range(6000)] + [f"single {i}" for i in range(400)]
    got = sharding.deal_documents(store, make_docs(enumerate(texts))).collect()
    assert len(got) == len(texts) and set(Counter(r["shard"] for r in got).values()) == {600}
    assert split_groups(got) == 1  # only the one that no shard could hold


def test_vectors_match_all_pairs(spark, store):
    rng = random.Random(9)
    rows = []
    for i in range(400):
        centre = random.Random(i % 25)
        vector = [centre.gauss(0, 1) + rng.gauss(0, 0.08) for _ in range(8)]
        rows.append((i, vector, i % 2 if i % 11 else None))
    rows += [(500 + i, rows[1][1], 1) for i in range(20)]  # exact copies
    rows += [(600, None, 1), (601, [0.0] * 8, 1), (602, [1.0, None] * 4, 1), (603, [math.nan] + [1.0] * 7, 1),
             (604, [math.inf] * 8, 1), (605, [], 1), (606, [1.0, 2.0], 1), (607, [2.0, 4.0], 1)]
    good = [r for r in rows if r[2] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1])
            and any(r[1])]
    links, group = Counter(), {r[0]: r[0] for r in rows}
    for i, (a, u, label) in enumerate(good):
        for b, v, other in good[:i]:
            if label == other and len(u) == len(v) and sum(x * y for x, y in zip(u, v)) >= 0.98 * math.hypot(*u) * math.hypot(*v):
                links[a] += 1
                links[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = grid_join.near_vectors(store, vectors, block=7).collect()
    assert sorted((r["id"], r["n_links"], r["component_id"], r["kept"]) for r in got) == [
        (r[0], links[r[0]], group[r[0]], group[r[0]] == r[0]) for r in sorted(rows, key=lambda r: r[0])]
    fresh = type(store).fresh(spark, "llm-tests")
    assert grid_join.near_vectors(fresh, vectors.limit(0)).count() == 0
