"""Exact and near de-duplication against plain Python over the same rows."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from immunage.llm import exact_dedup, simhash
from immunage.llm.components import connected_components, spanning_links
from immunage.sources.stages import StageStore
from tests.llm.conftest import ODD_TEXTS


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("fanout,rounds", [(2, 4), (16, 2)])
def test_each_text_keeps_its_longest_row(make_docs, store, fanout, rounds):
    rng = random.Random(3)
    rows = ODD_TEXTS + [(100 + i, " ".join("ab"[rng.randrange(2)] for _ in range(rng.randrange(4)))) for i in range(200)]
    got = exact_dedup.exact_copies(store, make_docs(rows), fanout=fanout, rounds=rounds).collect()
    assert len(got) == len(rows)
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(plain(text), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    digests = {hashlib.sha256(text.encode()).hexdigest(): members for text, members in groups.items()}
    for row in got:
        members = digests[row["text_sha256"]]
        assert (row["keep_id"], row["group_size"]) == (min(members)[3], len(members))
        assert row["kept"] == (row["id"] == row["keep_id"])


def test_dropping_copies_keeps_one_row_and_all_columns(make_docs, store):
    docs = make_docs(ODD_TEXTS)
    kept = exact_dedup.drop_copies(store, docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect())[:2] == [(0, "no id"), (3, " \n")]
    assert kept.count() == len({plain(t) for _, t in ODD_TEXTS})


def test_empty_tables_stay_empty(make_docs, spark, store):
    docs = make_docs(ODD_TEXTS).limit(0)
    assert exact_dedup.exact_copies(store, docs).count() == 0
    assert simhash.near_copies(store, docs).count() == 0
    assert simhash.drop_near_copies(type(store).fresh(spark, "llm-tests"), docs).count() == 0


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(make_docs, store):
    rng = random.Random(5)
    base = [" ".join(f"w{rng.randrange(999)}" for _ in range(150)) for _ in range(6)]
    rows = [r for r in ODD_TEXTS if r[0] and r[0] != 7]
    for i in range(120):
        words = base[i % 6].split()
        words[rng.randrange(150)] = "New"
        rows.append((100 + i, " ".join(words)))
    prints = [slow_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(rows, group):
        smallest[g] = min(doc_id, smallest.get(g, doc_id))
    expected = sorted((r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, group))
    got = simhash.near_copies(store, make_docs(rows)).collect()
    assert sorted((r["id"], r["fingerprint"], r["component_id"]) for r in got) == expected


def test_masks_cover_every_choice_of_bits():
    masks = [m & (1 << 64) - 1 for m in simhash.covering_masks(3)]
    rng = random.Random(1)
    for _ in range(3000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not m & bits for m in masks)
    assert all(20 <= m.bit_count() <= 44 for m in masks)


def test_large_buckets_are_joined_across_blocks(spark, store):
    values = [(1 << i) - 1 for i in range(40)]  # each differs from the next in one bit
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.fingerprint_links(store, distinct, 3, block=4)
    assert {r["component"] for r in connected_components(store, links).collect()} == {0}


def test_components_of_chains_stars_and_loops(spark, store):
    chain = [(i, i + 1) for i in range(50, 0, -1)]
    links = spark.createDataFrame([*chain, *[(100, 200 + i) for i in range(30)], (7, 7), (300, 300), (None, 4)],
                                  "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(store, links).collect()}
    assert got == {**{i: 1 for i in range(1, 52)}, 100: 100, **{200 + i: 100 for i in range(30)}}


def test_spanning_links_connect_what_is_linked():
    linked = np.zeros((6, 6), bool)
    for a, b in ((0, 3), (3, 5), (1, 2), (0, 5)):
        linked[a, b] = linked[b, a] = True
    found = spanning_links(lambda item, rest: linked[item, rest], 6)
    assert len(found) == 3 and all(linked[a, b] for a, b in found)


def test_texts_stay_where_they_are_when_copies_are_dropped(spark, make_docs):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = exact_dedup.drop_copies(StageStore.fresh(spark, "kept"), make_docs([(i, f"text {i % 7}") for i in range(20)]))
        assert "SortMergeJoin" not in kept._jdf.queryExecution().sparkPlan().toString()
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(7))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
