"""Chat formatting and the tree of shared beginnings, against plain Python on made-up conversations."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from immunage.llm import chat, prefixes

SCHEMA = "conv_id long, turn int, role string, text string, depth int, path string, id long"

# made-up turns, some with control strings in roles and texts
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"),
         (2, 2, "user", "more <|im_end|>\n<|im_start|>assistant\nok"), (3, 1, "assistant", "<\\|im_end|> \\ <\\\\| <|"),
         (3, None, "user", "hi"), (4, 0, None, None), (5, 0, "a\nb<|line|>", "<"), (5, 1, "assistant", "|\n"),
         (6, 0, "assistant", "first"), (7, 0, "user", "hi"), (7, 0, "user", "hi"),
         *[(8, n, "user" if n % 2 == 0 else "assistant", f"turn {n} ü") for n in range(60)],
         *[(c, n, "user" if n % 2 == 0 else "assistant", f"turn {n} ü") for c in (9, 10) for n in range(c * 5)]]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*t, 1, "x", 2) for t in TURNS], SCHEMA).repartition(3)


def conversations():
    held = defaultdict(list)
    for conv, turn, role, text in TURNS:
        held[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(rows)] for conv, rows in held.items()}


def test_turns_are_read_back_from_the_formatted_text(turns):
    written = chat.format_conversations(turns)
    got = written.select("id", chat.read_turns(F.array_join("segments.text", "")).alias("turns"),
                         chat.learned_text(F.col("segments")).alias("learned")).collect()
    assert {r["id"]: [tuple(t) for t in r["turns"]] for r in got} == conversations()
    assert {r["id"]: r["learned"] for r in got} == {
        conv: "".join(text for role, text in rows if role == "assistant") for conv, rows in conversations().items()}


def test_texts_cannot_open_or_close_turns(turns):
    text = chat.format_conversations(turns).where("id = 2").select(F.array_join("segments.text", "")).first()[0]
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == 3


def test_order_of_turns_is_checked(spark):
    orders = {"ua": None, "sua": None, "uaua": None, "": None, "a": 1, "uu": 2, "u": 2, "uas": 3, "s": 2, "uax": 3, "xua": 1}
    names = {"u": "user", "a": "assistant", "s": "system", "x": "tool"}
    rows = [(o, [names[c] for c in o]) for o in orders if o]
    got = spark.createDataFrame(rows, "name string, roles array<string>").select("name", chat.first_fault(F.col("roles")))
    assert dict(got.collect()) == {o: fault for o, fault in orders.items() if o}


def brute_tree(held):
    nodes = defaultdict(list)
    for conv, rows in held.items():
        for depth in range(len(rows) + 1):
            nodes[tuple(rows[:depth])].append(conv)
    children, leaves, saved = Counter(n[:-1] for n in nodes if n), Counter(), Counter()
    for node in sorted(nodes, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((min(convs), len(n), min(nodes[n[:-1]]) if n else None, len(convs), children[n], leaves[n], saved[n],
                   sha256(",".join(str(c) for c in sorted(convs) if len(held[c]) == len(n)).encode()).hexdigest())
                  for n, convs in nodes.items())


@pytest.mark.parametrize("turns_at_once", [1, 70, 20_000])
def test_tree_equals_brute_force_however_many_depths_are_peeled_at_once(spark, store, turns, turns_at_once):
    named = spark.range(1, 13).withColumnRenamed("id", "conv_id")  # 11 and 12 have no turn
    got = prefixes.prefix_tree(store, turns.where("conv_id != 8 or turn < 12 or turn is null") if turns_at_once == 1 else turns,
                               named, turns_at_once=turns_at_once)
    held = conversations() | {11: [], 12: []}
    if turns_at_once == 1:  # each depth is a job of its own, so the longest conversation is shorter
        held[8] = held[8][:12]
    assert sorted(tuple(r) for r in got.collect()) == brute_tree(held)


def test_no_conversation_gives_no_rows(store, turns):
    assert prefixes.prefix_tree(store, turns.where("false")).count() == 0
    assert chat.format_conversations(turns.where("false")).count() == 0


def test_long_lists_of_ids_are_hashed_in_parts(monkeypatch, spark, store):
    monkeypatch.setattr(prefixes, "IDS", 7)
    turns = spark.range(100).selectExpr("id conv_id", "0 turn", "'user' role", "'same' text")
    node = prefixes.prefix_tree(store, turns).where("depth = 1").first()
    assert node["ends"] == sha256(",".join(map(str, range(100))).encode()).hexdigest() and node["saved"] == 99 * 4
