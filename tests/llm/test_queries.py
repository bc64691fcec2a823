"""The corpus jobs and the pipeline as they are applied to a folder of tables."""

import random
import re
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pytest

import corpus_pipeline
from immunage.llm import bpe, queries
from immunage.llm.common import in_small_batches

WORDS = {"en": "the house of a good friend with water and more".split(), "de": "das haus von einem guten freund mit wasser und mehr".split()}
LONG = {"long", "bigint"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents in two languages, a third with a rude word, with copies, near-copies, a password and odd rows."""
    rng, rows = random.Random(3), []
    for i in range(300):
        lang = ("en", "de")[i % 2]
        words = rng.choices(WORDS[lang], k=60) + [f"x{rng.randrange(10 ** 6):06}" for _ in range(20)]
        if i % 3 == 0:
            words[10:12] = ["grumbold", "grumbold"]
        rows.append((i, " ".join(words), lang, f"s{i % 4}", 7))
    rows += [(1000 + i, f" {rows[1][1]}\n"[i % 2:], "de", "s1", 7) for i in range(6)]  # copies but for white space
    story = " ".join(f"{w}{rng.randrange(99)}" for w in rng.choices(WORDS["en"], k=3000))
    rows += [(2000, story, "en", "s2", 7), (2001, story + " end", "en", "s2", 7), (3000, None, None, None, None), (3001, "", "en", "s0", 0),
             (3002, "é password = hunter2hunter2 and 0123456789abcdef0123, token: abcdefghijklmnop", "en", "s0", 9)]
    path = str(tmp_path_factory.mktemp("corpus"))
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(i, 1, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, rows[5][1]), (2, None)], "item_id long, text string"),
              "embeddings": ([(i, [1.0, float(i // 2)], 1) for i in range(8)], "vec_id long, embedding array<double>, label int")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path, {r[0]: r[1] or "" for r in rows}


def result(spark, job, folder, kinds):
    df = job(spark, folder)
    assert {name: kind for name, kind in df.dtypes if name in kinds} == kinds
    rows = [r.asDict() for r in df.collect()]
    return {r[df.columns[0]]: r for r in rows}, rows


def digest(text):
    return sha256(text.encode()).hexdigest()


def fold(doc_id, folds):
    return crc32(str(doc_id).encode()) % folds


def test_exact_copies(spark, folder):
    path, texts = folder
    got, rows = result(spark, queries.exact_copy_groups, path, {"keep_id": "bigint", "group_size": "bigint", "kept": "boolean"})
    assert len(rows) == len(texts)
    assert all(r["text_sha256"] == digest(re.sub(r"[\x20\x09-\x0D]", "", texts[i])) for i, r in got.items())
    assert {got[i]["keep_id"] for i in (1, 1000, 1001)} == {1000} and got[1]["group_size"] == 7 and got[1000]["kept"]
    assert got[3000]["keep_id"] == 3000 and got[3001]["keep_id"] == 3000


def test_languages(spark, folder):
    path, texts = folder
    got, _ = result(spark, queries.document_languages, path, {"held_out": "boolean", "lang_pred": "string", "score": "double"})
    assert all(r["held_out"] == (fold(i, 4) == 2) for i, r in got.items()) and len(got) == len(texts)
    assert all(got[i]["lang_pred"] == ("en", "de")[i % 2] for i in range(300)) and got[3000]["lang_pred"] == "und"


def test_near_copies(spark, folder):
    path, texts = folder
    got, _ = result(spark, queries.near_copy_groups, path, {"fingerprint": "string", "component_id": "bigint"})
    assert len(got) == len(texts) and got[1001]["component_id"] == 1 and got[3000]["fingerprint"] == "0" * 16
    assert got[3001]["component_id"] == got[3000]["component_id"] == 3000


def test_toxicity(spark, folder):
    path, texts = folder
    got, _ = result(spark, queries.document_toxicity, path, {"held_out": "boolean", "score": "double", "predicted": "int"})
    assert all(r["held_out"] == (fold(i, 5) == 0) and 0 <= r["score"] <= 1 for i, r in got.items()) and len(got) == len(texts)
    assert all(got[i]["predicted"] == (i % 3 == 0) for i in range(300))


def test_secrets(spark, folder):
    path, texts = folder
    got, _ = result(spark, queries.document_secrets, path, dict.fromkeys(("n_assign", "n_access", "n_hex"), "bigint"))
    row, text = got[3002], texts[3002]
    spans = [("assign", text.index("password"), text.index(" and")), ("hex", text.index("0123"), text.index(", token")),
             ("assign", text.index("token"), len(text))]
    assert row["spans"] == ",".join(f"{k}:{a}:{b}" for k, a, b in spans) and row["base_sha256"] == digest(row["spans"])
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (2, 0, 1) and got[3000]["base_sha256"] == digest("")


def test_shards_vectors_and_pseudonyms(spark, folder):
    path, texts = folder
    got, _ = result(spark, queries.document_shards, path, {"size": "bigint", "text_crc32": "bigint", "shard": "int", "slot": "bigint", "grown_shard": "int"})
    assert all((r["size"], r["text_crc32"], r["law"]) == (len(texts[i].encode()) + 1, crc32(texts[i].encode()), "rows") for i, r in got.items())
    slots = sorted((r["shard"], r["slot"]) for r in got.values())
    sizes = [sum(s == k for s, _ in slots) for k in range(16)]
    assert slots == [(k, n) for k in range(16) for n in range(sizes[k])] and max(sizes) - min(sizes) <= 1
    vectors, _ = result(spark, queries.near_vector_groups, path, {"n_links": "bigint", "component_id": "bigint", "kept": "boolean"})
    assert [vectors[i]["component_id"] for i in range(4)] == [0, 0, 2, 2]
    hidden, _ = result(spark, queries.pseudonymised_documents, path, {"text": "string"})
    assert {i: r["text"] or "" for i, r in hidden.items()} == texts  # none holds personal data


def test_resampling_and_mixture(spark, folder):
    path, texts = folder
    kinds = dict.fromkeys(("n_features", "weight", "score", "rank"), "bigint")
    got, _ = result(spark, queries.benchmark_like_documents, path, kinds)
    assert len(got) == len(texts) and sorted(r["rank"] for r in got.values() if r["rank"]) == list(range(1, 16))
    assert got[5]["rank"]  # the benchmark holds its text
    mixed, _ = result(spark, queries.balanced_mixture, path, {"chance": "double", "drawn": "boolean"})
    assert len(mixed) == len(texts) and 0.4 < sum(r["drawn"] for r in mixed.values()) / len(texts) < 0.95


def test_pipeline_turns_few_texts_at_once_into_tokens(spark, monkeypatch):
    setting, given = "spark.sql.execution.arrow.maxRecordsPerBatch", {}
    before = spark.conf.get(setting)
    docs = spark.range(1200).coalesce(1).selectExpr("id as doc_id", "'a' as source", "'en' as lang", "concat('text ', id) as text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    for name in ("with_tokens", "decode_ids"):
        def noted(session, rows, name=name, real=getattr(bpe, name)):
            given[name] = [r["rows"] for r in rows.select("doc_id").mapInArrow(sizes, "rows long").collect()]
            return real(session, rows)
        monkeypatch.setattr(bpe, name, noted)
    got = corpus_pipeline.tokenised(spark, docs, "").collect()
    assert len(got) == 1200 and all(r["exact"] for r in got)
    assert all(sum(rows) == 1200 and max(rows) <= 500 for rows in given.values()) and len(given) == 2
    assert spark.conf.get(setting) == before and in_small_batches(docs).dtypes == docs.dtypes
