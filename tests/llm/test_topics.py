"""Topics learned from documents that the tests make up."""

import random
from collections import Counter, defaultdict

from immunage.llm.topics import NO_WORDS, with_topics, with_word_counts
from tests.llm.conftest import ODD_TEXTS

SUBJECTS = {("en", "food"): "bread butter cheese apple soup kitchen", ("en", "sea"): "ship harbour wave sailor anchor storm",
            ("de", "food"): "Brot Käse Apfel Suppe Küche Teller", ("de", "sea"): "Schiff Hafen Welle Matrose Anker Sturm"}
COMMON = {"en": "with this from have they which would there", "de": "nicht eine auch sich werden haben einem dieser"}


def test_topics_follow_subjects_and_not_languages(make_docs, store):
    rng, rows, subject = random.Random(4), [], {}
    for i in range(400):
        subject[i] = lang, _ = rng.choice(list(SUBJECTS))
        words = rng.choices(SUBJECTS[subject[i]].split(), k=40) + rng.choices(COMMON[lang].split(), k=60)
        rows.append((i, " ".join(rng.sample(words, 100)), lang))
    found = defaultdict(Counter)
    for row in with_topics(store, with_word_counts(make_docs(rows)), topics=4).collect():
        found[row["topic"]][subject[row["doc_id"]]] += 1
    assert len(found) == 4 and all(max(c.values()) == sum(c.values()) for c in found.values())


def test_topics_of_odd_and_empty_tables(make_docs, spark, store):
    docs = make_docs([*ODD_TEXTS, (30, "some words", None, None)]).withColumnRenamed("node", "topic_mean")
    rows = with_topics(store, with_word_counts(docs), "subject").collect()
    assert len(rows) == len(ODD_TEXTS) + 1 and rows[0].__fields__ == [*docs.columns, "word_counts", "subject"]
    assert {r["doc_id"] for r in rows if r["subject"] == NO_WORDS} == {1, 2, 3, None}
    assert len({r["subject"] for r in rows if r["doc_id"] in (4, 5)}) == 1
    for none in (docs.limit(0), make_docs([(1, None), (2, "7")])):
        rows = with_topics(type(store).fresh(spark, "llm-tests"), with_word_counts(none)).collect()
        assert len(rows) == none.count() and all(r["topic"] == NO_WORDS for r in rows)
