"""Held-out accuracy of the toxicity chain on invented words; some stand for abuse."""

import random

from hirelens.llm import toxicity

SCHEMA = "doc_id long, text string, rejected string, text_ string"


def corpus(n, seed):
    r = random.Random(seed)
    plain = ["".join(r.choices(["ka", "lo", "mi", "tes", "ru"], k=r.choice([2, 3]))) for _ in range(300)]
    bad = ["grumbo", "snarfle"]
    rows, toxic = [], []
    for i in range(n):
        words = r.choices(plain, k=r.choice([5, 50, 300]))
        toxic.append(int(i % 5 == 0))
        if toxic[-1]:
            for at in r.sample(range(len(words)), max(2, len(words) // 20)):
                words[at] = r.choice(bad) + r.choice(["", "s", "ka", "lomi"])
        rows.append((i, " ".join(words), "x", "y"))
    return rows, toxic


def test_held_out_accuracy(spark):
    rows, toxic = corpus(1000, 2)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, toxic[i]) for i in range(500)] + [(None, 1), (3, None), (10**6, 1)], "doc_id long, toxic int")
    chain = toxicity.train(docs, labels)
    scores = {r.doc_id: r for r in toxicity.score(docs, chain).collect()}
    assert len(scores) == 1000
    wrong = [i for i in range(500, 1000) if scores[i].rejected != bool(toxic[i])]
    assert len(wrong) <= 5
    assert all(0 <= p <= 1 for r in scores.values() for p in r[1:4])
    stay = toxicity.drop_toxic(docs, labels)
    assert stay.schema == docs.schema
    assert {r.doc_id for r in stay.collect()} == {i for i, r in scores.items() if not r.rejected}


def test_without_labels_everything_is_clean(spark):
    docs = spark.createDataFrame([(1, None, "", ""), (None, "", "", ""), (3, "grumbo", "", "")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == 3
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0
