"""Documents here are made up; nonsense words stand for insults."""

import random

import numpy as np
import pytest

from actiontally.llm.toxicity import drop_toxic, features_of, fit, score_documents

DOCS, LABELS = "doc_id long, text string", "doc_id long, toxic int"


def made_corpus(n=900):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(4))
    docs, labels = [], []
    for i in range(n):
        toxic = i % 6 == 0
        words = [word() for _ in range(rng.randrange(5, 60))]
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Zorkel", "vruxing", "vruxed", "ZORKEL!!"]))
        docs.append((i, " ".join(words)))
        if rng.random() < 0.5:
            labels.append((i, int(toxic)))
    return docs, labels


def test_held_out_documents_are_told_apart(spark):
    docs, labels = made_corpus()
    scored = score_documents(
        spark.createDataFrame([*docs, (None, None), (5000, "")], DOCS), spark.createDataFrame([*labels, (1, None), (None, 1)], LABELS)
    ).collect()
    unseen = [r for r in scored if r.held_out and r.doc_id < 5000]
    right = sum(r.predicted == (r.doc_id % 6 == 0) for r in unseen)
    assert len(scored) == len(docs) + 2 and len(unseen) > 100
    assert right >= 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)


def test_all_columns_and_clean_documents_stay(spark):
    docs, labels = made_corpus(600)
    table = spark.createDataFrame([(*d, "s", 0.5) for d in docs], DOCS + ", toxic string, score double")
    kept = drop_toxic(table, spark.createDataFrame(labels, LABELS))
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == table.columns
    assert len(ids & {i for i, _ in docs if i % 6}) >= 0.99 * 500 and len(ids & set(range(0, 600, 6))) <= 3


def test_without_confirmed_examples_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "any"), (2, None)], DOCS)
    scored = score_documents(docs, spark.createDataFrame([], LABELS)).collect()
    assert all(r.score < 1e-100 for r in scored) and len(scored) == 2
    assert score_documents(spark.createDataFrame([], DOCS), spark.createDataFrame([(1, 1)], LABELS)).collect() == []


def test_fit_learns_the_features_of_confirmed_rows():
    confirmed = [np.array([0, 2])] * 20
    unlabelled = [np.array([1, 2])] * 180 + [np.array([0, 2])] * 20
    weights, bias = fit(confirmed, unlabelled, 3, 0.1)
    score = lambda row: 1 / (1 + np.exp(-(weights[row].sum() + bias)))
    assert score(np.array([0, 2])) > 0.5 > score(np.array([1, 2]))


@pytest.mark.parametrize("text, found", [(None, set()), ("It's ÜBLES", {"it", "s", "übles", "üble-"})])
def test_features(text, found):
    assert features_of(text) == found
