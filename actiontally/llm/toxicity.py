"""Toxicity scores learned from confirmed examples and unlabelled text.

The classifier never sees a document marked harmless. It is fitted to
confirmed toxic documents and to a sample of all text, in which the share of
toxic documents (the class prior) is known. The risk of calling harmless text
toxic is estimated as the risk over all text less the prior's share of the
risk over confirmed examples. That difference cannot be negative in truth, so
whenever the estimate falls below zero the model is overfitting and the step
is reversed (the non-negative estimator for positive and unlabelled data).
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiontally.llm.tables import read, stored

# Bounds of the training sample, in documents; scoring covers every document.
MAX_CONFIRMED = 6_000
MAX_UNLABELLED = 18_000
# Words and word beginnings the model weighs.
MAX_FEATURES = 4_096
STEM_CHARS = 4
MIN_SUPPORT = 3
FOLDS = 5
ACCEPT_BELOW = 0.5

_WORD = re.compile(r"[^\W\d_]+")


def features_of(text: str | None) -> set[str]:
    """The distinct lower-case words of a text and, marked with ``-``, their beginnings."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:STEM_CHARS] + "-" for w in words if len(w) > STEM_CHARS}


def held_out(doc_id: Column) -> Column:
    """One of ``FOLDS`` parts of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit(confirmed: list[np.ndarray], unlabelled: list[np.ndarray], n_features: int, prior: float, steps: int = 400):
    """Weights and bias of a logistic model from the feature numbers of two sets of documents."""
    rows = confirmed + unlabelled
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate(rows).astype(np.int64)
    known = np.arange(len(rows)) < len(confirmed)
    w, velocity, scale = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        margin = w[-1] + np.bincount(row, w[column], len(rows))
        toxic = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_harmless = np.logaddexp(0, margin)  # logistic loss of calling the row harmless
        negative_risk = as_harmless[~known].mean() - prior * as_harmless[known].mean()
        of_harmless = np.where(known, -prior * toxic / len(confirmed), toxic / len(unlabelled))
        if negative_risk >= 0:
            slope = of_harmless + np.where(known, prior * (toxic - 1) / len(confirmed), 0)
        else:
            slope = -of_harmless
        gradient = np.append(np.bincount(column, slope[row], n_features), slope.sum()) + 1e-5 * w
        velocity = 0.9 * velocity + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        w -= 0.1 * (velocity / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return w[:-1], w[-1]


def _sampled(frame: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows of ``frame(doc_id)``, always the same ones; all rows if there are no more."""
    rows = max(1, frame.count())
    return frame.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(rows)) < most)


def train(docs: DataFrame, labels: DataFrame) -> dict:
    """Fit the model to ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Rows of the held-out part are not used. Returns the weight of each
    feature, and the bias under the key ``""``. Without a confirmed example
    every score is 0; where every label says toxic, the prior is held at 0.99.
    """
    marked = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    toxic, known = marked.agg(F.count_if(F.col("toxic") == 1), F.count(F.lit(1))).first()
    if not toxic:
        return {"": -np.inf}
    prior = min(toxic / known, 0.99)
    open_docs = docs.select("doc_id", "text").where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    chosen = _sampled(marked.where("toxic = 1").select("doc_id").distinct(), MAX_CONFIRMED)
    # At most about MAX_CONFIRMED keys, so that this side can always be broadcast.
    confirmed = open_docs.join(F.broadcast(chosen), "doc_id").select(F.lit(True).alias("confirmed"), "text")
    unlabelled = _sampled(open_docs, MAX_UNLABELLED).select(F.lit(False).alias("confirmed"), "text")
    sample = stored(confirmed.union(unlabelled), "toxicity-sample").repartition(8)

    def count(batches):
        for batch in batches:
            found = batch["text"].map(features_of)
            sides = [pd.Series([f for s in found[batch["confirmed"] == side] for f in s], dtype=str) for side in (True, False)]
            counts = pd.concat([s.value_counts() for s in sides], axis=1, keys=["sure", "all_text"]).fillna(0)
            yield counts.rename_axis("feature").reset_index().astype({"sure": "int64", "all_text": "int64"})

    size = sample.groupBy("confirmed").count().collect()
    n_sure = sum(r["count"] for r in size if r.confirmed)
    n_all = max(1, sum(r["count"] for r in size if not r.confirmed))
    if not n_sure:
        return {"": -np.inf}
    # How much more often a feature occurs in toxic text, in standard errors.
    sure, everywhere = F.col("sure") / n_sure, (F.col("all_text") + 1) / n_all
    vocabulary = [
        r.feature
        for r in sample.mapInPandas(count, "feature string, sure long, all_text long")
        .groupBy("feature")
        .agg(F.sum("sure").alias("sure"), F.sum("all_text").alias("all_text"))
        .where(F.col("sure") >= MIN_SUPPORT)
        .orderBy(F.desc((sure - everywhere) / F.sqrt(everywhere)), "feature")
        .limit(MAX_FEATURES)
        .collect()
    ]
    number = {f: i for i, f in enumerate(vocabulary)}

    def encode(batches):
        for batch in batches:
            found = [sorted(number[f] for f in features_of(t) & number.keys()) for t in batch["text"]]
            yield pd.DataFrame({"confirmed": batch["confirmed"], "found": found})

    rows = sample.mapInPandas(encode, "confirmed boolean, found array<int>").toPandas()
    rows = rows.assign(found=rows["found"].map(np.asarray))
    weights, bias = fit(
        list(rows.loc[rows["confirmed"], "found"]), list(rows.loc[~rows["confirmed"], "found"]), len(vocabulary), prior
    )
    return {"": float(bias)} | dict(zip(vocabulary, weights.tolist()))


def toxicity(text: Column, model: dict) -> Column:
    """The probability, by ``model``, that each text is toxic. A null text counts as empty."""
    weights = {f: w for f, w in model.items() if f}
    bias = model[""]

    @F.pandas_udf("double")
    def of_batch(texts: pd.Series) -> pd.Series:
        known = weights.keys()
        margins = [bias + sum(weights[f] for f in sorted(features_of(t) & known)) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, float), -700, 700))))

    return of_batch(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text)``.

    Only the text enters a score. A null ``doc_id`` is never held out and
    never learned from; several labels of one document count as toxic if any is.
    """
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from the folder's ``labels``."""
    return score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def drop_toxic(docs: DataFrame, labels: DataFrame, accept_below: float = ACCEPT_BELOW) -> DataFrame:
    """``docs``, with all columns, without the rows scored ``accept_below`` or higher."""
    return docs.where(toxicity(F.col("text"), train(docs, labels)) < accept_below)
