"""Toxicity scores from two class-conditional Kneser-Ney models.

One model learns the bytes of texts labelled toxic, the other those of ordinary
texts.  Their longer n-grams have counts of their own; shorter ones share one
backoff distribution, in which an n-gram counts by the number of different
bytes it follows.  So an expression that neither class has seen often is about
as likely in both, and a stem seen in one class counts in all its forms.

The models are compared word by word.  The mean over the text (its
length-normalised likelihood ratio), the evidence of single words and the
length go into a logistic curve, which is fitted to labelled texts that the
n-gram models didn't count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.byte_ngrams import (Automaton, build_automaton, normalise, prefixes,
                                       sum_by_key, traverse, windows)
from orderlens.llm.hashing import chunks

ORDER = 5
SHARED_ORDERS = 2
LEAST_CONTEXT = 5
DISCOUNT = 0.75
MAX_LABELLED = 20_000
THRESHOLD = 0.7
CHUNK_BYTES = 1 << 21
#: Texts whose words are made ready together.
TEXTS_AT_ONCE = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """The automaton's ``weights`` hold log-likelihood ratios; without one, every text scores ``prior``.

    It is broadcast, so that a worker keeps one copy for all its tasks.
    """

    automaton: Broadcast[Automaton] | None
    centre: np.ndarray
    slope: np.ndarray
    prior: float


def evidence(texts: pd.Series, automaton: Automaton) -> np.ndarray:
    """Mean word ratio, sum of strong word ratios, log length and strongest word of each text."""
    found = np.zeros((len(texts), 4))
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        part = slice(first, first + TEXTS_AT_ONCE)
        found[part] = portion_evidence([normalise(t) for t in texts.iloc[part]], automaton)
    return found


def portion_evidence(texts: list[bytes], automaton: Automaton) -> np.ndarray:
    found = np.zeros((len(texts), 4))
    for part in chunks(texts, CHUNK_BYTES):
        block = texts[part]
        lengths = np.array([len(t) + 1 for t in block])
        data = np.frombuffer(b"\0".join(block) + b"\0", np.uint8)
        ratio = automaton.weights[traverse(data, lengths, automaton)]
        ends = np.flatnonzero((data == 32) | (data == 0))
        starts = np.concatenate([[0], ends[:-1] + 1])
        words = np.add.reduceat(ratio, starts, dtype=float)
        first = np.searchsorted(starts, np.cumsum(lengths) - lengths)
        count = np.diff(first, append=len(starts))
        found[part] = np.stack([
            np.add.reduceat(words, first) / count,
            np.add.reduceat(np.clip(words - 2, 0, 4), first),
            np.log(count),
            np.maximum.reduceat(words, first),
        ], axis=1)
    return found


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed n-grams of each batch's (text, toxic) rows with their count in either class."""
    for batch in batches:
        texts = [normalise(t) for t in batch.column("text").to_pylist()]
        toxic = np.array(batch.column("toxic").to_pylist(), bool)
        for part in chunks(texts, CHUNK_BYTES):
            block = np.array(texts[part], object)
            grams = [windows(list(block[toxic[part] == label]), ORDER) for label in (False, True)]
            keys, at = np.unique(np.concatenate(grams), return_inverse=True)
            split = len(grams[0])
            yield pa.RecordBatch.from_pydict({
                "gram": keys.astype(np.int64),
                "ordinary": np.bincount(at[:split], minlength=len(keys)),
                "toxic": np.bincount(at[split:], minlength=len(keys))})


def class_models(keys: np.ndarray, counts: np.ndarray) -> Automaton:
    """Compile both classes' models and keep the difference of their log-probabilities."""
    grams = []
    for length in range(1, ORDER + 1):
        short, inside = prefixes(keys, ORDER, length)
        grams.append(sum_by_key(short[inside], counts[inside]))
    for k in range(SHARED_ORDERS):
        tails, followed = np.unique(grams[k + 1][0] & np.uint64((1 << (8 * (k + 1))) - 1),
                                    return_counts=True)
        at = np.minimum(np.searchsorted(tails, grams[k][0]), len(tails) - 1)
        different = np.where(tails[at] == grams[k][0], followed[at], 1)
        grams[k] = (grams[k][0], np.stack([different, different], axis=1))
    models = build_automaton(grams, LEAST_CONTEXT, DISCOUNT)
    return replace(models, weights=models.weights[1] - models.weights[0])


def fit_curve(features: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression by Newton's method with a small ridge; centre and slopes, intercept last."""
    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-6
    x = np.column_stack([(features - centre) / scale, np.ones(len(features))])
    slope = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ slope, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(slope))
        slope = slope + np.linalg.solve(curvature, x.T @ (toxic - p) - 0.05 * slope)
    return centre, np.append(slope[:-1] / scale, slope[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame,
                 max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts of ``documents`` (doc_id, text).

    Labels that are null are left out.  With more than ``max_labelled`` labels,
    about that many are chosen by a hash of doc_id, which bounds what is
    broadcast and the n-gram table that reaches the driver.  Without labels of
    both classes the model gives every text the share of toxic labels, or 0.5.
    """
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    total, toxic = labels.agg(F.count("*"), F.sum("toxic")).first()
    prior = toxic / total if total else 0.5
    constant = ToxicityModel(None, np.zeros(0), np.zeros(0), float(prior))
    if prior in (0, 1) or not total:
        return constant
    share = int(min(1.0, max_labelled / total) * (1 << 30))
    chosen = (labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < share)
              .withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4)) == 0))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    grams = (rows.where("NOT held").select("text", "toxic")
             .mapInArrow(count_grams, "gram long, ordinary long, toxic long")
             .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
             .toPandas().sort_values("gram"))
    if not len(grams):
        return constant
    automaton = documents.sparkSession.sparkContext.broadcast(class_models(
        grams["gram"].to_numpy().astype(np.uint64), grams[["ordinary", "toxic"]].to_numpy()))

    @F.pandas_udf("array<double>")
    def measured(text: pd.Series) -> pd.Series:
        return pd.Series(list(evidence(text, automaton.value)))

    held = rows.where("held").select("toxic", measured("text").alias("features")).toPandas()
    if not len(held):
        return constant
    centre, slope = fit_curve(np.array(held["features"].tolist()), held["toxic"].to_numpy())
    return ToxicityModel(automaton, centre, slope, float(prior))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """A column with each text's chance of being toxic, 0 to 1; null is read as an empty text."""
    if model.automaton is None:
        return F.lit(model.prior)
    automaton, centre, slope = model.automaton, model.centre, model.slope

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        features = evidence(texts, automaton.value) - centre
        height = features @ slope[:-1] + slope[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(height, -30, 30))))

    return score(text)
