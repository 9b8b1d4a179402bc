"""Toxicity scores from class-conditional Kneser-Ney models."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import stored

BUCKETS = 1 << 20
# A count loses this many of its own standard errors.
DISCOUNT = 1.5
BACKOFF = 0.5
# Texts that must share a word before a discount leaves anything of its count.
LEAST = 3
# Words of a passage; a text is as toxic as its most toxic passage.
PASSAGE = 3
_WORD = re.compile(r"[^\W\d_]+")


def _buckets(text: str | None) -> np.ndarray:
    """Hash buckets of the words of a text in order, letter case aside."""
    found = _WORD.findall((text or "").lower())
    return np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in found), np.int64, len(found)) % BUCKETS


def _discounted(counts: np.ndarray) -> np.ndarray:
    return np.maximum(counts - DISCOUNT * np.sqrt(np.maximum(counts, 0)), 0)


def word_counts(labelled: DataFrame) -> DataFrame:
    """Number of toxic and of ordinary texts that hold each word bucket.

    Counting texts rather than uses is the continuation count of Kneser-Ney:
    a word repeated over and over in one text has been seen in one context.
    The table has ``BUCKETS`` rows at most, whatever the corpus holds.
    """
    def count(frames):
        for frame in frames:
            toxic = np.zeros(BUCKETS, np.int32)
            every = np.zeros(BUCKETS, np.int32)
            for text, label in zip(frame["text"], frame["toxic"]):
                at = np.unique(_buckets(text))
                every[at] += 1
                toxic[at] += int(label == 1)
            at = np.flatnonzero(every)
            yield pd.DataFrame({"bucket": at, "toxic": toxic[at], "ordinary": (every - toxic)[at]})

    schema = "bucket long, toxic long, ordinary long"
    return labelled.select("text", "toxic").mapInPandas(count, schema).groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


@dataclass
class ToxicityModel:
    """Word counts of both classes, and the line that turns a log-ratio into a probability."""

    toxic: np.ndarray
    ordinary: np.ndarray
    total: float
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self):
        self.masses = [max(_discounted(c).sum(), 1.0) for c in (self.toxic, self.ordinary)]

    def ratios(self, at: np.ndarray, label: int | None = None) -> np.ndarray:
        """Log-likelihood ratio of words, toxic against ordinary.

        Each class discounts its counts and gives the mass to the counts that
        both share, so a word too rare to tell has a ratio of 0.  With a
        ``label``, the words' own text is taken out of its class first.
        """
        toxic = self.toxic[at] - (label == 1)
        ordinary = self.ordinary[at] - (label == 0)
        shared = BACKOFF * np.maximum(toxic + ordinary + 0.5, 0.5) / self.total
        own = [(1 - BACKOFF) * _discounted(c) / m for c, m in zip((toxic, ordinary), self.masses)]
        return np.log(own[0] + shared) - np.log(own[1] + shared)


def passage_ratio(ratios: np.ndarray) -> float:
    """The highest log-likelihood ratio of a passage, normalised by its length.

    A few insults are thus found in a text of any length.  A text without words gives 0.
    """
    if not len(ratios):
        return 0.0
    width = min(PASSAGE, len(ratios))
    sums = np.concatenate([[0.0], np.cumsum(ratios, dtype=np.float64)])
    return float((sums[width:] - sums[:-width]).max() / width)


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one value, lightly held to 0."""
    features = np.column_stack([x, np.ones_like(x)])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (y - p) - 1e-2 * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        weights += np.linalg.solve(curve, slope)
    return float(weights[0]), float(weights[1])


def fit_toxicity(labelled: DataFrame, calibration_rows: int = 20_000) -> ToxicityModel:
    """Fit the model to texts labelled ``toxic`` 0 or 1.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic``; rows without a label
    are left out.  All rows are counted.  The line from log-ratio to
    probability has two parameters and is fitted on about ``calibration_rows``
    rows at most, each scored without its own counts.
    """
    labelled = labelled.where("toxic is not null").select("doc_id", "text", "toxic")
    counts = stored(word_counts(labelled), "word-counts")
    total = counts.agg(F.sum(F.col("toxic") + F.col("ordinary"))).first()[0] or 1
    # Rarer words have a ratio of 0 whatever their counts.
    telling = counts.where((F.col("toxic") >= LEAST) | (F.col("ordinary") >= LEAST)).toPandas()
    columns = [np.bincount(telling["bucket"].astype("int64"), telling[c], BUCKETS).astype(np.float32)
               for c in ("toxic", "ordinary")]
    model = ToxicityModel(*columns, total=float(total))
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def own_ratio(texts: pd.Series, labels: pd.Series) -> pd.Series:
        return pd.Series([passage_ratio(shared.value.ratios(_buckets(t), int(label))) for t, label in zip(texts, labels)],
                         dtype="float64")

    n = labelled.select("toxic").count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, calibration_rows / max(n, 1)) * (1 << 30))
    sample = labelled.where(share).select("toxic", own_ratio("text", "toxic").alias("ratio")).toPandas()
    if sample["toxic"].nunique() == 2:
        model.slope, model.offset = _fit_line(sample["ratio"].to_numpy(), sample["toxic"].to_numpy(dtype=float))
    return model


def toxicity_score(documents: DataFrame, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that the ``text`` is toxic; null and empty texts get a score as well."""
    slope, offset = model.slope, model.offset
    ratios = documents.sparkSession.sparkContext.broadcast(model.ratios(np.arange(BUCKETS)).astype(np.float32))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        highest = np.array([passage_ratio(ratios.value[_buckets(t)]) for t in texts], dtype=np.float64)
        return pd.Series(1 / (1 + np.exp(-np.clip(slope * highest + offset, -30, 30))))

    return score("text")
