"""Toxicity scoring with a cumulative-link ordinal regression on words.

Severity has ordered grades: 0 for clean, 1 for toxic, 2 for toxic throughout.  One weight per word
is shared by all grades, and ordered thresholds separate them:
``P(grade >= k) = sigmoid(score - threshold_k)``.  The expected grade is the severity of a text.

Expected grades are low where toxic texts are rare, so the grade from which a text is rejected is
learned too: the least that spares nearly all texts labelled clean.

The model is fitted on a bounded sample of labelled documents.  Spark counts their words and picks
the words that tell the labels apart, so that only a small sparse matrix reaches the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import ship_package

#: Largest number of labelled documents to fit on, and of words with a weight.
SAMPLE_ROWS = 20_000
VOCABULARY = 2_000

#: Least evidence (a log-likelihood ratio) and documents for a word to get a weight.  The bound is
#: high because every word of the sample is tried.
LEAST_EVIDENCE = 16.0
LEAST_DOCUMENTS = 3

#: Expected grade from which a document is rejected at the latest, and the share of the documents
#: labelled clean that a lower one must spare.
REJECT_FROM = 0.3
SPARED_CLEAN = 0.99

TOKEN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class SeverityModel:
    """Word weights and ascending thresholds of a cumulative-link model, and where it rejects."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]
    reject_from: float = REJECT_FROM

    def severity(self, text: str) -> float:
        """Expected grade of a text, between 0 and the number of thresholds."""
        counts: dict[str, int] = {}
        for word in re.findall(r"[^\W_]+", text.lower()):
            if word in self.weights:
                counts[word] = counts.get(word, 0) + 1
        score = sum(self.weights[w] * feature(n) for w, n in counts.items())
        return float(expected_grade(score, self.thresholds))


def feature(count):
    """A word's feature: its first occurrence matters most."""
    return np.log2(1 + count)


def expected_grade(score, thresholds):
    """Expected grade at a score, or at each of an array of scores."""
    return sum(1 / (1 + np.exp(np.clip(t - score, -30, 30))) for t in thresholds)


def rejection_grade(clean: np.ndarray, floor: float) -> float:
    """The grade from which to reject, given those of clean texts and of a text without telling words."""
    spared = max(float(np.quantile(clean, SPARED_CLEAN, method="higher")), floor)
    # Sums of the same weights may differ in their last digits.
    return min(REJECT_FROM, spared + 1e-6)


def sample_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Word counts of the sampled labelled documents: ``id``, ``toxic``, ``word``, ``count``.

    Labels that are null or contradict each other do not count.
    """
    known = labels.where("toxic is not null and id is not null").groupBy("id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most")
    sample = (known.drop("most").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TOKEN), F.lit(0)))
    return (docs.join(F.broadcast(sample), "id").select("id", "toxic", words.alias("word"))
            .groupBy("id", "toxic", "word").count())


def telling_words(words: DataFrame, clean: int, toxic: int) -> DataFrame:
    """The words more frequent in toxic documents whose presence says most about the label."""
    seen = words.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("t"),
                                     F.count_if(F.col("toxic") == 0).alias("c"))
    share = (F.col("t") + F.col("c")) / F.lit(max(clean + toxic, 1))
    t, c = F.col("t") + 1e-9, F.col("c") + 1e-9
    evidence = 2 * (t * F.log(t / (toxic * share)) + c * F.log(c / (clean * share)))
    return (seen.where(F.col("t") + F.col("c") >= LEAST_DOCUMENTS)
            .where(F.col("t") * clean > F.col("c") * toxic)
            .withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
            .orderBy(F.desc("evidence"), "word").limit(VOCABULARY).select("word"))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray,
                n_words: int, n_grades: int, penalty: float = 1e-3, steps: int = 1500,
                rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest penalised likelihood for a sparse matrix (Adam).

    Thresholds are kept in order by adding positive gaps to the first.
    """
    params = np.concatenate([np.zeros(n_words), [1.0], np.zeros(n_grades - 2)])
    mean, square = np.zeros_like(params), np.zeros_like(params)

    def thresholds(tail: np.ndarray) -> np.ndarray:
        return tail[0] + np.concatenate([[0.0], np.cumsum(np.exp(tail[1:]))])

    for step in range(1, steps + 1):
        weights, tail = params[:n_words], params[n_words:]
        score = np.bincount(rows, weights[columns] * values, len(grades))
        reached = 1 / (1 + np.exp(np.clip(thresholds(tail)[None, :] - score[:, None], -30, 30)))
        # P(grade = k) is the difference of neighbouring cumulative probabilities.
        edges = np.hstack([np.ones((len(grades), 1)), reached, np.zeros((len(grades), 1))])
        slope = edges * (1 - edges)
        index = np.arange(len(grades))
        chance = np.maximum(edges[index, grades] - edges[index, grades + 1], 1e-12)
        lower, upper = slope[index, grades] / chance, slope[index, grades + 1] / chance
        by_score = (lower - upper) / len(grades)
        by_threshold = np.zeros(n_grades + 1)
        np.add.at(by_threshold, grades, -lower / len(grades))
        np.add.at(by_threshold, grades + 1, upper / len(grades))
        by_threshold = by_threshold[1:-1]
        gaps = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(columns, by_score[rows] * values, n_words) - penalty * weights,
            [gaps[0]], gaps[1:] * np.exp(tail[1:])])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        params += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return params[:n_words], thresholds(params[n_words:])


def fit(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit the severity model on ``docs`` (``id``, ``text``) and ``labels`` (``id``, ``toxic`` 0/1).

    Of the toxic documents, those with at least the median share of telling words are grade 2.
    Without labels of both kinds, or without telling words, every text has severity 0.
    """
    words = sample_words(docs, labels).checkpoint()
    sizes = words.groupBy("id", "toxic").agg(F.sum("count").alias("size")).toPandas()
    toxic = int((sizes.toxic == 1).sum())
    if not toxic or toxic == len(sizes):
        return SeverityModel({}, (30.0, 30.0))
    chosen = telling_words(words, len(sizes) - toxic, toxic)
    entries = words.join(F.broadcast(chosen), "word").select("id", "word", "count").toPandas()
    if entries.empty:
        return SeverityModel({}, (30.0, 30.0))
    sizes = sizes.sort_values("id").reset_index(drop=True)
    names = sorted(entries.word.unique())
    rows = np.searchsorted(sizes.id.to_numpy(), entries.id.to_numpy())
    columns = np.searchsorted(np.array(names, object), entries.word.to_numpy(object))
    counts = entries["count"].to_numpy(float)
    share = np.bincount(rows, counts, len(sizes)) / sizes["size"].to_numpy(float)
    is_toxic = sizes.toxic.to_numpy() == 1
    heavy = is_toxic & (share >= np.median(share[is_toxic]))
    order = np.lexsort((columns, rows))
    weights, thresholds = fit_ordinal(rows[order], columns[order], feature(counts[order]),
                                      is_toxic.astype(int) + heavy, len(names), 3)
    grades = expected_grade(np.bincount(rows, weights[columns] * feature(counts), len(sizes)), thresholds)
    return SeverityModel(dict(zip(names, weights.tolist())), tuple(thresholds.tolist()),
                         rejection_grade(grades[~is_toxic], float(expected_grade(0.0, thresholds))))


def severity(docs: DataFrame, text: Column, model: SeverityModel) -> Column:
    """Expected grade of a whole text; null counts as an empty text."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((model.severity(t.as_py() or "") for t in texts), pa.float64(),
                           size=len(texts))

    return score(text)
