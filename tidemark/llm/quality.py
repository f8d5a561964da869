"""A quality classifier learnt from trusted good texts and unlabelled ones.

Only good texts are trusted; unlabelled web text is a mixture of good and bad. Learning minimises
the non-negative unbiased risk: the loss of unlabelled texts taken as bad, less the share of it
that the good ones among them cause, and never below zero. That share needs the proportion of good
texts, which is estimated first from how a plain good-against-unlabelled classifier ranks both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import bound_batches
from tidemark.sources.tables import read_table

# Rows of each kind (trusted good, unlabelled) that the classifier's weights are fitted on, at most.
FIT_ROWS = 8_000
KEEP_FROM = 0.3
# Pull of the weights towards zero, over the number of rows fitted on.
SHRINK = 20


def text_features(text: str | None) -> np.ndarray:
    """Which bytes a text is made of, and how long, varied and repetitive its words are."""
    raw = (text or "").encode("utf-8")
    words = raw.split()
    if not words:
        return np.zeros(260, np.float32)
    shares = np.sqrt(np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw))
    repeats = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    shape = [np.log1p(len(words)) / 10, len(raw) / len(words) / 10, len(set(words)) / len(words), repeats]
    return np.concatenate([shares, shape]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A linear score on standardised features; ``prior`` is the estimated share of good texts."""

    weights: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(_standard(features, self.mean, self.scale) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _standard(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    # Clipped, so that a byte never seen while fitting cannot decide alone.
    return np.column_stack([np.clip((x - mean) / scale, -4, 4), np.ones(len(x))])


def _spread(good: np.ndarray, unlabelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and scale of each feature over all rows."""
    both = np.concatenate([good, unlabelled])
    return both.mean(0), both.std(0) + 1e-3


def _descend(gradient: Callable[[np.ndarray], np.ndarray], size: int, shrink: float, steps: int = 400) -> np.ndarray:
    """Adam from zero weights."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w) + shrink * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.03 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def score_cuts(good: np.ndarray) -> np.ndarray:
    """The scores at which the tails of good and of unlabelled texts are compared."""
    return np.quantile(good, np.linspace(0.01, 0.95, 95))


def estimate_prior(good: np.ndarray, above: np.ndarray, unlabelled: int) -> float:
    """The share of good texts among ``unlabelled`` ones, ``above[i]`` of which score above the ``i``-th cut.

    Above any score, the unlabelled texts hold at least the good ones among them, so the ratio of
    the two groups' tails bounds the share from above. The least bound, with room for chance, is it.
    """
    tail_good = 1 - np.searchsorted(np.sort(good), score_cuts(good)) / len(good)
    tail = above / unlabelled
    room = np.sqrt(np.log(20) / 2) * (len(good) ** -0.5 + unlabelled**-0.5)
    best = np.argmin((tail + room) / tail_good)
    return float(np.clip(tail[best] / tail_good[best], 0.01, 0.99))


def fit_against_unlabelled(good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """A plain classifier that takes unlabelled texts as bad; it only serves to rank texts."""
    mean, scale = _spread(good, unlabelled)
    p, u = _standard(good, mean, scale), _standard(unlabelled, mean, scale)
    gradient = lambda w: (p.T @ (_sigmoid(p @ w) - 1) / len(p) + u.T @ _sigmoid(u @ w) / len(u)) / 2
    return QualityModel(_descend(gradient, p.shape[1], SHRINK / (len(good) + len(unlabelled))), mean, scale, 0.5)


def fit_pu(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Fit on feature rows of trusted good and of unlabelled texts, of which ``prior`` are good."""
    mean, scale = _spread(good, unlabelled)
    p, u = _standard(good, mean, scale), _standard(unlabelled, mean, scale)

    def risk_gradient(w: np.ndarray) -> np.ndarray:
        at_p, at_u = p @ w, u @ w
        bad_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        of_bad = u.T @ _sigmoid(at_u) / len(u) - prior * p.T @ _sigmoid(at_p) / len(p)
        of_good = prior * p.T @ (_sigmoid(at_p) - 1) / len(p)
        return of_good + of_bad if bad_risk >= 0 else -of_bad

    return QualityModel(_descend(risk_gradient, p.shape[1], SHRINK / (len(good) + len(unlabelled))), mean, scale, prior)


def _features(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float32()))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are kept for testing; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _counts_above(scored: DataFrame, cuts: np.ndarray) -> tuple[np.ndarray, int]:
    """How many rows of ``scored`` have a score above each cut, and how many there are."""
    place = F.array_size(F.filter(F.lit(cuts.tolist()), lambda cut: cut <= F.col("score")))
    counts = scored.groupBy(place.alias("cuts_below")).count().collect()
    passed = np.zeros(len(cuts) + 1, int)
    for r in counts:  # a row for each number of cuts at most
        passed[r.cuts_below] = r["count"]
    return passed[::-1].cumsum()[::-1][1:], int(passed.sum())


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel | None:
    """Learn from ``labels`` rows (``doc_id, quality``) outside the held-out fifth.

    A document is trusted as good if all its labels say 1. The weights are fitted on at most
    ``fit_rows`` good and ``fit_rows`` unlabelled documents, chosen by a hash of their id; the
    share of good texts is estimated from the scores of all unlabelled documents. Of rows that share
    a ``doc_id``, one is used. Without any document of either kind there is nothing to learn, and
    the result is None.
    """
    bound_batches(docs.sparkSession)
    used = ~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()
    order = F.xxhash64("doc_id")
    good = labels.where(used).groupBy("doc_id").agg(F.min(F.coalesce("quality", F.lit(0))).alias("q")).where("q = 1")
    ids = docs.select("doc_id").where(used)
    good = good.join(ids, "doc_id", "left_semi").orderBy(order).limit(fit_rows)
    unlabelled = ids.join(labels.select("doc_id"), "doc_id", "left_anti").distinct().orderBy(order).limit(fit_rows)
    chosen = good.select("doc_id", F.lit(True).alias("_good")).union(unlabelled.select("doc_id", F.lit(False)))
    # Both the broadcast ids and the collected features are bounded by fit_rows.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "_good").agg(F.min("text").alias("text"))
    rows = rows.select("doc_id", "_good", F.arrow_udf(_features, "array<float>")("text").alias("x")).orderBy("doc_id").toArrow()
    is_good = np.asarray(rows["_good"].to_pylist(), bool)
    if is_good.all() or not is_good.any():
        return None
    x = np.asarray(rows["x"].combine_chunks().flatten()).reshape(len(is_good), -1)
    p, u = x[is_good].astype(float), x[~is_good].astype(float)
    # Half of the rows teach a plain classifier; the other good ones and all other unlabelled texts are ranked by it.
    ranker = fit_against_unlabelled(p[::2], u[::2])
    ranked = ranker.score(p[len(p) > 1 :: 2])
    taught = docs.sparkSession.createDataFrame([(i,) for i in rows["doc_id"].filter(pa.array(~is_good)).to_pylist()[::2]], "doc_id bigint")
    seen = labels.select("doc_id").union(taught) if len(u) > 1 else labels.select("doc_id")
    # Declared as changeable, so that Spark scores first and joins scores, not whole texts, with the ids.
    scored = docs.where(used).select("doc_id", scorer(ranker).asNondeterministic()("text").alias("score"))
    above, size = _counts_above(scored.join(seen, "doc_id", "left_anti"), score_cuts(ranked))
    return fit_pu(p, u, estimate_prior(ranked, above, size))


def scorer(model: QualityModel | None) -> Callable[[Column | str], Column]:
    """A column function from text to the probability of good quality (0.5 without a model).

    Null, empty and blank texts all get the score of a text without words.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            if model is None or not len(texts):
                yield pa.array([0.5] * len(texts), pa.float64())
            else:
                yield pa.array(model.score(np.stack([text_features(t.as_py()) for t in texts])), pa.float64())

    return score


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``keep_from``, with their columns unchanged."""
    return docs.where(scorer(fit_quality(docs, labels))("text") >= keep_from)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out while learning."""
    docs = read_table(spark, base, "documents")
    model = fit_quality(docs, read_table(spark, base, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
