"""Text quality from positive and unlabelled examples.

Only texts labelled good are trusted; all other texts are unlabelled and hold
an unknown mix.  A logistic model minimises the non-negative unbiased risk: the
loss on good texts plus the loss of calling unlabelled texts bad, less the part
of that loss that good texts among them cause, which may not fall below zero.
The share of good texts (the class prior) is estimated without any bad label: first
models rank texts they were not fitted on, and the prior is the smallest ratio
of unlabelled to good texts, by share, among the best ranked.  Where hardly any
bad text is left, that ratio is the share of good texts.

The model is fitted on the driver from a sample of bounded size; scores are
computed where the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.batches import small_batches
from ludex.llm.hashing import WHITE_SPACE, SpanHashes, word_spans

#: At most so many good and so many unlabelled texts are used for fitting.
SAMPLE_ROWS = 20_000
#: Texts with at least this score count as good.
GOOD_SCORE = 0.3


def features(text: str | None) -> np.ndarray:
    """How a text's bytes, words and lines are distributed (zeros if empty)."""
    raw = (text or "").encode()
    out = np.zeros(264, np.float32)
    if not raw:
        return out
    spans = SpanHashes(raw)
    out[:256] = np.sqrt(np.bincount(spans.data, minlength=256) / len(raw))
    starts, ends = word_spans(spans.data, WHITE_SPACE)
    if len(starts):
        words = spans.of(starts, ends)
        lengths = ends - starts
        out[256:260] = (len(np.unique(words)) / len(words), np.mean(words[1:] == words[:-1])
                        if len(words) > 1 else 0, lengths.mean() / 10, lengths.std() / 10)
    newline = np.flatnonzero(spans.data == 10)
    lines = spans.of(np.append(0, newline + 1), np.append(newline, len(raw)))
    out[260:] = (len(np.unique(lines)) / len(lines), np.log1p(len(lines)) / 10,
                 np.log1p(len(raw)) / 10, 1)
    return out


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
        rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and scales of the model with the least non-negative risk."""
    scale = np.concatenate([good, unlabelled]).std(axis=0) + 1e-3
    good, unlabelled = good / scale, unlabelled / scale
    centre = unlabelled.mean(axis=0)
    good, unlabelled = good - centre, unlabelled - centre
    weights = np.zeros(good.shape[1] + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    add_one = lambda x: np.hstack([x, np.ones((len(x), 1), x.dtype)])
    good, unlabelled = add_one(good), add_one(unlabelled)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(good @ weights, -30, 30)))
        u = 1 / (1 + np.exp(-np.clip(unlabelled @ weights, -30, 30)))
        negative = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + prior * np.log1p(
            -np.minimum(p, 1 - 1e-9)).mean()
        as_bad = unlabelled.T @ u / len(u) - prior * (good.T @ p) / len(p)
        gradient = prior * (good.T @ (p - 1)) / len(p) + as_bad if negative >= 0 else -as_bad
        gradient = gradient + decay * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        weights = weights - rate * (first / (1 - 0.9 ** step)) / (
            np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights[-1] -= centre @ weights[:-1]
    return weights, scale


def class_prior(good: np.ndarray, unlabelled: np.ndarray, confidence: float = 0.1) -> float:
    """The share of good texts among the unlabelled ones, rather too low than too high.

    Half of the rows fit a model and the other half is ranked by it, then the other
    way round.  A margin for chance keeps a few texts at the very top from deciding.
    The models themselves need a prior, so three guesses are tried and the middle
    result counts.  Two standard errors are taken off: a prior
    above the true share would make the model call bad texts good.  With fewer than
    two good or unlabelled texts the share is taken as one half.
    """
    if min(len(good), len(unlabelled)) < 2:
        return 0.5
    random = np.random.default_rng(0)
    good, unlabelled = random.permutation(good), random.permutation(unlabelled)
    shares = []
    for guess in (0.3, 0.6, 0.9):
        halves = []
        for half in (0, 1):
            weights, scale = fit(good[half::2], unlabelled[half::2], guess, steps=200)
            best, rest = (np.sort(x[1 - half::2] / scale @ weights[:-1]) for x in (good, unlabelled))
            of_good, of_rest = (1 - np.searchsorted(x, best) / len(x) for x in (best, rest))
            margin = sum(np.sqrt(np.log(4 / confidence) / (2 * len(x))) for x in (best, rest))
            place = np.argmin((of_rest + margin) / of_good)
            halves.append(of_rest[place] / of_good[place])
        shares.append(min(np.mean(halves), 1.0))
    share = np.median(shares)
    error = np.sqrt(share * (1 - share) / len(unlabelled))
    return float(np.clip(share - 2 * error, 0.01, 0.99))


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = [features(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float32()))], ["features"])


def _sample(texts: DataFrame) -> np.ndarray:
    rows = texts.mapInArrow(_features_of, "features array<float>").toArrow().column("features")
    return np.array(rows.combine_chunks().flatten()).reshape(-1, 264).astype(np.float64)


def held_out() -> F.Column:
    """Whether a document's label is kept apart for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS):
    """Fit the model on good labels that are not held out; ``None`` without such texts.

    At most ``sample_rows`` good and about as many unlabelled texts are used.
    """
    known = (labels.where("doc_id is not null and quality = 1").where(~held_out())
             .select("doc_id").distinct())
    order = F.xxhash64("doc_id")
    picked = known.orderBy(order).limit(sample_rows)
    texts = documents.select("doc_id", "text")
    good = _sample(texts.join(F.broadcast(picked), "doc_id"))
    if not len(good):
        return None
    share = min(1.0, sample_rows / max(documents.count(), 1))
    unlabelled = _sample(texts.where(
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < share * 1_000_000))
    return fit(good, unlabelled, class_prior(good, unlabelled)) if len(unlabelled) else None


def score(documents: DataFrame, model, column: str = "score") -> DataFrame:
    """Add the chance that the text is good to ``documents`` as ``column``.

    An empty or null text gets the score of a text without any features; all
    texts get 1 if there is no model.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = []
            for text in batch.column("text"):
                if model is None:
                    scores.append(1.0)
                else:
                    weights, scale = model
                    z = features(text.as_py()) / scale @ weights[:-1] + weights[-1]
                    scores.append(float(1 / (1 + np.exp(-np.clip(z, -30, 30)))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(of, f"{fields}, `{column}` double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document and whether its label was held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
