"""A weakly supervised document quality classifier that needs no manual labels.

Heuristic labellers vote on every text. Spark counts the vote patterns across the corpus, and
expectation-maximisation estimates each labeller's accuracy from those counts. The posterior labels
are then used to train a logistic regression on hashed features, which scores every document.

Texts are deduplicated for training so that large duplicate groups cannot bias the model, and all
duplicates get the same score. Texts are never truncated. Null, empty or blank text scores 0, and
the threshold is inclusive. Ids and other columns are ignored, regardless of their names. Empty
input produces empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.columns import text_or_empty
from gaugeflow.llm.labellers import (
    LABELLERS,
    Labeller,
    LabelModel,
    TextProfile,
    sigmoid,
)
from gaugeflow.llm.tasks import each_value
from gaugeflow.sources.folders import materialize

# Number of feature hashing buckets. Each text uses four bytes per bucket, regardless of its length.
NUM_FEATURES = 1024

_SIGNAL_LEVELS = 10
_STEPS, _STEP_SIZE, _PENALTY = 200, 0.5, 0.1


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model that can score its training data or any other DataFrame."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        labellers: Sequence[Labeller] = LABELLERS,
        examples_per_class: int = 4_000,
    ) -> "QualityClassifier":
        """Estimate labeller accuracies from all texts, then train the scorer on a bounded sample.

        The sample contains up to `examples_per_class` texts each from the likely high-quality and
        likely low-quality classes. Sampling is hash-based, so the same corpus gives the same model.
        """
        texts = docs.select(text_or_empty(text_column).alias("text"))
        texts = texts.filter(F.col("text").rlike(r"(?U)\S")).withColumn(
            "key", F.xxhash64("text")
        )
        text_votes = materialize(
            texts.select("key", _compute_votes(labellers).alias("votes")).distinct()
        )

        # Safe to collect: at most 3 ** len(labellers) patterns, regardless of corpus size.
        patterns = text_votes.groupBy("votes").count().toArrow()
        votes = _to_matrix(patterns["votes"], len(labellers))
        label_model = LabelModel.fit(votes, patterns["count"].to_numpy())
        posteriors = docs.sparkSession.createDataFrame(
            pa.table(
                {"votes": patterns["votes"], "label": label_model.posterior(votes)}
            )
        )

        labelled = text_votes.join(F.broadcast(posteriors), "votes").select(
            "key", "label"
        )
        positives, negatives = (
            labelled.filter(condition).orderBy("key").limit(examples_per_class)
            for condition in ("label >= 0.5", "label < 0.5")
        )
        sample = texts.join(
            F.broadcast(positives.union(negatives)), "key"
        ).dropDuplicates(["key"])
        examples = (
            sample.select("key", "label", _extract_features().alias("x"))
            .toArrow()
            .sort_by("key")
        )
        weights = _train_logistic_regression(
            _to_matrix(examples["x"], NUM_FEATURES), examples["label"].to_numpy()
        )
        return cls(label_model, weights)

    def score(self, text_column: str = "text") -> Column:
        """Return a column with the probability that each text is high quality."""
        weights = self.weights.astype(np.float64)

        def predict_probability(text: str) -> float:
            return sigmoid(hashed_features(text) @ weights) if text.strip() else 0.0

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(map(predict_probability, each_value(texts)), pa.float64())

        return quality_score(text_or_empty(text_column))


def classify_quality(
    docs: DataFrame, text_column: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Fit a classifier on `docs` and add the `quality_score` and `kept` columns."""
    score = QualityClassifier.fit(docs, text_column).score(text_column)
    scored = docs.withColumn("quality_score", score)
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, text_column: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return only the rows that `classify_quality` would mark as `kept`."""
    return docs.filter(
        QualityClassifier.fit(docs, text_column).score(text_column) >= threshold
    )


def hashed_features(text: str) -> np.ndarray:
    """Hash a bias term, binned signals, and word and word-shape frequencies into a vector."""
    profile = TextProfile.of(text)
    signal_bins = (
        f"{name} {int(_SIGNAL_LEVELS * s**0.5)}" for name, s in profile.signals.items()
    )
    buckets = [
        crc32(name.encode()) % NUM_FEATURES for name in ("any text", *signal_bins)
    ]
    features = np.bincount(buckets, minlength=NUM_FEATURES).astype(np.float32)
    for namespace, counts in enumerate((profile.words, profile.shapes), start=1):
        buckets = (np.fromiter(map(crc32, counts), np.int64) + namespace) % NUM_FEATURES
        frequencies = np.fromiter(counts.values(), np.float64)
        features += np.bincount(buckets, frequencies / frequencies.sum(), NUM_FEATURES)
    return features


def _compute_votes(labellers: Sequence[Labeller]) -> Column:
    @F.arrow_udf("array<tinyint>")
    def votes_udf(texts: pa.Array) -> pa.Array:
        profiles = map(TextProfile.of, each_value(texts))
        vote_matrix = [
            [labeller.vote(profile) for labeller in labellers] for profile in profiles
        ]
        return pa.array(vote_matrix, pa.list_(pa.int8()))

    return votes_udf("text")


def _extract_features() -> Column:
    @F.arrow_udf("array<float>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(hashed_features, each_value(texts)), pa.list_(pa.float32()))

    return features_udf("text")


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _train_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression on soft labels, using AdaGrad so rare features converge as fast."""
    labels = labels.astype(np.float32)
    weights = np.zeros(NUM_FEATURES, np.float32)
    squared_grad_sum = np.full(NUM_FEATURES, 1e-3, np.float32)
    for _ in range(_STEPS):
        gradient = (
            sigmoid(features @ weights) - labels
        ) @ features + _PENALTY * weights
        squared_grad_sum += gradient**2
        weights -= _STEP_SIZE * gradient / np.sqrt(squared_grad_sum)
    return weights
