"""Predict a pattern's category and severity with models trained on manually triaged patterns."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.operators.alerts import Enricher
from firstsight.scale import aggregate
from firstsight.session import run_concurrently
from firstsight.sources.files import Location

# Prediction targets and their classes. The state stores each target's label as <target>_label.
TARGETS = {
    "category": ["AUTH", "NETWORK", "DATABASE", "PARSING"],
    "severity": ["CRITICAL", "HIGH", "MEDIUM", "LOW"],
}

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 1 << 15
# Most hashed features are never seen, so the usual add-one smoothing would dominate the real counts.
# This value and the tokenizer performed best in cross-validation on the training split.
_SMOOTHING = 0.01
_TOKEN_SEPARATOR = r"""[\s"',;:!?()\[\]{}]+|\.(?!\w)"""


def is_held_out() -> Column:
    """Return a predicate for the holdout set, a fixed 25% of fingerprints used only to evaluate."""
    return F.col("fingerprint").rlike("^[0-3]")


@dataclass(frozen=True)
class Classifier:
    """Naive Bayes over the words of the sanitized text. Predictions are indices into ``values``.

    Training only counts words, so it is a single aggregation that is independent of row order.
    """

    values: list[str]
    model: NaiveBayesModel

    @classmethod
    def train(cls, state: DataFrame, target: str) -> Classifier | None:
        """Train on rows outside the holdout set. Return None if none of them has a known label."""
        label = F.col(f"{target}_label")
        examples = state.filter(~is_held_out() & label.isin(TARGETS[target]))
        classes = sorted(
            value for (value,) in examples.select(label).distinct().collect()
        )
        if not classes:
            return None
        indexed = examples.withColumn(
            "label", F.array_position(F.lit(classes), label) - 1
        )
        estimator = NaiveBayes(
            smoothing=_SMOOTHING, rawPredictionCol="", probabilityCol=""
        )
        return cls(classes, estimator.fit(_extract_features(indexed)))

    @classmethod
    def load(cls, directory: Location) -> Classifier:
        classes = json.loads((directory / "values.json").read_text())
        return cls(classes, NaiveBayesModel.load(str(directory / "model")))

    def save(self, directory: Location) -> None:
        self.model.save(str(directory / "model"))
        (directory / "values.json").create(json.dumps(self.values))


@dataclass(frozen=True)
class TriageModel:
    """Holds one classifier for each target that has labeled training data."""

    spark: SparkSession
    classifiers: dict[str, Classifier]

    @classmethod
    def train(cls, state: DataFrame) -> TriageModel:
        spark = state.sparkSession
        trained = zip(
            TARGETS, run_concurrently(spark, partial(Classifier.train, state), TARGETS)
        )
        return cls(
            spark, {target: classifier for target, classifier in trained if classifier}
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> TriageModel:
        model_dir = Location(spark, location).require("triage model")
        saved_targets = TARGETS.keys() & model_dir.names()
        return cls(
            spark,
            {target: Classifier.load(model_dir / target) for target in saved_targets},
        )

    def save(self, location: str) -> None:
        """Save to a new location. An existing model is never overwritten."""
        for target, classifier in self.classifiers.items():
            classifier.save(Location(self.spark, location) / target)

    def predict(self, patterns: DataFrame) -> DataFrame:
        """Add ``category`` and ``severity`` predictions. A target with no classifier is null."""
        scored = _extract_features(patterns)
        for target in TARGETS:
            predicted_label = F.lit(None).cast("string")
            if classifier := self.classifiers.get(target):
                scored = classifier.model.transform(scored)
                predicted_label = F.lit(classifier.values)[
                    F.col("prediction").cast("int")
                ]
            scored = scored.withColumn(target, predicted_label).drop("prediction")
        return scored.select(*patterns.columns, *TARGETS)


def saved_model_enricher(location: str) -> Enricher:
    """Return an enricher that scores alerts with the model saved at ``location``."""

    def triage(patterns: DataFrame) -> DataFrame:
        model = TriageModel.load(patterns.sparkSession, location)
        return model.predict(patterns).select("fingerprint", *TARGETS)

    return triage


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the example count and accuracy per target, over holdout rows with a known label."""
    outcomes = [
        F.struct(
            F.lit(target).alias("target"),
            F.col(f"{target}_label").isin(classes).alias("labelled"),
            F.col(f"{target}_label").eqNullSafe(F.col(target)).alias("correct"),
        )
        for target, classes in TARGETS.items()
    ]
    scored = (
        predictions.filter(is_held_out())
        .select(F.inline(F.array(*outcomes)))
        .filter("labelled")
    )
    return aggregate(
        scored, ["target"], examples="count(*)", accuracy="avg(int(correct))"
    )


def _extract_features(patterns: DataFrame) -> DataFrame:
    """Hash alphabetic tokens only, since IDs, paths and logger names would cause overfitting."""
    tokens = F.split(F.lower("sanitized_message"), _TOKEN_SEPARATOR)
    words = F.filter(tokens, lambda token: token.rlike(r"^\p{L}+$"))
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hasher.transform(patterns.withColumn("words", words))
