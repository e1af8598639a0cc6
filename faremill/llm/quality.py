"""A document quality classifier: an additive model over surface features of the text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    fit_additive_model,
)
from faremill.llm.batches import map_texts
from faremill.llm.labelled import join_labelled_texts, deduplicate_labels
from faremill.llm.samples import bounded_sample
from faremill.llm.text_features import FEATURE_NAMES, extract_text_features

# Below 0.5 because dropping a good document costs more than keeping a poor one.
QUALITY_THRESHOLD = 0.3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    boosting: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Train on ``docs`` (doc_id, text) joined to ``labels`` (doc_id, label); 1 is high quality.

    Features are extracted on the executors for a sample of at most ``max_rows`` labelled
    documents, and only the features are collected to the driver for fitting.

    Null ids and labels are ignored, conflicting labels resolve to 1, and each id counts once. With
    a single class all texts get the same score; with no labels they score 0.5.
    """
    examples = join_labelled_texts(
        docs, bounded_sample(deduplicate_labels(labels), max_rows)
    )
    features = map_texts(
        lambda texts: list(extract_text_features(texts)), "text", pa.list_(pa.float64())
    )
    grouped_examples = examples.withColumn("features", features).groupBy(
        "doc_id", "label"
    )
    table = (
        grouped_examples.agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = np.asarray(pc.list_flatten(table["features"])).reshape(
        -1, len(FEATURE_NAMES)
    )
    return fit_additive_model(feature_matrix, table["label"].to_numpy(), boosting)


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability that a whole text is high quality. Null is scored as empty text."""
    return map_texts(
        lambda texts: model.predict(extract_text_features(texts)), text, pa.float64()
    )


def filter_high_quality_documents(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``, with all columns and without a shuffle.

    Each row is scored on its text alone, so duplicate rows and null ids need no special handling.
    Empty input produces empty output.
    """
    return docs.filter(quality_score(model) >= threshold)
