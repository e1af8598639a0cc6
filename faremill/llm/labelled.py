"""Shared classifier utilities: training data selection and the logistic function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the deterministic 20% holdout set used for evaluation."""
    return crc32(col(id_col).cast("string").cast("binary")) % 5 == 0


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one binary label per doc_id, dropping nulls and resolving conflicting labels to 1."""
    label = F.max((col("label").cast("double") > 0).cast("int")).alias("label")
    return labels.select("doc_id", "label").dropna().groupBy("doc_id").agg(label)


def join_labelled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return (doc_id, text, label) for a `bounded_sample`, which is small enough to broadcast."""
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
