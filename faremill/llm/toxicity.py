"""Score toxicity as the length-normalised log-likelihood ratio of two Kneser-Ney language models.

Even a toxic text consists mostly of ordinary words, so the toxic class is modelled as a mixture:
a small weight on the model trained on toxic texts, and the rest on the ordinary model. This keeps
sampling noise in the two sets of counts from outweighing the few informative words.

Spark counts the n-grams of all labelled texts. Logistic calibration maps the ratio to a
probability; Spark fits it by cross-validation, on each text's out-of-fold ratio.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    arrow_udf,
    col,
    count_if,
    exp,
    greatest,
    inline_outer,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    shiftright,
    stddev_pop,
    tanh,
    when,
    zeroifnull,
)

from faremill.llm.batches import (
    coalesce_batches,
    map_texts,
    split_text_batches,
    to_utf8_bytes,
)
from faremill.llm.count_table import counts_by_level, map_with_entries
from faremill.llm.kneser_ney import (
    LEVELS,
    ORDINARY,
    POOLED,
    TOXIC,
    WORD_BITS,
    ClassModels,
    Discounts,
    pair_keys,
    tokenize,
)
from faremill.llm.labelled import deduplicate_labels, sigmoid
from faremill.sources.scratch import materialize_lookup, materialize

TOXICITY_THRESHOLD = 0.5

# View v is the training set with fold v held out, so the last view contains all rows.
_NUM_FOLDS = 3
_VIEWS = range(_NUM_FOLDS + 1)
_CLASSES = (ORDINARY, TOXIC)

# Partition bigrams by grid tile to limit skew: even one word's bigrams span several tasks.
_WORD_BANDS, _PREVIOUS_BANDS = 512, 8
_PAIR_BATCH_SIZE = 2**20

_CALIBRATION_PENALTY = 0.01

Measure = Callable[[int], Column]


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the calibration curve that maps their ratio to a probability.

    If the count entries do not fit in memory, they are in ``table`` and ``models`` has only totals.
    """

    models: ClassModels
    toxic_share: float
    intercept: float = 0.0
    slope: float = 1.0
    table: DataFrame | None = None

    def log_ratios(self, texts: list[bytes], views: np.ndarray) -> np.ndarray:
        """Return each text's mean per-word log-likelihood ratio of toxic to ordinary."""
        _require_in_memory(self)
        tokens = tokenize(texts)
        ordinary_probs, toxic_probs = self.models.probabilities(
            tokens, views[tokens.text]
        ).T
        toxic_probs = (
            self.toxic_share * toxic_probs + (1 - self.toxic_share) * ordinary_probs
        )
        return np.bincount(
            tokens.text, np.log(toxic_probs / ordinary_probs)
        ) / np.bincount(tokens.text)

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is toxic."""
        ratios = self.log_ratios(texts, np.full(len(texts), _VIEWS[-1]))
        return sigmoid(self.intercept + self.slope * ratios)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_entries: int = 2_000_000,
    toxic_share: float = 0.01,
    discounts: Discounts = Discounts(),
) -> ToxicityModel:
    """Train on the rows (doc_id, text) that have a label in (doc_id, label), where 1 means toxic.

    Every word of every labelled document is counted. A model with up to ``max_entries`` entries is
    held in memory and sent to all executors; a larger one is stored as a table in the shared
    directory. The limit does not affect counts or scores.

    Null ids and labels are ignored, and conflicting labels resolve to toxic. Null text is treated
    as empty, and duplicate rows are each counted. Unless both classes are present, all texts get
    the same score: high if there are only toxic examples, otherwise low.
    """
    examples = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    examples = examples.join(materialize_lookup(deduplicate_labels(labels)), "doc_id")
    examples = examples.withColumn("fold", pmod(F.hash("text"), lit(_NUM_FOLDS)))

    entries, totals = _build_count_tables(examples, discounts)
    fits_in_memory = entries.count() <= max_entries
    level_counts = counts_by_level(
        (entries if fits_in_memory else entries.limit(0)).toArrow(), len(_VIEWS)
    )
    models = ClassModels(discounts, **level_counts, **totals)
    model = ToxicityModel(
        models, toxic_share, table=None if fits_in_memory else entries
    )
    return _calibrate(model, examples)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and ``score`` (see `toxicity_score`) for each row, for a model of any size."""
    if model.table is None:
        return docs.select("doc_id", toxicity_score(model).alias("score"))
    texts = docs.select(
        "doc_id", to_utf8_bytes("text").alias("text"), lit(_VIEWS[-1]).alias("view")
    )
    score = _sigmoid(model.intercept + model.slope * col("ratio"))
    return _compute_log_ratios(model, texts).select("doc_id", score.alias("score"))


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is toxic. Null text is scored as empty.

    A column expression cannot perform a join, so the model must be in memory. Use
    `score_documents` for models of any size.
    """
    _require_in_memory(model)
    return map_texts(model.predict, text, pa.float64())


def _require_in_memory(model: ToxicityModel) -> None:
    if model.table is not None:
        raise ValueError(
            "the model is kept as a table: use score_documents, or raise max_entries"
        )


def _build_count_tables(
    examples: DataFrame, discounts: Discounts
) -> tuple[DataFrame, dict[str, np.ndarray]]:
    """Count every level in Spark, returning the entries left after discounting and the totals."""
    bigrams = _count_bigrams(examples)
    indicators = [
        _summed_measure(label, lambda count: (count > 0).cast("int"))
        for label in _CLASSES
    ]
    indicators.append(
        lambda view: greatest(indicators[ORDINARY](view), indicators[TOXIC](view))
    )
    words = materialize(_sum_by(bigrams, ["word"], indicators))
    stems = _sum_by(
        words.withColumn("stem", shiftright("word", WORD_BITS)),
        ["stem"],
        [
            *_backoff_measures(_CLASSES, discounts.word),
            _summed_measure(
                POOLED, lambda count: greatest(count - discounts.word, lit(0))
            ),
            _summed_measure(POOLED, lambda count: (count > 0).cast("int")),
        ],
    )
    stems = materialize(stems)

    frequent_bigrams = materialize(
        _filter_above_discount(bigrams, _CLASSES, discounts.pair)
    )
    # Contexts with no frequent bigram back off completely, so they need no entry.
    context_bigrams = bigrams.join(
        materialize_lookup(frequent_bigrams.select("previous").distinct()),
        "previous",
        "semi",
    )
    measures = [
        *map(_summed_measure, _CLASSES),
        *_backoff_measures(_CLASSES, discounts.pair),
    ]
    entries = _to_count_entries(
        pairs=frequent_bigrams.select(
            _pair_key().alias("pair"), *frequent_bigrams.columns[2:]
        ),
        contexts=_sum_by(context_bigrams, ["previous"], measures),
        words=_filter_above_discount(words, [POOLED], discounts.word),
        stems=_filter_above_discount(stems, _CLASSES, discounts.stem),
    )
    class_ids = (*_CLASSES, POOLED)
    word_totals = _collect_totals(
        words,
        [
            *map(_summed_measure, class_ids),
            *_backoff_measures(class_ids, discounts.word),
        ],
    )
    continuations, word_backoff_mass = np.hsplit(word_totals, 2)
    return materialize(entries), {
        "continuations": continuations,
        "passed_by_words": word_backoff_mass,
        "passed_by_stems": _collect_totals(
            stems, _backoff_measures(_CLASSES, discounts.stem)
        ),
    }


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Compute the document frequency of each (``previous``, ``word``) bigram per view and class."""
    fields = {
        "fold": "byte",
        "label": "byte",
        "previous": "long",
        "word": "long",
        "texts": "int",
    }

    def extract_distinct_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens = pd.DataFrame(
                tokenize(batch["text"].to_pylist())._asdict()
            ).drop_duplicates()
            doc_metadata = batch.select(["fold", "label"]).take(
                tokens["text"].to_numpy()
            )
            previous = tokens["previous"].to_numpy()
            word = tokens["word"].to_numpy()
            tile = word % _WORD_BANDS * _PREVIOUS_BANDS + previous % _PREVIOUS_BANDS
            names = ["tile", "fold", "label", "previous", "word"]
            yield pa.record_batch([tile, *doc_metadata.columns, previous, word], names)

    # Most bigrams are rare, so map-side aggregation barely reduces the shuffle. Sorted arrays are
    # far more compact than individual rows.
    def aggregate_by_tile(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bigrams in coalesce_batches(
            extract_distinct_bigrams(batches), _PAIR_BATCH_SIZE
        ):
            grouped = bigrams.group_by(bigrams.column_names, use_threads=False)
            counts = grouped.aggregate([([], "count_all")]).sort_by("word")
            counts = counts.append_column("texts", counts["count_all"].cast(pa.int32()))
            by_tile = counts.group_by("tile", use_threads=False)
            tile_arrays = by_tile.aggregate([(name, "list") for name in fields])
            yield from tile_arrays.rename_columns(["tile", *fields]).to_batches()

    def doc_count_measure(label: int) -> Measure:
        in_class = col("label") == label
        return lambda view: when(
            in_class & (col("fold") != view), col("texts")
        ).otherwise(0)

    schema = ", ".join(
        ["tile long", *(f"{name} array<{dtype}>" for name, dtype in fields.items())]
    )
    projected = examples.select(
        "text", col("fold").cast("byte"), col("label").cast("byte")
    )
    partial_counts = projected.mapInArrow(aggregate_by_tile, schema).repartition("tile")
    partial_counts = partial_counts.select("tile", inline_outer(arrays_zip(*fields)))
    sums = _sum_by(
        partial_counts,
        ["tile", "previous", "word"],
        [*map(doc_count_measure, _CLASSES)],
    )
    return materialize(sums.drop("tile"))


def _sum_by(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Group by ``keys`` and sum each measure for each view."""
    return df.groupBy(*keys).agg(
        *(
            zeroifnull(F.sum(measure(view))).alias(f"sum_{view}_{index}")
            for view in _VIEWS
            for index, measure in enumerate(measures)
        )
    )


def _summed_measure(
    index: int, change: Callable[[Column], Column] = lambda count: count
) -> Measure:
    """Return a measure that applies ``change`` to a sum column from an earlier `_sum_by`."""
    return lambda view: change(col(f"sum_{view}_{index}"))


def _backoff_measures(indices: Sequence[int], discount: float) -> list[Measure]:
    return [
        _summed_measure(index, lambda count: least(count, lit(discount)))
        for index in indices
    ]


def _filter_above_discount(
    sums: DataFrame, indices: Sequence[int], discount: float
) -> DataFrame:
    return sums.where(
        array_max(array(*(_summed_measure(i)(_VIEWS[-1]) for i in indices))) > discount
    )


def _pair_key() -> Column:
    @arrow_udf("long")
    def compute_key(previous: pa.Array, word: pa.Array) -> pa.Array:
        return pa.array(pair_keys(previous.to_numpy(), word.to_numpy()))

    return compute_key("previous", "word")


def _to_count_entries(**levels: DataFrame) -> DataFrame:
    """Union the keys and sums of all levels into the `count_table` schema."""
    level_entries = []
    for index, level in enumerate(LEVELS):
        key, *sums = map(col, levels[level].columns)
        counts = array(*sums).cast("array<float>").alias("counts")
        level_entries.append(
            levels[level].select(lit(index).alias("level"), key.alias("key"), counts)
        )
    return reduce(DataFrame.union, level_entries)


def _collect_totals(sums: DataFrame, measures: Sequence[Measure]) -> np.ndarray:
    """Collect the total of each measure into an array with axes (view, measure)."""
    return np.array(_sum_by(sums, [], measures).first(), np.float32).reshape(
        len(_VIEWS), -1
    )


def _compute_log_ratios(model: ToxicityModel, texts: DataFrame) -> DataFrame:
    """Replace ``text`` and ``view`` with the text's log-likelihood ``ratio`` in that view."""
    passthrough_columns = texts.drop("text", "view").columns
    schema = texts.select(
        *passthrough_columns, lit(None).cast("double").alias("ratio")
    ).schema

    def score_batches(
        local_model: ToxicityModel, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            ratios = local_model.log_ratios(
                batch["text"].to_pylist(), batch["view"].to_numpy()
            )
            yield batch.select(passthrough_columns).append_column(
                "ratio", pa.array(ratios)
            )

    if model.table is None:
        return texts.mapInArrow(lambda batches: score_batches(model, batches), schema)
    base_model = replace(model, table=None)

    def score_chunk(chunk: pa.Table, entries: pa.Table) -> pa.Table:
        models = replace(base_model.models, **counts_by_level(entries, len(_VIEWS)))
        return pa.Table.from_batches(
            score_batches(replace(base_model, models=models), chunk.to_batches())
        )

    return map_with_entries(texts, model.table, score_chunk, schema)


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    out_of_fold = _compute_log_ratios(model, examples.withColumnRenamed("fold", "view"))
    scored = out_of_fold.groupBy("doc_id", "label").agg(F.max("ratio").alias("ratio"))
    weights = _fit_calibration_curve(materialize(scored.drop("doc_id")))
    # Round the weights because their last digits depend on Spark's summation order.
    intercept, slope = (float(f"{weight:.12g}") for weight in weights)
    return replace(model, intercept=intercept, slope=slope)


class _CalibrationFit(NamedTuple):
    """The weights (intercept, slope), their regularised loss and the next Newton step."""

    weights: np.ndarray
    loss: float
    step: np.ndarray


def _fit_calibration_curve(scored: DataFrame) -> tuple[float, float]:
    """Fit a weakly L2-regularised logistic regression; return (intercept, non-negative slope)."""
    is_toxic = col("label") == TOXIC
    summary = scored.agg(F.count("*"), count_if(is_toxic), stddev_pop("ratio"))
    row_count, toxic_count, stddev = summary.first()
    intercept_only = (
        float(np.log((toxic_count + 0.5) / (row_count - toxic_count + 1))),
        0.0,
    )
    if toxic_count in (0, row_count) or stddev == 0:
        return intercept_only

    scaled = scored.withColumn("ratio", col("ratio") / stddev)
    fit = _select_best_fit(scaled, [np.array(intercept_only)])
    while True:
        next_fit = _select_best_fit(
            scaled, [fit.weights + fit.step / 2**halvings for halvings in range(8)]
        )
        if next_fit.loss > fit.loss - 1e-9:
            intercept, slope = fit.weights.tolist()
            return (intercept, slope / stddev) if slope > 0 else intercept_only
        fit = next_fit


def _select_best_fit(
    scored: DataFrame, candidates: Sequence[np.ndarray]
) -> _CalibrationFit:
    """Evaluate candidate weights on rows (label, ratio) in one pass; return the lowest-loss fit."""
    label = col("label")
    ratio = col("ratio")
    log_odds = col("log_odds")
    logits = array(
        *(float(intercept) + float(slope) * ratio for intercept, slope in candidates)
    )
    exploded = scored.select("*", posexplode(logits).alias("candidate", "log_odds"))
    margin = (1 - 2 * label) * log_odds
    predicted = _sigmoid(log_odds)
    residual = label - predicted
    variance = predicted * (1 - predicted)
    sums = exploded.groupBy("candidate").agg(
        F.sum(greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))),
        array(F.sum(residual), F.sum(residual * ratio)),
        array(
            F.sum(variance), F.sum(variance * ratio), F.sum(variance * ratio * ratio)
        ),
    )
    fits = []
    for index, loss, gradient, moments in sorted(sums.collect()):
        weights = candidates[index]
        hessian = np.array([moments[:2], moments[1:]]) + _CALIBRATION_PENALTY * np.eye(
            2
        )
        step = np.linalg.solve(hessian, gradient - _CALIBRATION_PENALTY * weights)
        fits.append(
            _CalibrationFit(
                weights, loss + _CALIBRATION_PENALTY / 2 * weights @ weights, step
            )
        )
    return min(fits, key=lambda fit: fit.loss)


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(log_odds / 2)
