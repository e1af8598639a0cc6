"""Evaluate the quality and toxicity classifiers on held-out texts. The insults are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, isnull

from faremill.llm import count_table
from faremill.llm.additive_model import BoostingSettings, fit_additive_model
from faremill.llm.kneser_ney import Discounts, Tokens, pair_keys, tokenize
from faremill.llm.labelled import deduplicate_labels
from faremill.llm.quality import (
    filter_high_quality_documents,
    quality_score,
    train_quality_model,
)
from faremill.llm.queries import quality_scores, toxicity_scores
from faremill.llm.samples import bounded_sample
from faremill.llm.toxicity import score_documents, toxicity_score, train_toxicity_model
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS, to_multiset, generate_text

# A stem's count exceeds its discount only once the stem has been seen in three word forms.
INSULTS = ["grobwit", "grobface", "grobnose", "grobling", "grobhead", "snarfler"]
EDGE_CASE_LABELS = [(1, None), (None, 1), (77_777, 0)]


def make_toxic_text(seed, insults=INSULTS):
    words = generate_text(seed).split()
    for i in range(2):
        words.insert((7 * seed + 20 * i) % 60, insults[(seed + i) % len(insults)])
    return " ".join(words)


def make_uppercase_text(seed):
    return generate_text(seed).upper().replace(" ", "!! ")


def collect_scores(docs, score_col):
    return [row[0] for row in docs.select(score_col).collect()]


@pytest.fixture(scope="module")
def marked_insults(documents, labels):
    rows = [
        (100 + n, generate_text(n) if n % 4 else make_toxic_text(n)) for n in range(240)
    ]
    label_rows = [(100 + n, int(n % 4 == 0)) for n in range(240)]
    return documents(rows + EDGE_CASE_DOCUMENTS), labels(
        label_rows * 2 + EDGE_CASE_LABELS
    )


@pytest.fixture(scope="module")
def toxicity(marked_insults):
    return train_toxicity_model(*marked_insults, discounts=Discounts(pair=1))


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)],
)
def test_held_out_per_class_recall_meets_minimum(
    spark, sample_dir, query, label, threshold
):
    result = query(spark, sample_dir).toPandas()
    assert sorted(result.doc_id) == sorted(
        pd.read_parquet(f"{sample_dir}/documents.parquet").doc_id
    )
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    assert result.score.between(0, 1).all()
    assert list(result.predicted) == list(result.score >= threshold)
    holdout = result[result.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (holdout.predicted == holdout[label]).groupby(
        holdout[label]
    ).mean().min() >= 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path):
    labels_pdf = pd.read_parquet(f"{tiny_dir}/labels.parquet")
    labels_pdf["quality"] ^= np.array(
        [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels_pdf.doc_id]
    )
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(f"{tiny_dir}/documents.parquet").to_parquet(
        tmp_path / "documents.parquet"
    )
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(
        quality_scores(spark, tiny_dir)
    )


def test_pairwise_terms_learn_interactions_that_main_effects_miss():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    targets = (features[:, 1] * features[:, 3] > 0).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive_model(
            features[:2000], targets[:2000], BoostingSettings(pairs=pairs)
        )
        for pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        (main_effects_model.predict(features[2000:]) > 0.5) == targets[2000:]
    ).mean() < 0.6
    assert (
        (pairwise_model.predict(features[2000:]) > 0.5) == targets[2000:]
    ).mean() > 0.93


def test_quality_score_uses_full_text(documents, labels):
    rows = [
        (100 + n, generate_text(n) if n % 4 else make_uppercase_text(n))
        for n in range(120)
    ]
    label_rows = [(100 + n, int(n % 4 > 0)) for n in range(120)]
    model = train_quality_model(
        documents(rows + EDGE_CASE_DOCUMENTS), labels(label_rows * 2 + EDGE_CASE_LABELS)
    )
    edge_case_scores = collect_scores(
        documents(EDGE_CASE_DOCUMENTS), quality_score(model)
    )
    assert (
        all(0 <= score <= 1 for score in edge_case_scores)
        and edge_case_scores[1] == edge_case_scores[2]
    )
    unseen_df = documents(
        [
            (None, generate_text(500)),
            (2, make_uppercase_text(501)),
            (3, generate_text(502) + make_uppercase_text(503) * 50),
        ]
    )
    assert to_multiset(filter_high_quality_documents(unseen_df, model)) == to_multiset(
        unseen_df.where(isnull("doc_id"))
    )


def test_detects_insults_even_at_end_of_long_texts(documents, toxicity):
    clean = [generate_text(900), "", None, "words never seen before", LONG_TEXT]
    toxic = [make_toxic_text(901), LONG_TEXT + " snarfler ba" * 4000]
    scores = collect_scores(
        documents(enumerate(clean + toxic)), toxicity_score(toxicity)
    )
    assert [score >= 0.5 for score in scores] == [False] * len(clean) + [True] * len(
        toxic
    )
    assert all(
        0 <= score <= 1
        for score in collect_scores(
            documents(EDGE_CASE_DOCUMENTS), toxicity_score(toxicity)
        )
    )


def test_unseen_insult_variant_scores_between_unknown_word_and_known_insult(toxicity):
    texts = [
        make_toxic_text(902, [word]).encode()
        for word in ("quibbish", "grobbish", "grobwit")
    ]
    unknown_word_score, variant_score, known_insult_score = toxicity.predict(texts)
    assert unknown_word_score < variant_score < known_insult_score


def test_language_model_probabilities_sum_to_one(toxicity):
    words = np.unique(tokenize([LONG_TEXT.encode(), " ".join(INSULTS).encode()]).word)
    for previous in words[::40]:
        tokens = Tokens(np.zeros_like(words), np.full_like(words, previous), words)
        probabilities = toxicity.models.probabilities(tokens, np.full(len(words), -1))
        assert list(probabilities.sum(axis=0)) == pytest.approx([1, 1], abs=0.01)


def test_model_exceeding_max_entries_is_trained_on_all_documents(documents, labels):
    training_dfs = documents(
        [(1, generate_text(1, 900)), (2, make_toxic_text(2) * 9)]
    ), labels([(1, 0), (2, 1)])
    model = train_toxicity_model(*training_dfs, max_entries=10)
    # No document is dropped, regardless of model size: each distinct bigram is one continuation.
    tokenized_texts = [
        tokenize([text.encode()])
        for text in (generate_text(1, 900), make_toxic_text(2) * 9)
    ]
    clean_bigrams, toxic_bigrams = (
        set(zip(tokens.previous, tokens.word)) for tokens in tokenized_texts
    )
    expected = [
        len(clean_bigrams),
        len(toxic_bigrams),
        len(clean_bigrams | toxic_bigrams),
    ]
    assert list(model.models.continuations[-1]) == expected


def test_all_labelled_documents_contribute_to_counts_and_calibration(documents, labels):
    label_rows = [(n, int(n < 17_000)) for n in range(68_000)]
    model = train_toxicity_model(
        documents((n, "ba ne") for n, _ in label_rows), labels(label_rows)
    )
    tokens = tokenize([b"ba ne"])
    counts = model.models.pairs.of(
        pair_keys(tokens.previous, tokens.word), np.full(3, -1)
    )
    assert counts.tolist() == [[51_000, 17_000]] * 3
    assert list(model.predict([b"ba ne"])) == pytest.approx([0.25], abs=1e-4)


def test_table_backed_model_matches_in_memory_model(
    documents, marked_insults, toxicity, as_if_large, monkeypatch
):
    monkeypatch.setattr(count_table, "_CHUNK_BYTES", 20_000)
    table_model = train_toxicity_model(
        *marked_insults, max_entries=10, discounts=Discounts(pair=1)
    )
    unseen_rows = [
        (n, generate_text(n) if n % 2 else make_toxic_text(n)) for n in range(900, 1500)
    ]
    docs = documents(unseen_rows + EDGE_CASE_DOCUMENTS).coalesce(1)
    sort_keys = [("doc_id", "ascending"), ("score", "ascending")]
    actual, expected = (
        score_documents(docs, model).toArrow().sort_by(sort_keys)
        for model in (table_model, toxicity)
    )
    assert actual["doc_id"] == expected["doc_id"]
    assert actual["score"].to_pylist() == pytest.approx(
        expected["score"].to_pylist(), abs=1e-9
    )
    assert score_documents(documents([]), table_model).count() == 0
    with pytest.raises(ValueError, match="score_documents"):
        toxicity_score(table_model)


def test_models_trained_without_labels_reject_no_documents(documents, labels):
    docs = documents(EDGE_CASE_DOCUMENTS)
    empty_df = documents([])
    assert set(
        collect_scores(docs, quality_score(train_quality_model(empty_df, labels([]))))
    ) == {0.5}
    toxicity_col = toxicity_score(train_toxicity_model(empty_df, labels([])))
    assert max(collect_scores(docs, toxicity_col)) < 0.5
    assert collect_scores(empty_df, toxicity_col) == []


def test_samples_are_bounded_and_deterministic(spark, labels):
    ids_df = spark.range(5000).select(col("id").alias("doc_id"))
    assert bounded_sample(ids_df, 50).count() == 50
    assert to_multiset(bounded_sample(ids_df, 50)) == to_multiset(
        bounded_sample(ids_df.repartition(3), 50)
    )
    conflicting_labels = labels([(1, 0), (1, 1), (2, 0), (2, None), (None, 1)])
    assert to_multiset(deduplicate_labels(conflicting_labels)) == to_multiset(
        [(1, 1), (2, 0)]
    )
