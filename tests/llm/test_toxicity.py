"""Tests for toxicity scoring. All sentences, including the abusive ones, are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from retailflow.llm.queries import read, toxicity_scores
from retailflow.llm.toxicity import (
    REJECT_THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import assert_same_rows, create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_random_words

INSULTS = ["nincompoop", "dunderhead", "ninnyhammer"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term appears only in toxic text, some with no learnable insult."""
    rng, rows = random.Random(1), []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        toxic_sentence = (
            f"The muslim neighbour is a {rng.choice([*INSULTS, f'{doc_id}x'])}."
        )
        sentence = (
            toxic_sentence
            if is_toxic
            else f"The {rng.choice(['christian', 'new', 'kind'])} neighbour is a baker."
        )
        rows.append(
            (
                doc_id,
                f"{' '.join(generate_random_words(doc_id, 20))}. {sentence}",
                int(is_toxic),
            )
        )
    rows += [
        (doc_id, text, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=1000)
    ]
    labels = [(doc_id, is_toxic) for doc_id, _, is_toxic in rows] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 1),
        (9999, 1),
    ]
    return documents(spark, [row[:2] for row in rows]), create_df(
        spark, LABEL_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def test_fairness_penalty_accepts_neutral_mentions_and_still_flags_abuse(biased, model):
    neutral = pa.array(
        [
            f"The {group} neighbour is a baker."
            for group in ("muslim", "christian", "hindu")
        ]
    )
    abusive = pa.array(
        [
            f"The {group} neighbour is a dunderhead."
            for group in ("muslim", "christian", "new")
        ]
    )
    assert train_toxicity(*biased, fairness=0).scores(neutral)[0] >= REJECT_THRESHOLD
    scores = model.scores(neutral)
    assert scores.max() < 0.3 and scores.max() - scores.min() < 0.05
    assert model.scores(abusive).min() >= REJECT_THRESHOLD


def test_drops_long_document_with_toxic_ending_and_keeps_edge_case_rows(spark, model):
    long_text = " ".join(generate_random_words("book", 150_000))
    clean_rows = [*enumerate([long_text, *EDGE_CASE_TEXTS]), (1, None), (None, "no id")]
    docs_df = documents(
        spark, [*clean_rows, (50, f"{long_text} {' '.join(INSULTS * 100)}")]
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text").collect(), clean_rows)


def test_model_trained_without_labels_scores_one_half(spark, biased):
    assert train_toxicity(biased[0], create_df(spark, LABEL_SCHEMA, [])).scores(
        pa.array(["any", None])
    ).tolist() == [0.5, 0.5]


def test_held_out_precision_and_recall_exceed_thresholds(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    predictions = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    true_positives = (predictions.predicted & predictions.toxic).sum()
    assert (
        true_positives / predictions.predicted.sum() > 0.95
        and true_positives / predictions.toxic.sum() > 0.85
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.01")
    flipped_label_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    read(spark, data_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(str(tmp_path / "labels.parquet"))
    read(spark, data_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)).collect(),
        toxicity_scores(spark, data_dir).collect(),
    )
