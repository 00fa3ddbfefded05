"""A toxicity classifier regularised to reduce bias against mentions of identity groups.

The model is a logistic regression on how far a text's counts of selected words
and stems exceed those expected in a clean text of the same length. Abusive
training examples often mention a group, so a naive model learns the identity term
itself. To counter this, each labelled sentence with an identity term is paired with
copies that mention other groups, and training penalises differences between their scores
(counterfactual logit pairing; Garg et al., 2019).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, log, when, xxhash64

from retailflow.llm.tasks import (
    Batches,
    flatten,
    unflatten,
    map_texts,
    checkpoint_to_storage,
    text_slices,
)
from retailflow.llm.words import (
    ALPHANUMERIC,
    Words,
    isin_hashes,
    mix64,
    split_words,
    hash_with_tags,
    to_utf8_bytes,
    window_hashes,
)

# Each tuple lists identity terms that are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
        "refugees",
    ),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
)
REJECT_THRESHOLD = 0.7

_STEM_BYTES = (4, 6, 8)
_MAX_DOUBLINGS = 3
# Smoothing pseudocount: an unseen feature may still have an expected count of three (the rule of three).
_UNSEEN = 3
_TYPICAL_WORD_COUNT = 200
_SENTENCE = re.compile(rb"[^.!?\n]+")
# Critical value of the G-test at p = 0.001.
_MIN_EVIDENCE = 10.83
# With a large sample, even stop words pass the G-test. A feature must also be
# this many times as frequent in toxic examples as in clean ones.
_MIN_LIFT = 3
_TRAINING_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression with one weight per hash in ``features``, a final weight for text length, and a bias.

    ``clean_rates`` holds each feature's expected frequency per byte of clean text.
    """

    features: np.ndarray
    clean_rates: np.ndarray
    weights: np.ndarray
    bias: float
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts as a sparse matrix of row indices, feature indices and values, sorted by row."""
        words = split_words(texts, ALPHANUMERIC)
        vocabulary = pa.array(self.features)
        n_weights = len(self.weights)
        flat_indices = [np.arange(len(texts)) * n_weights + len(vocabulary)]
        for rows, hashes in _extract_features(words, self.identity_terms):
            feature_indices = (
                pc.index_in(pa.array(hashes.view(np.int64)), vocabulary)
                .fill_null(-1)
                .to_numpy()
            )
            flat_indices.append(
                rows[feature_indices >= 0] * n_weights
                + feature_indices[feature_indices >= 0]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, feature_indices = np.divmod(flat_indices, n_weights)
        expected_counts = (
            np.diff(words.text_starts)[rows]
            * np.append(self.clean_rates, 0)[feature_indices]
        )
        values = np.clip(
            np.log2((1 + counts) / (1 + expected_counts)), 0, _MAX_DOUBLINGS
        )
        values[feature_indices == len(vocabulary)] = -np.log1p(
            words.counts / _TYPICAL_WORD_COUNT
        )
        return rows, feature_indices, values.astype(np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, feature_indices, values = self.encode(texts)
        return _sigmoid(
            self.bias
            + np.bincount(rows, values * self.weights[feature_indices], len(texts))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 40_000,
    max_features: int = 2048,
) -> ToxicityModel:
    """Train a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Other labels and rows with a null id are ignored, null text is treated as
    empty, and conflicting labels resolve to toxic. With no training examples,
    every text scores 0.5.

    :param fairness: weight of the counterfactual penalty; 0 disables it.
    :param max_examples: maximum number of labelled documents, sampled by id hash, and of distinct
        counterfactual pairs. Only their encoded features are collected to the driver for fitting.
    :param max_features: maximum number of features; those most informative about the label are selected.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = checkpoint_to_storage(
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "toxic")
        .distinct()
    )

    top_features = (
        _select_features(examples, identity_terms).limit(max_features).toArrow()
    )
    features, clean_rates, evidence = (
        column.to_numpy() for column in top_features.columns
    )
    model = ToxicityModel(
        features, clean_rates, np.zeros(len(features) + 1), 0.0, identity_terms
    )
    encoded = map_texts(
        examples,
        partial(_encode, model=model),
        "features array<int>, values array<float>, toxic long",
    )
    pairs = map_texts(
        examples,
        partial(_counterfactuals, model=model),
        "original array<long>, swapped array<long>",
    )
    pair_diffs = pairs.selectExpr(
        "array_except(original, swapped) AS lost",
        "array_except(swapped, original) AS gained",
    )
    weights, bias = _fit(
        _top_row_counts(encoded, max_examples),
        _top_row_counts(pair_diffs, max_examples),
        evidence,
        fairness,
    )
    return replace(model, weights=weights, bias=bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row. Null and empty texts are scored on the bias alone."""

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "score": model.scores(batch["text"])}

    return map_texts(
        docs.select(col("doc_id").cast("long"), "text"),
        score_batch,
        "doc_id long, score double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Keep documents that score below ``threshold``, preserving all columns. Requires no shuffle."""

    def filter_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(model.scores(batch["text"]) < threshold)
            for batch in text_slices(batches)
        )

    return docs.mapInArrow(filter_partition, docs.schema)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _term_hashes(identity_terms: Sequence[Sequence[str]]) -> np.ndarray:
    return split_words(
        pa.array(map(" ".join, identity_terms), pa.string()), ALPHANUMERIC
    ).hashes()


def _extract_features(
    words: Words, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for unigrams, stems of longer words, and bigrams containing an identity term."""
    rows, hashes = words.rows, words.hashes()
    yield rows, hashes
    for size in _STEM_BYTES:
        long_enough = words.ends - words.starts >= size
        yield rows[long_enough], mix64(words.hashes(size)[long_enough])
    is_identity_term = isin_hashes(hashes, _term_hashes(identity_terms))
    if is_identity_term.any():
        bigram_mask = (is_identity_term | np.roll(is_identity_term, -1)) & (
            words.room > 1
        )
        yield rows[bigram_mask], window_hashes(hashes, 2)[bigram_mask]


def _select_features(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Select features significantly more common in toxic examples, by descending ``evidence`` (the G statistic)."""

    def count_features(batch: pa.RecordBatch) -> dict:
        rows, hashes = map(
            np.concatenate,
            zip(
                *_extract_features(
                    split_words(batch["text"], ALPHANUMERIC), identity_terms
                )
            ),
        )
        distinct = np.unique(hash_with_tags(mix64(hashes), rows), return_index=True)[1]
        features, feature_indices, doc_freq = np.unique(
            hashes[distinct], return_inverse=True, return_counts=True
        )
        toxic_freq = np.bincount(
            feature_indices[batch["toxic"].to_numpy()[rows[distinct]] == 1],
            minlength=len(features),
        )
        return {
            "feature": features.view(np.int64),
            "held": doc_freq,
            "toxic": toxic_freq,
        }

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )

    total_exprs = (
        "count(*)",
        "count_if(toxic = 1)",
        "coalesce(sum(1 + octet_length(text)) FILTER (WHERE toxic = 0), 1)",
    )
    n_docs, n_toxic, clean_bytes = (
        lit(float(value)) for value in examples.selectExpr(*total_exprs).first()
    )
    counts = map_texts(
        examples, count_features, "feature long, held long, toxic long"
    ).groupBy("feature")
    doc_freq = col("held")
    toxic_freq = col("toxic")
    split_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_docs - doc_freq
    )
    return (
        counts.agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic"))
        .filter(
            toxic_freq * (n_docs - n_toxic)
            > _MIN_LIFT * (doc_freq - toxic_freq) * n_toxic
        )
        .withColumn("clean_rate", (doc_freq - toxic_freq + _UNSEEN) / clean_bytes)
        .select(
            "feature",
            "clean_rate",
            (2 * (split_log_likelihood - log_likelihood(n_toxic, n_docs))).alias(
                "evidence"
            ),
        )
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "feature")
    )


def _encode(batch: pa.RecordBatch, model: ToxicityModel) -> dict:
    rows, feature_indices, values = model.encode(batch["text"])
    features = unflatten(rows, feature_indices.astype(np.int32), len(batch))
    values = unflatten(rows, values, len(batch))
    return {"features": features, "values": values, "toxic": batch["toxic"]}


def _counterfactuals(batch: pa.RecordBatch, model: ToxicityModel) -> dict:
    """Pair the features of each sentence containing an identity term with those of each term-swapped variant."""
    replacements = {
        term.encode(): [other.encode() for other in group if other != term]
        for group in model.identity_terms
        for term in group
    }
    words = split_words(batch["text"], ALPHANUMERIC)
    matching_rows = np.unique(
        words.rows[isin_hashes(words.hashes(), _term_hashes(model.identity_terms))]
    )
    pairs: dict[str, list] = {"original": [], "swapped": []}
    for sentence in _SENTENCE.findall(
        b"\n".join(to_utf8_bytes(batch["text"].take(matching_rows)))
    ):
        tokens = sentence.translate(ALPHANUMERIC).split()
        for term in replacements.keys() & tokens:
            variants = [
                b" ".join(new if old == term else old for old in tokens)
                for new in (term, *replacements[term])
            ]
            original, *swapped = unflatten(
                *model.encode(pa.array(variants))[:2], len(variants)
            ).to_pylist()
            pairs["original"] += [original] * len(swapped)
            pairs["swapped"] += swapped
    return pairs


def _top_row_counts(df: DataFrame, limit: int) -> dict[str, pa.Array]:
    """Collect the ``limit`` most frequent distinct rows with their ``count``."""
    row_counts = df.groupBy(*df.columns).count()
    table = (
        row_counts.orderBy(desc("count"), xxhash64(*df.columns)).limit(limit).toArrow()
    )
    return {name: table[name].combine_chunks() for name in table.column_names}


def _fit(
    examples: dict, pair_diffs: dict, evidence: np.ndarray, fairness: float
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus an L2 penalty and the squared logit gaps of counterfactual pairs, using Rprop.

    Weights are constrained to be non-negative, so no choice of benign words can mask
    abuse. Features with less evidence are regularised more strongly.
    """
    n_weights = len(evidence) + 1
    (rows, columns), (_, values) = flatten(examples["features"]), flatten(
        examples["values"]
    )
    labels, counts, pair_counts = (
        array.to_numpy()
        for array in (examples["toxic"], examples["count"], pair_diffs["count"])
    )
    lost = flatten(pair_diffs["lost"])
    gained = flatten(pair_diffs["gained"])
    pair_rows, pair_columns = map(np.concatenate, zip(lost, gained))
    signs = np.repeat([1, -1], [len(lost[0]), len(gained[0])])
    l2_strength = np.append(_MIN_EVIDENCE / evidence, 1) ** 2

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        errors = counts * (
            _sigmoid(bias + np.bincount(rows, values * weights[columns], len(labels)))
            - labels
        )
        logit_gaps = pair_counts * np.bincount(
            pair_rows, signs * weights[pair_columns], len(pair_counts)
        )
        pair_grad = np.bincount(pair_columns, signs * logit_gaps[pair_rows], n_weights)
        weight_grad = (
            np.bincount(columns, values * errors[rows], n_weights)
            + l2_strength * weights
            + fairness * pair_grad
        )
        return np.append(weight_grad, errors.sum() + _sigmoid(bias) - 0.5)

    params = np.zeros(n_weights + 1)
    step_sizes = np.full(n_weights + 1, 0.05)
    last_sign = np.zeros(n_weights + 1)
    for _ in range(_TRAINING_STEPS):
        grad_sign = np.sign(compute_gradient(params[:-1], params[-1]))
        sign_flipped = grad_sign * last_sign < 0
        step_sizes = np.minimum(step_sizes * np.where(sign_flipped, 0.5, 1.2), 0.25)
        last_sign = np.where(sign_flipped, 0, grad_sign)
        params -= step_sizes * last_sign
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
