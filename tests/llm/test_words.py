from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from retailflow.llm.tasks import map_groups
from retailflow.llm.words import ALPHANUMERIC, VERBATIM, split_words, window_hashes
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("aAb_. \t\n\x00é😀\u00a0", max_size=40), max_size=6
)


def assert_same_equivalence_classes(hashes: list[int], values: list) -> None:
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@given(TEXTS)
@settings(database=None, deadline=None)
def test_split_words_matches_regex_tokenization(texts):
    def tokenize_alphanumeric(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").replace("A", "a")
        )

    for mode, reference_tokenizer in (
        (VERBATIM, words_of),
        (ALPHANUMERIC, tokenize_alphanumeric),
    ):
        words = split_words(pa.array(texts, pa.string()), mode)
        expected = list(map(reference_tokenizer, texts))
        assert words.counts.tolist() == list(map(len, expected))
        assert words.spell(np.arange(len(words.starts))).to_pylist() == sum(
            expected, []
        )
        assert_same_equivalence_classes(words.hashes().tolist(), sum(expected, []))


@given(st.lists(st.sampled_from(["a", "b"]), max_size=80), st.integers(1, 50))
@settings(database=None, deadline=None)
def test_window_hashes_match_iff_windows_are_equal(tokens, window_size):
    words = split_words(pa.array([" ".join(tokens)]), VERBATIM)
    hashes = window_hashes(words.hashes(), window_size)[words.room >= window_size]
    assert_same_equivalence_classes(
        hashes.tolist(),
        [
            tuple(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ],
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(split_words(pa.array(variants), VERBATIM).hashes())) == 100


def test_map_groups_preserves_groups_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(400).selectExpr("id", "bigint(sqrt(id)) AS key")
    groups_df = map_groups(
        df,
        "key",
        lambda batch: {"ids": [batch["id"].to_pylist()]},
        "ids array<long>",
        order="id",
    )
    assert sorted(row.ids for row in groups_df.collect()) == [
        list(range(n * n, (n + 1) ** 2)) for n in range(20)
    ]
