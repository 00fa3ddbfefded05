from __future__ import annotations

import math
import re

import pytest

from retailflow.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_random_words

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], containment: float = 1.0
) -> list[tuple]:
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def is_match(window, candidate):
        if containment == 1:
            return window == candidate
        trigram_matches = [
            window[i : i + 3] == candidate[i : i + 3]
            for i in range(max(len(window) - 2, 1))
        ]
        return sum(trigram_matches) >= math.ceil(containment * len(trigram_matches))

    tokenized = [(item_id, tokenize(text)) for item_id, text in items]
    windows = [
        (item, words[i : i + 10])
        for item, words in tokenized
        for i in range(max(len(words) - 9, bool(words)))
    ]
    result = []
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, window in windows if doc_id is not None else ():
            for start in range(len(words) - len(window) + 1):
                if is_match(window, words[start : start + len(window)]):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        result.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return result


def test_window_matching_ignores_case_and_punctuation(spark):
    question = generate_random_words("question", 14)
    items = [
        (1, " ".join(question)),
        (20, " ".join(question[2:12])),
        (3, "Two words"),
        (4, "ÉTÉ"),
        (None, "no id"),
    ]
    items += [items[0], (1, "same id"), *enumerate(EDGE_CASE_TEXTS, start=100)]
    texts = [
        "Start: " + ", ".join(question).upper() + "!",
        " ".join(question[:9]),
        " ".join(question[4:]),
        " ".join(question[:5] + ["gap"] + question[5:]),
        " ".join(generate_random_words("book", 100_000) + question[:10]),
        "two_words two",
        "words été ÉtÉ, no id; same-id",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(result_df.collect(), brute_force_contamination(rows, items))


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_prefix_filter_has_no_false_negatives_on_random_text(
    spark_without_broadcasts, containment
):
    spark = spark_without_broadcasts
    rows = [
        (doc_id, " ".join(generate_random_words(doc_id, doc_id * 2, vocabulary=2)))
        for doc_id in range(40)
    ]
    items = [
        (size, " ".join(generate_random_words(-size, size, vocabulary=2)))
        for size in (5, 9, 10, 11, 16)
    ]
    result_df = find_contamination(
        documents(spark, rows),
        documents(spark, items, ITEMS_SCHEMA),
        containment=containment,
    )
    assert_same_rows(
        result_df.collect(), brute_force_contamination(rows, items, containment)
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    assert_same_rows(
        drop_contaminated(docs_df, documents(spark, [], ITEMS_SCHEMA)).collect(),
        docs_df.collect(),
    )
