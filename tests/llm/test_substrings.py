from __future__ import annotations

import pytest

from retailflow.llm.substrings import remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_random_words, words_of


def brute_force_repeated_substrings(rows: list[tuple], window: int) -> list[tuple]:
    def sliding_windows(words):
        return [
            (start, tuple(words[start : start + window]))
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, passage in sliding_windows(words_of(text)):
            first_doc_ids.setdefault(passage, doc_id)
    result = []
    for doc_id, text in rows:
        words = words_of(text)
        duplicate_starts = [
            start
            for start, passage in sliding_windows(words)
            if doc_id is not None and first_doc_ids[passage] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        result.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                " ".join(w for i, w in enumerate(words) if i not in removed_indices),
            )
        )
    return result


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options: int
) -> None:
    result = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(words_of(row.text)))
        for row in result
    ]
    assert_same_rows(actual, brute_force_repeated_substrings(rows, window))


def test_removes_only_duplicate_passages_of_at_least_fifty_words(spark):
    shared_words = generate_random_words("shared", 120)
    long_doc_words = generate_random_words("book", 150_000)
    texts = [
        *(
            generate_random_words(size, 30)
            + shared_words[:size]
            + generate_random_words(-size, 30)
            for size in (120, 49, 50, 51)
        ),
        generate_random_words("twice", 60) * 2,
        shared_words[:50] + ["between"] + shared_words[70:],
        long_doc_words,
        long_doc_words[-70:] + shared_words,
        ["again"] * 200,
        ["again"] * 50,
        *[shared_words] * 15,
    ]
    rows = [
        *enumerate(map(" ".join, texts), start=-3),
        *enumerate(EDGE_CASE_TEXTS, start=100),
        (None, " ".join(shared_words)),
    ]
    assert_matches_brute_force(spark, [*rows, rows[0], rows[3]], 50)


@pytest.mark.parametrize("window, first_length", [(12, 2), (7, 13), (1, 1)])
def test_matches_brute_force_with_small_vocabulary(
    spark_without_broadcasts, window, first_length
):
    rows = [
        (doc_id, " ".join(generate_random_words(doc_id, doc_id * 3, vocabulary=2)))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(
        spark_without_broadcasts, rows, window, first_length=first_length
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(spark, [(1, "é b c"), (2, "Kept\tline\né  b\nc\n😀 too")])
    row = remove_repeated_passages(docs_df, window=3).filter("doc_id = 2").first()
    assert (row.removed, row.text) == ([(2, 5)], "Kept\tline\n\n😀 too")


def test_search_terminates_when_no_candidates_remain(spark):
    assert_matches_brute_force(
        spark,
        [(doc_id, " ".join(generate_random_words(doc_id, 80))) for doc_id in range(5)],
        50,
    )
