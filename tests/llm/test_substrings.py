"""Tests for substring deduplication against brute-force n-gram counting."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmfold.llm.lempel_ziv import ReferenceBlock
from firmfold.llm.substrings import SubstringDeduplicator
from firmfold.llm.words import Words
from tests.llm.support import (
    create_docs_df,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
    split_words,
)


def reference_removal_masks(texts, window):
    """Return a boolean mask for each text, marking the words to remove."""
    word_lists = [split_words(text) for text in texts]
    counts = Counter(
        ngram for words in word_lists for ngram in word_ngrams(words, window)
    )
    masks = [[False] * len(words) for words in word_lists]
    for words, mask in zip(word_lists, masks, strict=True):
        for start, ngram in enumerate(word_ngrams(words, window)):
            if counts[ngram] > 1:
                mask[start : start + window] = [True] * window
    return masks


def assert_equals_brute_force(docs_df, deduplicator):
    results = deduplicator.remove(docs_df).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(
        row[:2] for row in docs_df.collect()
    )
    for row, mask in zip(
        results,
        reference_removal_masks([row.text for row in results], deduplicator.window),
        strict=True,
    ):
        expected_words = [
            word
            for word, is_removed in zip(split_words(row.text), mask, strict=True)
            if not is_removed
        ]
        assert (row.n_words, row.n_removed, split_words(row.kept_text)) == (
            len(mask),
            sum(mask),
            expected_words,
        )
        removed_positions = [
            i for span in row.removed_spans for i in range(span.start, span.end)
        ]
        assert removed_positions == [
            i for i, is_removed in enumerate(mask) if is_removed
        ]
        assert any(mask) or row.kept_text == (row.text or "")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("abc", min_size=1, max_size=25).map(" ".join), min_size=1, max_size=5
    ),
    st.integers(1, 7),
)
def test_block_parse_finds_all_repeated_windows(texts, window):
    mask = ReferenceBlock(Words(pa.array(texts))).repeated_words(window)
    assert mask.tolist() == sum(reference_removal_masks(texts, window), [])


def test_finds_repeat_split_by_greedy_parse():
    texts = ["a b c d e f", "a b c x", "c d e f"]
    mask = ReferenceBlock(Words(pa.array(texts))).repeated_words(4)
    assert mask[:6].tolist() == [False, False, True, True, True, True]


@pytest.mark.parametrize("block_segments", [2048, 6])
def test_removes_repeated_passages_even_when_hot_anchor_exceeds_one_block(
    spark, block_segments
):
    passage = generate_text("passage", 70).split()
    base_text = generate_text("story", 300)
    texts = [
        f"{generate_text(n, n)} {' '.join(passage[n % 9 : 34 + n % 37])}\n{generate_text(-n - 99, n % 4)}"
        for n in range(90)
    ]
    texts += [replace_random_words(base_text, n, n) for n in range(12)] + [
        generate_text("hot", 50)
    ] * 50
    texts += [
        f"{generate_text(f'{size}{n}', 9)} {generate_text(f's{size}', size)} end{n}"
        for size in (34, 35, 36)
        for n in (0, 1)
    ]
    deduplicator = SubstringDeduplicator(
        35, block_segments=block_segments, panel_bytes=4000
    )
    assert_equals_brute_force(
        create_docs_df(spark, list(enumerate(texts))), deduplicator
    )


@pytest.mark.parametrize("block_segments", [2048, 40])
def test_handles_periodic_texts_and_tied_anchors(spark, block_segments):
    rng = Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(100)]
    texts += ["x " * 12, "y " * 13, "p q " * 7, "r s t " * 90]
    deduplicator = SubstringDeduplicator(
        12, anchor_words=4, block_segments=block_segments
    )
    assert_equals_brute_force(
        create_docs_df(spark, list(enumerate(texts))), deduplicator
    )


def test_removal_matches_brute_force_with_multi_hop_counts(spark):
    texts = [
        f"{generate_text(n, 30)} {generate_text(f'shared{n % 7 // 2}', 45)} end{n}"
        for n in range(30)
    ]
    deduplicator = SubstringDeduplicator(
        35, block_segments=5, panel_bytes=2000, fan_out=4
    )
    assert_equals_brute_force(
        create_docs_df(spark, list(enumerate(texts))), deduplicator
    )


def test_removal_matches_brute_force_on_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, make_edge_case_documents()), "repeats", "spans", "n_words"
    )
    assert_equals_brute_force(docs_df, SubstringDeduplicator(35))


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_docs_df(
        spark, [(1, " one\ttwo\n\na b  c\nthree \n"), (2, "a b c")]
    )
    results = (
        SubstringDeduplicator(3, anchor_words=2)
        .remove(docs_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in results] == [" one\ttwo\n\nthree \n", ""]
