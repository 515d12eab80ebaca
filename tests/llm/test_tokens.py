"""Tests for the two-tier token lookup against full-text encoding by the tokenizers library."""

from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmfold.llm.queries import token_counts
from firmfold.llm.tokens import Encoder, TokenLookup, default_vocabulary
from tests.llm.support import (
    create_docs_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan, read_table_rows

FRAGMENTS = (
    *(
        "a",
        "the",
        "É",
        "日本",
        "7",
        "½",
        "'",
        "'s",
        "'ll",
        "re",
        "!",
        "_",
        "’",
        "😀",
        "́",
        "\x00",
    ),
    *(" ", " ", "\n", "\t", " ", "　", "\x1c", "\x85", "<|endoftext|>", "<|", "|>"),
)
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    max_size=6,
)


@pytest.fixture(scope="module")
def encoder():
    """Return an encoder with a cache small enough to force frequent resets."""
    small_cache_encoder = Encoder(
        Path(default_vocabulary()).read_text(encoding="utf-8"), 32, with_ids=True
    )
    small_cache_encoder.learn(pa.chunked_array([[b" the", b"a", "É".encode()]]))
    return small_cache_encoder


def assert_same_ids(encoder, library_ids, texts):
    token_ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    encoded = [token_ids[start:end].tolist() for start, end in pairwise(bounds)]
    assert encoded == list(map(library_ids, texts))


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_token_ids_match_library(encoder, library_ids, texts):
    assert_same_ids(encoder, library_ids, texts)


def test_pretokenization_matches_library_across_character_classes(encoder, library_ids):
    characters = [
        chr(code_point)
        for code_point in range(1 << 16)
        if not 0x4E10 < code_point < 0xF900
    ]
    assert_same_ids(
        encoder, library_ids, [f"a{c}a 1{c}1 !{c}! {c}'s{c}  {c}" for c in characters]
    )


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, library_ids):
    rows = make_edge_case_documents()
    lookup = TokenLookup(table_entries=50, cache_entries=100)
    counts_df = lookup.count_tokens(
        with_conflicting_columns(create_docs_df(spark, rows), "n_tokens")
    )
    expected = Counter(
        (doc_id, "extra", len(library_ids(text))) for doc_id, text in rows
    )
    assert to_multiset(counts_df, "doc_id", "result", "n_tokens") == expected
    assert "Exchange" not in get_final_plan(counts_df)


def test_sample_corpus_token_counts_match_library(spark, sample_dir, library_ids):
    rows = read_table_rows(sample_dir, "documents")
    doc_stats = [
        (row["doc_id"], len(row["text"].encode()), len(library_ids(row["text"])))
        for row in rows
    ]
    assert to_multiset(token_counts(spark, sample_dir)) == Counter(
        (*stats, stats[2] > 512) for stats in doc_stats
    )


def test_rejects_non_byte_level_tokenizer(spark):
    lookup = TokenLookup(str(Path(default_vocabulary()).with_name("word_bpe_49k.json")))
    with pytest.raises(ValueError, match="byte-level"):
        lookup.count_tokens(create_docs_df(spark, []))
