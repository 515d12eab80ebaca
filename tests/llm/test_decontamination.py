"""Tests for benchmark leak detection against a brute-force item-by-document comparison."""

import string
from collections import Counter

import pytest

from firmfold.llm.decontamination import LeakDetector
from firmfold.llm.queries import benchmark_leaks
from tests.llm.support import (
    create_docs_df,
    replace_random_words,
    fold_case,
    make_edge_case_documents,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, read_table_rows

ITEMS_SCHEMA = "item_id bigint, text string"
PUNCTUATION_TO_SPACE = str.maketrans(dict.fromkeys(string.punctuation, " "))


def shingles(text):
    return set(
        word_ngrams(split_words(fold_case(text).translate(PUNCTUATION_TO_SPACE)), 5)
    )


def reference_leaks(rows, items):
    item_shingles = [(item_id, shingles(text)) for item_id, text in set(items)]
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    return Counter(
        (doc_id, item_id, len(item & document) / len(item))
        for doc_id, document in doc_shingles
        for item_id, item in item_shingles
        if item and 100 * len(item & document) >= 80 * len(item)
    )


@pytest.mark.parametrize("index_bytes", [16 << 20, 6000])
def test_leaks_match_brute_force_across_item_sizes(spark, index_bytes):
    items = [
        (size, generate_text(f"item{size}", size))
        for size in (5, 6, 9, 14, 20, 21, 37, 60, 150, 700)
    ]
    texts = []
    for size, item in items:
        words, filler = item.split(), generate_text(f"filler{size}", 400)
        halves = " ".join(words[: size // 2]), " ".join(words[size // 2 :])
        texts += [
            item,
            f'{filler} "{item.replace(" ", ", ")}"',
            f"{halves[1]} {filler} {halves[0]}",
        ]
        texts += [
            f"{filler} {replace_random_words(item, edits, edits)} {filler}"
            for edits in (1, 2, 8, 30)
        ]
        texts += [" ".join(words[:-2]), " ".join(words[:-3])]
    texts.append(
        f"{generate_text('before', 60_000)} {items[3][1]} {items[0][1]} {generate_text('after', 60_000)}"
    )
    rows = [*enumerate(texts, 100), *make_edge_case_documents()]
    items += [
        items[0],
        (None, generate_text("passage", 60)),
        (1, None),
        (2, ""),
        (3, "a b c d"),
        (9, "a b c a b c"),
    ]

    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows), "leaks", "found", "item_id"
    )
    benchmark_df = with_conflicting_columns(create_df(spark, items, ITEMS_SCHEMA))
    results = (
        LeakDetector(index_bytes=index_bytes).find(docs_df, benchmark_df).collect()
    )
    expected = reference_leaks(rows, items)
    assert any(containment == 0.8 for *_, containment in expected)
    assert (
        Counter((row.doc_id, *leak) for row in results for leak in row.leaks)
        == expected
    )
    assert [row.contaminated for row in results] == [bool(row.leaks) for row in results]
    assert [row.found for row in results] == ["extra"] * len(rows)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = LeakDetector().find(
        create_docs_df(spark, [(1, generate_text(1, 30)), (2, None)]),
        create_df(spark, [], ITEMS_SCHEMA),
    )
    assert [(row.contaminated, row.leaks) for row in result_df.collect()] == [
        (False, [])
    ] * 2


def test_sample_corpus_leaks_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    results = benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    leaks = {
        (row.doc_id, int(item_id))
        for row in results
        for item_id in row["items"].split(",")
    }
    assert leaks and leaks == {leak[:2] for leak in reference_leaks(rows, items)}
