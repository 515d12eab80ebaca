"""Tests for the array helpers shared by all kernels."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from firmfold.llm.arrays import rebatch_by_key
from firmfold.llm.tasks import bounded_sample
from firmfold.llm.words import Words
from tests.llm.support import fold_case, word_ngrams, split_words

TEXTS = st.lists(st.text(alphabet="aaaAbé\x00 \n\t ", max_size=60), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    pairs = set(zip(expected, words.hashes().tolist(), strict=True))
    assert len(pairs) == len(set(expected)) == len(set(words.hashes()))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_set_overlap_matches_word_ngram_overlap(texts, size):
    hashes, offsets = Words(pa.array(texts, pa.string()), fold_case=True).shingle_sets(
        size
    )
    actual = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    tokenized = [split_words(fold_case(text)) for text in texts]
    expected = [
        set(word_ngrams(words, min(size, len(words)))) - {()} for words in tokenized
    ]
    assert len(hashes) == sum(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_by_key_keeps_groups_intact_and_preserves_rows(
    keys, batch_size, target_size
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    tables = [
        table["key"].to_pylist()
        for table in rebatch_by_key(iter(batches), "key", target_size)
    ]
    assert sum(tables, []) == sorted(keys)
    assert all(previous[-1] < current[0] for previous, current in pairwise(tables))


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, partitions), 50).collect()
        for partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
