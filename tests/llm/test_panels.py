"""Tests for single-hop and multi-hop corpus-wide fingerprint counts against an in-memory count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from firmfold.llm.arrays import mix64, pack, unpack
from firmfold.llm.panels import FAN_OUT, PANEL_BYTES, DistinctTexts
from firmfold.llm.relays import Hop
from firmfold.llm.words import Words
from tests.llm.support import create_docs_df, generate_text, split_words
from tests.support import to_multiset, get_final_plan


@pytest.mark.parametrize("exact", [False, True])
@pytest.mark.parametrize(("fan_out", "hops"), [(FAN_OUT, 1), (8, 2), (4, 3)])
def test_computes_global_word_counts_without_recomputing_hops(
    spark, fan_out, hops, exact
):
    def hash_words(texts):
        return Words(texts).hashes()

    def get_totals(keys, texts, count):
        return {"total": count(hash_words(texts))}

    texts = [
        None,
        "",
        "ha " * 500,
        *(f"the {generate_text(n % 70, 40)}" for n in range(100)),
    ]
    counts = Counter(word for text in set(texts) for word in split_words(text))
    distinct_texts = DistinctTexts(
        create_docs_df(spark, list(enumerate(texts))), 600, fan_out
    )
    totals_df = distinct_texts.map_with_counts(
        hash_words, get_totals, "total long", exact=exact
    )
    assert to_multiset(totals_df) == Counter(
        (counts[word],) for word in counts.elements()
    )
    assert get_final_plan(totals_df).count("FlatMapGroupsInArrow") == hops + 1


def test_reports_batch_many_fingerprints_per_row_at_100_tb_scale():
    n_panels = 100 * 10**12 // PANEL_BYTES
    first_hop, _ = Hop.route(n_panels, FAN_OUT, exact=False)
    reports = first_hop.report(n_panels - 1, mix64(np.arange(600_000)))
    assert len(reports) <= 600_000 // 100


def test_relay_sums_counts_without_32_bit_overflow():
    first_hop, second_hop = Hop.route(4, 2, exact=True)
    reports = pa.concat_tables(
        first_hop.report(panel, mix64(np.arange(1))) for panel in (0, 2)
    )
    max_counts = pack(np.full(2, 2**32 - 1, np.uint32), np.arange(3))
    forwarded = second_hop.pass_on(
        first_hop, reports.drop("counts").append_column("counts", max_counts)
    )
    assert unpack(second_hop.answer(forwarded)["totals"], np.int64)[0].tolist() == [
        2**33 - 2
    ]
