"""Tests that consolidation deduplicates linked rows within their existing partitions."""

from firmfold.plans.directory.addresses import consolidate, resolve_address_fields
from tests.support import to_multiset, shuffled, create_sources


def test_consolidate_deduplicates_without_extra_shuffle(spark):
    location = {"country_code": "xa", "country_name": "norland", "city": "ely"}
    rows = [
        location | {"domain": f"{n}.example", "name": "Mill"} for n in range(20)
    ] * 2
    sources = create_sources(spark, GG=rows, FB=rows, WB=rows)
    addresses_df = consolidate(sources)
    assert sum(shuffled(addresses_df)) == 3 * len(rows)
    assert addresses_df.count() == 20
    assert to_multiset(resolve_address_fields(sources), "combinations") == {(8,): 20}
