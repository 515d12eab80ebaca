"""Tests for external list enrichment against a brute-force reference, using synthetic data."""

import random
import re
from collections import Counter

from firmfold.plans.directory.addresses import ADDRESS_COLUMNS
from firmfold.plans.ingest.legacy import read_encoded_csv, read_fixed_width
from firmfold.plans.matching.enrichment import enrich_company_list, enrich_list
from firmfold.sources.catalog import build_string_schema
from tests.support import to_multiset, create_df, reference_similarity

LIST_COLUMNS = ("domain", "name", "address", "phone")
TIE_BREAK_COLUMNS = ("company_name", "address", "phone", "category", "domain")


def random_record(rng):
    def random_text(*words):
        return rng.choice(
            [None, "", "?", *[" ".join(rng.sample(words, rng.randint(1, 3)))] * 9]
        )

    name = random_text("Acme", "bakery", "Mill", "mills", "Zoë", "ltd")
    return {
        "domain": rng.choice([None, "a.test", "A.test", *["platform.example"] * 3]),
        "name": name,
        "company_name": name or "?",
        "address": random_text("1", "12", "Oak", "Elm", "Road", "rd"),
        "phone": rng.choice(
            [None, "555010", "+1 555 0100", "15550100", f"1555{rng.random():.2f}"]
        ),
        "category": rng.choice([None, "food", "trade"]),
    }


def reference_enrichment(record, directory):
    def get_phone_digits(row):
        return re.sub("[^0-9]", "", row["phone"] or "")

    def is_candidate(entry):
        same_domain = (
            record["domain"] is not None and entry["domain"] == record["domain"]
        )
        return same_domain or (
            len(get_phone_digits(record)) >= 7
            and get_phone_digits(entry) == get_phone_digits(record)
        )

    def compute_scores(entry):
        name_score = reference_similarity(record["name"], entry["company_name"])
        return name_score, reference_similarity(record["address"], entry["address"])

    def sort_key(entry):
        return -sum(compute_scores(entry)), *(
            (entry[c] is None, entry[c] or "") for c in TIE_BREAK_COLUMNS
        )

    if not (candidates := list(filter(is_candidate, directory))):
        return 0, *[None] * 7
    best = min(candidates, key=sort_key)
    return (
        len(candidates),
        best["domain"],
        *(best[c] for c in TIE_BREAK_COLUMNS[:-1]),
        *compute_scores(best),
    )


def test_enrich_list_selects_best_candidate_per_record(spark, either_route):
    rng = random.Random(0)
    directory, input_rows = (
        [random_record(rng) for _ in range(size)] for size in (90, 70)
    )
    input_rows += input_rows[:3]
    enriched_df = enrich_list(
        create_df(spark, input_rows, build_string_schema(LIST_COLUMNS)),
        create_df(spark, directory, build_string_schema(ADDRESS_COLUMNS)),
    )
    expected = Counter(
        (*map(row.get, LIST_COLUMNS), *reference_enrichment(row, directory))
        for row in input_rows
    )
    assert to_multiset(enriched_df) == expected


def test_enrich_company_list_covers_all_valid_legacy_records(spark, sample_dir):
    enriched_table = enrich_company_list(spark, sample_dir).toArrow()
    legacy_df = read_encoded_csv(spark, sample_dir).union(
        read_fixed_width(spark, sample_dir)
    )
    key_columns = "file_id", "record_no", "name"
    assert to_multiset(enriched_table, *key_columns) == to_multiset(
        legacy_df, *key_columns
    )
    match_results = to_multiset(enriched_table, "candidates", "name_score")
    assert all(
        (candidate_count == 0) == (score is None)
        for candidate_count, score in match_results
    )
