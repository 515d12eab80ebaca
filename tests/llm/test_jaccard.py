"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from firmfold.llm import jaccard
from firmfold.llm.jaccard import JaccardJoin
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
from tests.support import to_multiset


def shingles(text, size):
    words = split_words(fold_case(text))
    return set(word_ngrams(words, min(size, len(words)))) - {()}


def reference_links(rows, join):
    shingle_sets = [shingles(text, join.shingle_words) for _, text in rows]
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(rows)), 2)
    }
    return shingle_sets, {
        (a, b): overlap
        for (a, b), overlap in overlaps.items()
        if overlap
        and 100 * overlap
        >= join.percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def reference_components(rows, join):
    shingle_sets, links = reference_links(rows, join)
    components = [{n} for n in range(len(rows))]
    for a, b in links:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    degree = Counter(node for link in links for node in link)
    doc_ids = [
        {rows[node][0] for node in component} - {None} for component in components
    ]
    return Counter(
        (rows[n][0], len(shingle_sets[n]), min(doc_ids[n], default=None), degree[n])
        for n in range(len(rows))
    )


def make_near_duplicate_documents():
    """Build near-duplicates above and below each threshold, an edit chain and common boilerplate."""
    rng = Random(1)
    boilerplate = generate_text("boilerplate", 50)
    chain = [generate_text("chain", 100)]
    texts = [
        replace_random_words(
            generate_text(n % 5, 40 + 30 * (n % 5)), n, rng.randrange(4)
        )
        for n in range(150)
    ]
    texts += [f"{boilerplate} {generate_text(f'own{n}', n % 12)}" for n in range(60)]
    for step in range(30):
        chain.append(replace_random_words(chain[-1], step, 1))
    texts += chain + [generate_text("hot", 80)] * 120
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(4, 85),
        JaccardJoin(5, 80, block_rows=7, panel_bytes=2000),
        JaccardJoin(1, 50, block_entries=900),
        JaccardJoin(4, 85, panel_bytes=5000, fan_out=4),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, join):
    rows = make_near_duplicate_documents()
    components_df = join.components(create_docs_df(spark, rows), count_links=True)
    assert to_multiset(components_df.drop("text_id")) == reference_components(
        rows, join
    )


def test_components_match_brute_force_on_edge_case_rows(spark, tiny_budget):
    rows = [
        *make_edge_case_documents(),
        (99, replace_random_words(generate_text("long", 150_000), 0, 500)),
    ]
    join = JaccardJoin(4, 85)
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows), "component_id", "first_id"
    )
    components_df = join.components(docs_df, count_links=True)
    assert to_multiset(components_df.drop("text_id")) == reference_components(
        rows, join
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def spy_multiply(matrix, routes, *args):
        route_counts.append(routes.count())
        return original_multiply(matrix, routes, *args)

    route_counts = []
    original_multiply = jaccard._IncidenceMatrix._multiply
    base_text = generate_text("story", 200)
    monkeypatch.setattr(jaccard._IncidenceMatrix, "_multiply", spy_multiply)
    texts = [replace_random_words(base_text, n, 1) for n in range(3000)]
    texts += [f"{base_text} {generate_text('tail', 30)} {n}" for n in range(2)] + [
        replace_random_words(base_text, 0, 9)
    ]
    components_df = JaccardJoin(4, 85, block_rows=32).components(
        create_docs_df(spark, list(enumerate(texts)))
    )
    assert to_multiset(components_df, "component_id") == {(0,): 3002, (3002,): 1}
    assert sum(route_counts) < 5 * len(texts)


def test_pairs_returns_all_distinct_text_pairs_at_or_above_threshold(spark):
    words = generate_text("edge", 23).split()
    rows = [
        *make_near_duplicate_documents(),
        *((1000 + size, " ".join(words[:size])) for size in (19, 20, 23)),
    ]
    distinct_rows = sorted(
        (doc_id, text) for text, doc_id in {t: i for i, t in reversed(rows)}.items()
    )
    join = JaccardJoin(4, 85, block_rows=9)
    links = reference_links(distinct_rows, join)[1]
    expected = Counter(
        (distinct_rows[a][0], distinct_rows[b][0], overlap)
        for (a, b), overlap in links.items()
    )
    assert (1020, 1023, 17) in expected and (1019, 1023, 16) not in expected
    assert (
        to_multiset(
            join.pairs(create_docs_df(spark, rows)), "left_id", "right_id", "overlap"
        )
        == expected
    )


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    text_c = generate_text(3, 100)
    rows = [
        (5, text_a),
        (3, replace_random_words(text_a, 0, 1)),
        (3, replace_random_words(text_a, 0, 1)),
        (None, text_a),
        (3, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (7, None), (8, ""), (8, "")]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows), "identity", "repeat"
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[1], (3, text_b), (None, text_c), (7, None), (8, "")]
    )
