"""Enrich an external company list with matches from the consolidated directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from firmfold.functions.similarity import form_similarity
from firmfold.functions.text import fingerprint, extract_phone_digits
from firmfold.operators.frames import (
    pushdown_barrier,
    alias_columns,
    repartition_small_scan,
)
from firmfold.operators.gram_masks import only_in
from firmfold.operators.joins import skew_join, lookup
from firmfold.operators.similarity_join import score_upper_bound, with_text_signature
from firmfold.plans.directory.addresses import consolidate
from firmfold.plans.ingest.legacy import parse_valid_records
from firmfold.sources.tables import read_sources, read_table
from firmfold.workspace import checkpoint, checkpoint_all

# Columns copied from the matched entry, in tie-breaking order.
_ENRICHMENT_COLUMNS = ("company_name", "address", "phone", "category", "domain")
_SCORED_COLUMNS = ("name", "address")


def enrich_list(records: DataFrame, directory: DataFrame) -> DataFrame:
    """Enrich each record (domain, name, address, phone) with its most similar directory entry.

    `candidates` counts the entries sharing the record's domain or phone digits. The entry with the
    highest sum of `name_score` and `address_score` supplies the `match_` columns. Ties are broken
    by ascending value, nulls last. The match and score columns are null if there is no candidate.
    """
    phone_digits = extract_phone_digits("phone")
    records = records.withColumn("number", phone_digits)
    records, directory = checkpoint_all(
        [
            records.withColumn(
                "ask", fingerprint("domain", "number", "name", "address")
            ),
            directory.withColumns(
                {"number": phone_digits, "entry": monotonically_increasing_id()}
            ),
        ]
    )
    queries = records.select("ask", "domain", "number", "name", "address").distinct()
    matches = _count_candidates(queries, directory).join(
        _find_best_matches(queries, directory), "ask", "left"
    )
    return lookup(records, matches, ["ask"]).drop("ask", "number")


def _count_candidates(queries: DataFrame, directory: DataFrame) -> DataFrame:
    """Count domain or phone matches by inclusion-exclusion, without materializing the pairs."""
    join_keys = {
        "by_domain": ["domain"],
        "by_phone": ["number"],
        "by_both": ["domain", "number"],
    }
    for name, keys in join_keys.items():
        queries = lookup(
            queries, directory.groupBy(*keys).agg(count("*").alias(name)), keys
        )
    by_domain, by_phone, by_both = map(zeroifnull, join_keys)
    return queries.select("ask", (by_domain + by_phone - by_both).alias("candidates"))


def _find_best_matches(queries: DataFrame, directory: DataFrame) -> DataFrame:
    """Find each query's best match, using its likeliest candidate's score as a lower bound.

    Queries on a shared platform domain have very many candidates. These are paired in a tiled
    skew join, where comparing bigram bitsets prunes nearly all of them before scoring.
    """
    entries = directory.withColumns(
        {"name": col("company_name"), "match": struct(*_ENRICHMENT_COLUMNS)}
    )
    left, right = checkpoint_all(
        [
            _prepare_join_side(queries, "left", "ask"),
            _prepare_join_side(entries, "right", "entry", "match"),
        ]
    )
    prefix_pairs = [(f"left_{field}", f"right_{field}") for field in _SCORED_COLUMNS]
    scores = [
        form_similarity(f"{lhs}_form", f"{rhs}_form") for lhs, rhs in prefix_pairs
    ]
    distance = sum(only_in(lhs, rhs) + only_in(rhs, lhs) for lhs, rhs in prefix_pairs)
    nearest_entries = (
        _join_on_blocking_key(left, right)
        .groupBy("ask")
        .agg(min_by("entry", distance).alias("entry"))
    )
    seed_pairs = lookup(
        left.join(nearest_entries, "ask"), right.drop("key"), ["entry"], "inner"
    )
    bounded_queries = checkpoint(
        seed_pairs.select(*left.columns, sum(scores).alias("floor"))
    )

    total_score = col("scores")[0] + col("scores")[1]
    values = [col("match")[column] for column in _ENRICHMENT_COLUMNS]
    sort_key = struct(
        -total_score, *(part for value in values for part in (value.isNull(), value))
    )
    best_matches = (
        _join_on_blocking_key(bounded_queries, right)
        .filter(sum(score_upper_bound(*pair) for pair in prefix_pairs) >= col("floor"))
        .withColumn("scores", pushdown_barrier(array(*scores)))
        .filter(total_score >= col("floor"))
        .groupBy("ask")
        .agg(min_by(struct("match", "scores"), sort_key).alias("best"))
    )
    match_columns = {
        f"match_{column}": col("best.match")[column]
        for column in ("domain", *_ENRICHMENT_COLUMNS)
    }
    score_columns = {
        f"{field}_score": col("best.scores")[i]
        for i, field in enumerate(_SCORED_COLUMNS)
    }
    return best_matches.select("ask", *alias_columns(match_columns | score_columns))


def _join_on_blocking_key(left: DataFrame, right: DataFrame) -> DataFrame:
    left, right = (side.withColumn("key", explode("key")) for side in (left, right))
    return skew_join(left, right, ["key"])


def _prepare_join_side(rows: DataFrame, side: str, *keep_columns: str) -> DataFrame:
    """Select `keep_columns`, the scored columns' text signatures and a blocking `key` array."""
    keys = (concat(lit(f"{column} "), column) for column in ("domain", "number"))
    rows = rows.select(
        *keep_columns, *_SCORED_COLUMNS, array_compact(array(*keys)).alias("key")
    )
    for field in _SCORED_COLUMNS:
        rows = with_text_signature(rows, f"{side}_{field}", field)
    return rows.drop(*_SCORED_COLUMNS)


def enrich_company_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record in the legacy company files with its most similar directory entry."""
    records = parse_valid_records(
        repartition_small_scan(read_table(spark, data_dir, "legacy_files"))
    )
    enriched = enrich_list(records, consolidate(read_sources(spark, data_dir)))
    return enriched.drop("domain", "country_name", "city", "address", "phone")
