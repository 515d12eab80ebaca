"""Merge linked rows into one record, keeping the best-ranked value of each field."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    least,
    lit,
    struct,
    try_multiply,
    when,
)

from firmfold.operators.frames import all_not_null, alias_columns
from firmfold.operators.joins import (
    JoinFunction,
    JoinSides,
    broadcast_if_small,
    lookup,
    plain_join,
    route_by_skew,
    tiled_join,
)
from firmfold.operators.linking import MAX_LISTED_ROWS, LinkRule

_CANDIDATE_TYPE = "struct<rank: int, value: string>"


def ranked_candidate(value: Column, rank: Column | int) -> Column:
    """Build a (rank, value) candidate for a field, or null for a null value. Lowest rank wins."""
    return when(
        value.isNotNull(), struct(*alias_columns({"rank": rank, "value": value}))
    )


def merge_sources(
    sources: JoinSides,
    rule: LinkRule,
    candidates: Mapping[str, Mapping[str, Column]],
    post_process: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> DataFrame:
    """Link the sources and resolve every combination of rows to one record.

    `candidates` maps each field and source tag to a `ranked_candidate`; no two sources may use
    the same rank for a field. The result has the rule's keys, each field's surviving value and its
    `<field>_rank`, the contributing `sources` joined by '-', and the number of `combinations`
    that the row represents. The result may contain duplicate records.

    Row combinations are never enumerated for skewed keys: values that cannot survive are set to
    null before the joins, and the resulting duplicates are aggregated to counts. The cost of such
    a key therefore scales with its output size.

    `post_process` is applied to subsets of the result that each hold all records for their keys.
    It may group by any superset of the rule's keys, which for most keys needs no extra shuffle.
    """
    fields = list(candidates)
    keys = rule.key_columns(list(sources))
    null_candidate = lit(None).cast(_CANDIDATE_TYPE)
    sides = {
        tag: df.select(
            *keys[tag],
            *alias_columns(
                {
                    name: by_source.get(tag, null_candidate)
                    for name, by_source in candidates.items()
                }
            ),
            *alias_columns({"sources": tag, "combinations": lit(1).cast("long")}),
        )
        for tag, df in sources.items()
    }

    def merge_unskewed(unskewed: JoinSides, tasks: int | None) -> DataFrame:
        if not rule.anchored:
            return rule.chain(
                unskewed, partial(_merge, fields, partial(plain_join, tasks=tasks))
            )
        merged = {
            name: least(null_candidate, *(col(tag)[name] for tag in unskewed))
            for name in fields
        }
        merged["sources"] = concat_ws(
            "-", *(when(all_not_null(tag), tag) for tag in unskewed)
        )
        merged["combinations"] = lit(1).cast("long")
        candidate_sides = {
            tag: df.drop("sources", "combinations") for tag, df in unskewed.items()
        }
        return rule.meet(candidate_sides, tasks).withColumns(merged).drop(*unskewed)

    def finalize_records(records: DataFrame) -> DataFrame:
        values = {name: col(name)["value"] for name in fields}
        ranks = {f"{name}_rank": col(name)["rank"] for name in fields}
        return post_process(records.withColumns(values | ranks))

    linked = route_by_skew(
        rule.linkable(sides),
        rule.keys,
        calm=lambda unskewed, tasks: finalize_records(merge_unskewed(unskewed, tasks)),
        crowded=lambda skewed: finalize_records(_merge_skewed(rule, fields, skewed)),
        saves_work=True,
        max_rows=MAX_LISTED_ROWS,
    )
    return linked.unionByName(finalize_records(rule.unlinkable(sides)))


def _merge(
    fields: Sequence[str],
    join: JoinFunction,
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    right_aliases = {
        name: f"_rival_{name}" for name in (*fields, "sources", "combinations")
    }
    counts = [
        coalesce(name, lit(1))
        for name in ("combinations", right_aliases["combinations"])
    ]
    # Cap the count at the maximum long, so that overflow cannot fail a caller that ignores it.
    combinations = coalesce(try_multiply(*counts), lit(2**63 - 1))
    merged = {name: least(name, right_aliases[name]) for name in fields}
    merged |= {"sources": concat_ws("-", "sources", right_aliases["sources"])}
    joined = join(left, right.withColumnsRenamed(right_aliases), keys, how)
    return joined.withColumns(merged | {"combinations": combinations}).drop(
        *right_aliases.values()
    )


def _merge_skewed(rule: LinkRule, fields: Sequence[str], sides: JoinSides) -> DataFrame:
    """Resolve each field from the ranks alone, then join only the surviving values.

    A key has few distinct rank patterns regardless of its row count. Merging the patterns gives
    the key's possible outcomes. Rows are joined once per outcome, with only its surviving values.
    """
    keys = rule.key_columns(list(sides))
    ranks = array(*(col(name)["rank"] for name in fields))
    ranked = {tag: df.withColumn(f"_{tag}_ranks", ranks) for tag, df in sides.items()}

    rank_only_candidates = {
        name: col(name).withField("value", lit("")) for name in fields
    }
    patterns = {
        tag: df.withColumns(rank_only_candidates).distinct()
        for tag, df in ranked.items()
    }
    merged_patterns = rule.chain(patterns, partial(_merge, fields, plain_join))
    outcome = struct("sources", ranks.alias("ranks"))
    outcomes = broadcast_if_small(merged_patterns.withColumn("_outcome", outcome))

    surviving_candidates = {
        name: when(col(name)["rank"] == col("_outcome.ranks")[index], col(name))
        for index, name in enumerate(fields)
    }

    def aggregate_survivors(tag: str) -> DataFrame:
        pattern_keys = [*keys[tag], f"_{tag}_ranks"]
        pattern_outcomes = outcomes.select(*pattern_keys, "_outcome").distinct()
        survivors = (
            lookup(
                ranked[tag], pattern_outcomes, pattern_keys, "inner", nulls_match=True
            )
            .withColumns(surviving_candidates)
            .drop(f"_{tag}_ranks", "combinations")
        )
        return survivors.groupBy(*survivors.columns).agg(
            count("*").alias("combinations")
        )

    outcome_rule = replace(rule, keys=(*rule.keys, "_outcome"))
    aggregated = {tag: aggregate_survivors(tag) for tag in sides}
    return outcome_rule.chain(aggregated, partial(_merge, fields, tiled_join)).drop(
        "_outcome"
    )
