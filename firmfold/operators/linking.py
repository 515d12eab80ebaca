"""Join any priority-ordered list of sources on their keys, with separate columns per source."""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode_outer,
    greatest,
    least,
    lit,
    struct,
    when,
)

from firmfold.functions.text import token_form
from firmfold.operators.frames import all_not_null, fan_out, alias_columns, union_all
from firmfold.operators.joins import (
    JoinFunction,
    JoinSides,
    repartition_by_keys,
    lookup,
    plain_join,
    route_by_skew,
    tiled_join,
)

# Maximum rows per key for `LinkRule.meet`, which collects them into in-memory arrays.
MAX_LISTED_ROWS = 20_000

# Once sorted and grouped, source rows take ten times the bytes that Spark uses to size tasks.
_ROWS_PER_TASK = 125_000


@dataclass(frozen=True)
class LinkRule:
    """Join conditions for linking rows across sources. Null keys never match.

    All sources join on `keys`. A source may also have to match the first source on its
    `extra_keys`. With `how="left"`, unmatched rows are kept only for the first source.
    If the rule is `anchored`, two later sources are linked only through a row of the first.
    """

    keys: tuple[str, ...]
    extra_keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    how: str = "full"
    anchored: bool = True

    def key_columns(self, tags: Sequence[str]) -> dict[str, list[str]]:
        """Return the join keys of each source. The first source needs those of all the others."""
        first, *others = tags
        keys_by_tag = {
            tag: [*self.keys, *self.extra_keys.get(tag, ())] for tag in others
        }
        all_keys = dict.fromkeys(
            [*self.keys, *(key for keys in keys_by_tag.values() for key in keys)]
        )
        return {first: list(all_keys), **keys_by_tag}

    def chain(self, sides: JoinSides, join: JoinFunction) -> DataFrame:
        """Join the remaining sources onto the first in order, using the given join function."""
        (_, linked), *others = sides.items()
        keys = self.key_columns(list(sides))
        linked = linked.withColumn("_anchor", lit(True))
        for index, (tag, right) in enumerate(others):
            if self.anchored and self.how == "full" and index > 0:
                linked = linked.withColumn("_open", col("_anchor"))
                right = right.withColumn("_open", lit(True))
                keys[tag].append("_open")
            linked = join(linked, right, keys[tag], self.how)
        return linked.drop("_anchor", "_open")

    def meet(self, sides: JoinSides, tasks: int | None) -> DataFrame:
        """Compute the same row combinations as `chain` in a single shuffle.

        Requires an anchored rule and `linkable` rows. The result has all key columns and one
        column per source tag, holding that source's row as a struct, or null if unmatched.
        """
        first, *others = sides
        keys = self.key_columns(list(sides))
        extra_keys = keys[first][len(self.keys) :]
        unioned = union_all(
            (
                df.withColumn("_side", lit(index))
                for index, df in enumerate(sides.values())
            ),
            pad=True,
        )
        if (min_tasks := math.ceil(unioned.count() / _ROWS_PER_TASK)) > 1:
            tasks = max(
                tasks or unioned.sparkSession.sparkContext.defaultParallelism, min_tasks
            )
        row_structs = {
            tag: when(
                col("_side") == index, struct("_side", *df.drop(*self.keys).columns)
            )
            for index, (tag, df) in enumerate(sides.items())
        }
        # Anchor rows collect the other sources' rows, which collect only the anchors' extra keys.
        role_window = Window.partitionBy(*self.keys).orderBy("_role")
        candidates = {
            tag: collect_list(row_structs[tag]).over(role_window.rangeBetween(1, 1))
            for tag in others
        }
        anchors = collect_set(struct("_side", *extra_keys)).over(
            role_window.rangeBetween(-1, -1)
        )
        linked = (
            repartition_by_keys(unioned, self.keys, tasks)
            .withColumn("_role", least("_side", lit(1)))
            .withColumns(candidates | {"_anchors": anchors})
        )

        def matches_extra_keys(tag: str, row: Column) -> Column:
            conditions = (row[key] == col(key) for key in self.extra_keys.get(tag, ()))
            return reduce(operator.and_, conditions, lit(True)).eqNullSafe(True)

        def get_source_rows(tag: str) -> Column:
            matches = F.filter(tag, lambda row: matches_extra_keys(tag, row))
            is_unmatched = ~exists("_anchors", lambda row: matches_extra_keys(tag, row))
            return when(col("_side") == 0, matches).when(
                is_unmatched, array(row_structs[tag])
            )

        for tag in others:
            linked = linked.withColumn(tag, explode_outer(get_source_rows(tag)))
        preserved_tags = list(sides) if self.how == "full" else [first]
        linked = linked.withColumn(first, row_structs[first]).dropna(
            how="all", subset=preserved_tags
        )
        return linked.select(*keys[first], *sides)

    def linkable(self, sides: JoinSides) -> JoinSides:
        """Return the rows with no null in `keys`. Only these need to be shuffled."""
        return {tag: df.filter(all_not_null(*self.keys)) for tag, df in sides.items()}

    def unlinkable(self, sides: JoinSides) -> DataFrame:
        """Return the rows excluded by `linkable`, for the sources that the join type preserves."""
        first, *others = sides.values()
        preserved_sides = [first, *others] if self.how == "full" else [first]
        return union_all(
            (df.filter(~all_not_null(*self.keys)) for df in preserved_sides), pad=True
        )

    def with_unlinkable(self, linked: DataFrame, sides: JoinSides) -> DataFrame:
        """Union the linked rows with the `unlinkable` rows."""
        return union_all([linked, self.unlinkable(sides)], pad=True)


def prefixed_name(tag: str, column: str) -> str:
    """Return the name of a source's column in a linked row."""
    return f"{tag.lower()}_{column}"


def link(
    sources: JoinSides, rule: LinkRule, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the keys and each source's prefixed `columns` for every matching row combination."""
    sides = _prefix_source_columns(sources, rule, columns)

    def link_unskewed(unskewed: JoinSides, tasks: int | None) -> DataFrame:
        if not rule.anchored:
            return rule.chain(unskewed, partial(plain_join, tasks=tasks))
        tag_by_column = {
            prefixed_name(tag, column): tag
            for tag in unskewed
            for column in columns[tag]
        }
        values = {column: col(tag)[column] for column, tag in tag_by_column.items()}
        return rule.meet(unskewed, tasks).withColumns(values).drop(*unskewed)

    linked = route_by_skew(
        rule.linkable(sides),
        rule.keys,
        calm=link_unskewed,
        crowded=partial(rule.chain, join=tiled_join),
        max_rows=MAX_LISTED_ROWS,
    )
    return rule.with_unlinkable(linked, sides)


@dataclass(frozen=True)
class Comparison:
    """An attribute and the sources to compare it across."""

    attribute: str
    tags: tuple[str, ...]

    def value(self, tag: str, column: str) -> Column:
        """Return the column if the source is part of the comparison, otherwise null."""
        return col(column) if tag in self.tags else lit(None).cast("string")


def get_linked_values(
    sources: JoinSides, rule: LinkRule, comparisons: Sequence[Comparison], required: str
) -> DataFrame:
    """Left-join the other sources onto the first and return the values to compare.

    Only linked rows where at least one source has a non-null `required` column are included.
    The columns are the rule's keys, `comparison` (an index into `comparisons`), each source's
    prefixed `value` and its token `form`, and `linked_rows`, the number of linked rows that the
    row represents. Rows with a null join key never match and are excluded.

    Skewed keys are pre-aggregated to counts per value, so their cost scales with the number of
    distinct values joined rather than the number of linked rows. The pairs of a two-source
    comparison are produced by the last join, so they are neither materialized nor shuffled.
    """
    first, *others = sources
    keys = rule.key_columns(list(sources))
    value_columns = {tag: prefixed_name(tag, "value") for tag in sources}
    forms = {
        prefixed_name(tag, "form"): token_form(column)
        for tag, column in value_columns.items()
    }
    attributes = list(dict.fromkeys(comparison.attribute for comparison in comparisons))
    any_has_required = greatest(*(prefixed_name(tag, "qualifies") for tag in sources))

    def link_unskewed(unskewed: JoinSides, tasks: int | None) -> DataFrame:
        sides = _prefix_source_columns(
            unskewed, rule, dict.fromkeys(unskewed, [*attributes, "qualifies"])
        )
        exploded_comparisons = fan_out(
            {"comparison": index}
            | {
                value_columns[tag]: comparison.value(
                    tag, prefixed_name(tag, comparison.attribute)
                )
                for tag in unskewed
            }
            | {"linked_rows": lit(1).cast("long")}
            for index, comparison in enumerate(comparisons)
        )
        linked = replace(rule, how="left").chain(
            sides, partial(plain_join, tasks=tasks)
        )
        return (
            linked.filter(any_has_required)
            .select(*rule.keys, exploded_comparisons)
            .withColumns(forms)
        )

    def count_values(
        tag: str, df: DataFrame, compared_tags: tuple[str, ...]
    ) -> DataFrame:
        exploded_values = fan_out(
            {"comparison": index, "value": comparison.value(tag, comparison.attribute)}
            for index, comparison in enumerate(comparisons)
            if comparison.tags == compared_tags
        )
        unpivoted = df.select(*keys[tag], "qualifies", exploded_values)
        return (
            unpivoted.groupBy(*unpivoted.columns)
            .count()
            .withColumn("form", token_form("value"))
        )

    def join_value_counts(
        skewed: JoinSides, compared_tags: tuple[str, ...]
    ) -> DataFrame:
        counts = {
            tag: count_values(tag, df, compared_tags) for tag, df in skewed.items()
        }
        comparison_rule = replace(rule, keys=(*rule.keys, "comparison"))
        payload_columns = dict.fromkeys(skewed, ["value", "form", "qualifies", "count"])
        sides = _prefix_source_columns(counts, comparison_rule, payload_columns)
        linked = sides[first]
        # Join sources outside the comparison first, as they have at most two rows per key.
        for tag in sorted(others, key=lambda tag: tag in compared_tags):
            join = tiled_join if tag in compared_tags else lookup
            linked = join(linked, sides[tag], [*keys[tag], "comparison"], "left")
        linked_rows = math.prod(
            coalesce(prefixed_name(tag, "count"), lit(1)) for tag in skewed
        )
        return linked.filter(any_has_required).select(
            *comparison_rule.keys,
            *value_columns.values(),
            *forms,
            linked_rows.alias("linked_rows"),
        )

    def link_skewed(skewed: JoinSides) -> DataFrame:
        tag_groups = dict.fromkeys(comparison.tags for comparison in comparisons)
        return union_all(
            join_value_counts(skewed, compared_tags) for compared_tags in tag_groups
        )

    has_required = col(required).isNotNull()
    flagged = {
        tag: df.withColumn("qualifies", has_required) for tag, df in sources.items()
    }
    return route_by_skew(
        rule.linkable(flagged),
        rule.keys,
        calm=link_unskewed,
        crowded=link_skewed,
        saves_work=True,
    )


def _prefix_source_columns(
    sources: JoinSides, rule: LinkRule, columns: Mapping[str, Sequence[str]]
) -> JoinSides:
    keys = rule.key_columns(list(sources))
    return {
        tag: df.select(
            *keys[tag], *(col(c).alias(prefixed_name(tag, c)) for c in columns[tag])
        )
        for tag, df in sources.items()
    }
