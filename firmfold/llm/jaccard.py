"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

The incidence matrix has one row per distinct text and one column per shingle, so multiplying it by
its transpose gives all pairwise overlaps. Bounds derived from set sizes prune the product without
losing any matches:

1. Columns with a single entry cannot contribute and are dropped, as are rows with too few left.
2. Rows are grouped into blocks of bounded size, co-locating likely matches.
3. Prefix filtering (Xiao et al., 2008): two rows can match only if they share one of their rarest
   columns, ranked early enough for their sizes. Rows are routed only to blocks with candidates.
4. Each pair of blocks forms a tile, multiplied in a single task that also discards overlaps too
   small for the two set sizes.

Connected components need fewer tiles. Diagonal tiles are processed first, and the rest only for
rows that are not yet connected. This avoids all-pairs comparison in large near-duplicate clusters.

Shingles are compared by 64-bit hash. Exact duplicate texts share a single matrix row.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from firmfold.llm import tiles
from firmfold.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    build_struct_lists,
    segment_sums,
)
from firmfold.llm.panels import FAN_OUT, PANEL_BYTES, Counter, DistinctTexts
from firmfold.llm.tasks import text_digest
from firmfold.llm.words import Words
from firmfold.operators.components import connected_components
from firmfold.operators.joins import skew_join, lookup
from firmfold.workspace import stage

_MATRIX_SCHEMA = """
    key binary, size long, columns binary, family long,
    rarest array<struct<column: long, reach: long>>"""
_EDGES_SCHEMA = "a binary, b binary"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Text is tokenized on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Null or blank texts have no shingles and match
    nothing, not even their duplicates. Only doc_id and text are read.

    A block holds about `block_rows` rows or `block_entries` shingles, whichever is reached first.
    These settings, `panel_bytes` and `fan_out` control task size and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_rows: int = 256
    block_entries: int = 1 << 18
    panel_bytes: int = PANEL_BYTES
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the percentage must be 1 to 100."
            )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return all matching pairs of distinct texts as (left_id, right_id, overlap, jaccard).

        Each text is identified by its smallest doc_id (`text_id` in `components`). Large clusters
        of near-duplicates produce many pairs; prefer `components`, which does not enumerate them.
        """
        matrix = _IncidenceMatrix(self, docs)
        edges = matrix.all_tiles(
            tiles.as_pairs, f"{_EDGES_SCHEMA}, overlap long, jaccard double"
        )
        text_ids = matrix.texts.classes.select("key", "first_id")
        for side in ("a", "b"):
            edges = lookup(edges, text_ids.toDF(side, f"{side}_id"), [side])
        ids = sort_array(array("a_id", "b_id"))
        return edges.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "overlap", "jaccard"
        )

    def components(self, docs: DataFrame, *, count_links: bool = False) -> DataFrame:
        """Return doc_id, `n_shingles`, `component_id` and `text_id` for each row.

        `component_id` is the smallest doc_id in the row's connected component, and `text_id` is the
        smallest with identical text. Duplicate rows are treated like any other duplicate text. Rows
        with a null doc_id can match, but are ignored when choosing the component ID.

        With `count_links`, `n_links` counts the other rows that each row matches. This requires all
        tiles, whose number grows quadratically with the largest near-duplicate cluster.
        """
        matrix = _IncidenceMatrix(self, docs)
        members = matrix.members()
        columns = ["doc_id", "n_shingles", "component_id", "text_id"]
        if not count_links:
            return members.select(*columns)
        counts = matrix.all_tiles(tiles.as_counts, "key binary, links long")
        with_counts = lookup(
            members, counts.groupBy("key").agg(F.sum("links").alias("links")), ["key"]
        )
        n_links = when(col("n_shingles") > 0, col("copies") - 1 + zeroifnull("links"))
        return with_counts.select(*columns, n_links.otherwise(0).alias("n_links"))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest doc_id in each component, preserving all columns.

        Null IDs sort last, and ties are broken by text digest. Among rows with the same doc_id and
        text, an arbitrary one is kept.
        """

        def build_row_key(key: Column) -> Column:
            doc_id = coalesce(col("doc_id").cast("string"), lit(""))
            return concat(key, doc_id.cast("binary")).alias("identity")

        row_key = build_row_key(col("key"))
        group_key = when(col("n_shingles") > 0, col("component")).otherwise(row_key)
        first_row = F.min(struct(col("doc_id").isNull(), "doc_id", row_key)).alias(
            "first"
        )
        groups = _IncidenceMatrix(self, docs).members().groupBy(group_key)
        retained_keys = stage(groups.agg(first_row).select("first.identity"))

        keyed_docs = docs.select(struct("*").alias("row"), build_row_key(text_digest()))
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy("identity")
        )
        deduped = keyed_docs.withColumn("repeat", row_number).filter("repeat = 1")
        return deduped.join(retained_keys, "identity", "left_semi").select("row.*")


class _IncidenceMatrix:
    """Materialized text-by-shingle incidence matrix with tiled multiplication.

    `_entries` has one row for each of a text's prefix (rarest) columns. Its `reach` is the maximum
    size of a matching text, given that this column is the rarest one the two texts share.
    """

    def __init__(self, join: JaccardJoin, docs: DataFrame):
        self._join = join
        self.texts = DistinctTexts(docs, join.panel_bytes, join.fan_out)
        shingle_fn = partial(_compute_shingles, join.shingle_words)
        row_fn = partial(_build_sparse_rows, join.shingle_words, join.percent)
        self._matrix = stage(
            self.texts.map_with_counts(shingle_fn, row_fn, _MATRIX_SCHEMA)
        )
        self._rows = self._matrix.filter(col("family").isNotNull())
        entries = self._rows.select("key", "size", "family", inline("rarest"))
        self._entries = self._in_blocks(
            _filter_cross_label_entries(entries.withColumn("label", col("key")))
        )

    def all_tiles(self, summary: tiles.Summary, schema: str) -> DataFrame:
        """Apply `summary` to all matching pairs. Each pair is found in exactly one tile."""
        routes = _route_to_blocks(self._entries.withColumn("settled", lit(False)))
        return self._multiply(
            routes, self._rows.join(self.texts.classes, "key"), summary, schema
        )

    def members(self) -> DataFrame:
        """Return each document's `key`, `copies` and `component`, plus the public output columns."""
        components = self._components()
        classes = self.texts.classes
        by_component = components.join(classes, "key").groupBy("component")
        component_ids = lookup(
            components, by_component.agg(F.min("first_id").alias("name")), ["component"]
        )
        sizes = self._matrix.select("key", "size")
        per_text = classes.join(sizes, "key").join(component_ids, "key", "left")
        component_id = when(col("size") > 0, coalesce("name", "first_id"))
        return lookup(self.texts.members, per_text, ["key"], "inner").select(
            *("doc_id", "key", "copies"),
            coalesce("component", "key").alias("component"),
            col("size").alias("n_shingles"),
            component_id.otherwise(col("doc_id")).alias("component_id"),
            col("first_id").alias("text_id"),
        )

    def _components(self) -> DataFrame:
        """Return the `component` of each `key` that has at least one match."""

        def find_components(edges: DataFrame) -> DataFrame:
            return connected_components(edges).toDF("key", "component")

        # Replicate each column's leader row to all blocks with that column to connect the blocks.
        assignments = self._entries.select(
            "block", explode(array("key", "leader")).alias("key")
        )
        diagonal = assignments.distinct().withColumn("partner", col("block"))
        components = stage(
            find_components(
                self._multiply(diagonal, self._rows, tiles.as_forest, _EDGES_SCHEMA)
            )
        )

        labelled = lookup(self._entries.drop("leader", "led"), components, ["key"])
        unresolved = _filter_cross_label_entries(
            labelled.withColumn("label", coalesce("component", "key"))
        )
        # A large component gets dedicated blocks and is compared only with rows outside it.
        is_large = self._fill(col("led"), col("led") * col("size")) > 1
        is_settled = (col("label") == col("leader")) & is_large
        unresolved = stage(unresolved.withColumn("settled", is_settled))
        if unresolved.isEmpty():
            return components
        large_components = unresolved.filter("settled").select(
            "label", xxhash64("label").alias("own")
        )
        regrouped = lookup(unresolved, large_components.distinct(), ["label"])
        routes = _route_to_blocks(
            self._in_blocks(regrouped.withColumn("family", coalesce("own", "family")))
        )
        edges = self._multiply(routes, self._rows, tiles.as_forest, _EDGES_SCHEMA)
        return find_components(edges.union(components))

    def _fill(self, rows: Column, shingles: Column) -> Column:
        """Return the fractional number of blocks needed for the given row and shingle counts."""
        return greatest(
            rows / self._join.block_rows, shingles / self._join.block_entries
        )

    def _in_blocks(self, entries: DataFrame) -> DataFrame:
        """Assign each entry a `block` by family, salting large families, and stage the result."""
        entries = stage(entries)
        families = entries.select("key", "size", "family").distinct().groupBy("family")
        block_counts = families.agg(
            ceil(self._fill(F.count("*"), F.sum("size"))).alias("parts")
        )
        block_id = xxhash64("family", pmod(xxhash64("key"), col("parts")))
        with_counts = lookup(entries, block_counts.filter("parts > 1"), ["family"])
        return stage(with_counts.withColumn("block", block_id).drop("parts"))

    def _multiply(
        self, routes: DataFrame, rows: DataFrame, summary: tiles.Summary, schema: str
    ) -> DataFrame:
        blocks = col("block"), col("partner")
        tile_rows = lookup(
            routes, rows.drop("family", "rarest"), ["key"], "inner"
        ).withColumns(
            {
                "tile": concat_ws(" ", least(*blocks), greatest(*blocks)),
                "is_left": blocks[0] <= blocks[1],
                "is_right": blocks[0] >= blocks[1],
            }
        )
        # An explicit partition count stops AQE from coalescing small but compute-heavy tiles.
        partitioned = tile_rows.drop(*blocks).repartition(self.texts.tasks, "tile")
        multiply = partial(tiles.multiply_tiles, self._join.percent, summary)
        return partitioned.sortWithinPartitions("tile").mapInArrow(multiply, schema)


def _filter_cross_label_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that pass the size filter and share their column with a different `label`.

    Adds the column's most frequent label as `leader` and that label's row count as `led`.
    """
    label_stats = entries.groupBy("column", "label").agg(
        F.count("*").alias("led"), *_size_bounds()
    )
    leader_sort_key = struct(
        "led", "farthest", xxhash64("column", "label"), col("label").alias("leader")
    )
    column_stats = label_stats.groupBy("column").agg(
        F.count("*").alias("labels"),
        F.max(leader_sort_key).alias("lead"),
        *_size_bounds("smallest", "farthest"),
    )
    shared_entries = lookup(
        entries, column_stats.filter("labels > 1"), ["column"], "inner"
    )
    return shared_entries.filter(_passes_size_filter()).select(
        *entries.columns, "lead.leader", "lead.led"
    )


def _route_to_blocks(entries: DataFrame) -> DataFrame:
    """Return each row's `key` and `block` with every `partner` block that may contain a match.

    Two `settled` entries in the same column are already connected, so they produce no route.
    """
    postings = entries.groupBy("column", col("block").alias("partner")).agg(
        F.count("*").alias("rows"),
        bool_and("settled").alias("all_settled"),
        *_size_bounds(),
    )
    joinable_flags = when(col("all_settled"), lit([False])).otherwise(
        lit([False, True])
    )
    postings = stage(postings.withColumn("settled", explode(joinable_flags)))
    has_other_row = (col("partner") != col("block")) | (col("rows") > 1)
    candidates = skew_join(entries, postings, ["column", "settled"])
    return (
        candidates.filter(has_other_row & _passes_size_filter())
        .select("key", "block", "partner")
        .distinct()
    )


def _size_bounds(
    size_col: str = "size", reach_col: str = "reach"
) -> tuple[Column, Column]:
    return F.min(size_col).alias("smallest"), F.max(reach_col).alias("farthest")


def _passes_size_filter() -> Column:
    """Return a predicate for entries that are compatible with the joined `_size_bounds` columns."""
    return (col("reach") >= col("smallest")) & (col("farthest") >= col("size"))


def _compute_shingles(shingle_words: int, texts: pa.Array) -> np.ndarray:
    return Words(texts, fold_case=True).shingle_sets(shingle_words)[0]


def _build_sparse_rows(
    shingle_words: int, percent: int, keys: pa.Array, texts: pa.Array, count: Counter
) -> dict:
    """Return each text's `size` and, if it can match, its shared `columns` and `rarest` prefix."""
    shingles, offsets = Words(texts, fold_case=True).shingle_sets(shingle_words)
    sizes = np.diff(offsets)
    row_indices = parent_indices(offsets)
    doc_freqs = count(shingles)
    n_shared = segment_sums(doc_freqs > 1, offsets)
    # A match lacks at most `max_missing` shared columns, so it has one of any `max_missing + 1`.
    max_missing = n_shared - (percent * sizes + 99) // 100
    can_match = (max_missing >= 0) & (sizes > 0)
    keep_mask = (doc_freqs > 1) & can_match[row_indices]
    columns = shingles[keep_mask].view(np.int64)
    offsets = lengths_to_offsets(n_shared * can_match)

    by_frequency = columns[np.lexsort((doc_freqs[keep_mask], row_indices[keep_mask]))]
    prefix_lengths = (max_missing + 1) * can_match
    prefix_rows = parent_indices(lengths_to_offsets(prefix_lengths))
    rank = concat_ranges(0, prefix_lengths)
    max_match_size = (100 + percent) * (
        n_shared[prefix_rows] - rank
    ) // percent - sizes[prefix_rows]
    return {
        "key": keys,
        "size": sizes,
        "columns": pack(columns, offsets),
        # Use the minimum column hash as the blocking key, since similar rows usually share it.
        "family": pa.array(np.append(columns, 0)[offsets[:-1]], mask=~can_match),
        "rarest": build_struct_lists(
            lengths_to_offsets(prefix_lengths),
            column=by_frequency[offsets[prefix_rows] + rank],
            reach=max_match_size,
        ),
    }
