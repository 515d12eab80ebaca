"""Joins that keep tasks balanced under key skew.

There are two kinds of skew. If only one side is skewed, as in `lookup`, adaptive query execution
(AQE) splits the skewed partitions. AQE cannot handle a full outer join, or a key whose input is
small but whose output is the Cartesian product of both sides. `route_by_skew` detects such hot
keys, and `tiled_join` salts them into tiles of bounded size. Neither approach drops any rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from firmfold.operators.frames import all_not_null, alias_columns, sum_if, union_all
from firmfold.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    get_task_budget,
)
from firmfold.workspace import checkpoint, checkpoint_all

JoinSides = Mapping[str, DataFrame]
JoinFunction = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]

# More blocks than cluster cores would add replication but no parallelism; tiles grow instead.
_MAX_BLOCKS = 8192

# Below this many row combinations, enumerating them is faster than pruning them.
_MIN_LOAD_TO_OPTIMIZE = 20_000

# Up to this many combinations per row, a key's input size is a good proxy for its cost.
_LOAD_PER_ROW = 4

# Pairs are streamed, so a high pair count only requires enough tasks to balance the load across
# all cores. Additional tasks would just add task-reporting overhead on the driver.
_TASKS_PER_CORE = 16
_MIN_TASK_LIMIT = 256


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and add a broadcast hint if its size is within the threshold.

    Spark cannot predict that an aggregate of a huge table is small, and would shuffle the other
    side of a join before the actual size is known.
    """
    df = checkpoint(df)
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return (
        broadcast(df) if size_bytes <= get_broadcast_threshold(df.sparkSession) else df
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with at most a few rows per key.

    The join always uses null-safe equality. This forces a separate shuffle of the table even if
    it was just grouped by the same keys. Without that shuffle, Spark will not split a skewed
    partition of `rows`.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    if not nulls_match:
        table = table.filter(all_not_null(*keys))
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def build_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a transformation that filters a large table to the keys in `keys_df`.

    Only key hashes are kept, so a batch's keys can be broadcast and the table is scanned without
    a shuffle. Nulls compare equal. Hash collisions can cause very rare false positives.
    """
    key_hash = xxhash64(*keys_df.columns)
    hashes = broadcast_if_small(keys_df.select(key_hash.alias("_wanted")).distinct())
    return lambda table: table.join(hashes, key_hash == col("_wanted"), "left_semi")


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Hash-partition by `keys` into `tasks` partitions, or let AQE size them if it is None."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def plain_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    tasks: int | None = None,
) -> DataFrame:
    """Run a standard Spark equi-join on `keys`, optionally with a fixed number of `tasks`."""
    if tasks:
        left = repartition_by_keys(left, keys, tasks)
        right = repartition_by_keys(right, keys, tasks)
    return left.join(right, list(keys), how)


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the same result as `plain_join`, distributing hot keys across tiles."""
    return route_by_skew(
        {"left": left, "right": right},
        keys,
        calm=lambda sides, tasks: plain_join(*sides.values(), keys, how, tasks),
        crowded=lambda sides: tiled_join(*sides.values(), keys, how),
    )


def route_by_skew(
    sides: JoinSides,
    keys: Sequence[str],
    calm: Callable[[JoinSides, int | None], DataFrame],
    crowded: Callable[[JoinSides], DataFrame],
    *,
    budgets: int = 1,
    saves_work: bool = False,
    max_rows: float = math.inf,
) -> DataFrame:
    """Apply `crowded` to rows with hot keys and `calm` to the rest, and union the results.

    A key's load is the product of its row counts on all sides. The key is hot if its load exceeds
    `budgets` times the task budget. Set `saves_work` if `crowded` prunes combinations rather than
    just distributing them; it then also receives smaller keys once their combined load exceeds
    the limit. A key with more than `max_rows` rows is always hot, which protects a `calm` that
    holds all of a key's rows in memory.

    AQE sizes tasks by their input, so it would coalesce many keys that are each just below the
    limit. If their combined load exceeds the budget, `calm` receives an explicit task count. Once
    every core has enough tasks, that count scales with the number of rows rather than pairs.

    Null keys are counted like any other. The count runs eagerly and shuffles only key hashes. If
    there are no hot keys, the query plan is just that of `calm`.
    """
    key_hash = xxhash64(*keys)
    loads = _compute_key_loads(
        [side.select(key_hash.alias("_crowded")) for side in sides.values()]
    )
    spark, load = loads.sparkSession, col("_load")
    budget = budgets * get_task_budget(spark)
    row_count = sum(col(f"_rows_{index}") for index in range(len(sides)))
    exceeds_limit = load > (
        min(budget, _MIN_LOAD_TO_OPTIMIZE) if saves_work else budget
    )
    exceeds_limit |= row_count > max_rows
    heavy_keys = checkpoint(
        loads.filter(exceeds_limit | (load > _LOAD_PER_ROW * row_count))
    )
    totals = (
        sum_if(load, exceeds_limit),
        sum_if(load, ~exceeds_limit),
        zeroifnull(F.sum(row_count)),
    )
    hot_load, other_load, heavy_row_count, exceeds_max_rows = heavy_keys.agg(
        *totals, F.max(row_count > max_rows)
    ).first()
    tasks_for_cores = max(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism, _MIN_TASK_LIMIT
    )

    def estimate_task_count(total_load: float) -> int | None:
        # Hash partitioning is uneven, so target a quarter of the budget per task on average.
        tasks_for_pairs, tasks_for_rows = (
            math.ceil(4 * size / budget) for size in (total_load, heavy_row_count)
        )
        target_tasks = min(
            tasks_for_pairs, max(tasks_for_cores, tasks_for_rows), _MAX_BLOCKS
        )
        return (
            max(target_tasks, get_shuffle_partitions(spark))
            if total_load > budget
            else None
        )

    if hot_load <= budget and not exceeds_max_rows:
        return calm(sides, estimate_task_count(hot_load + other_load))
    hot_keys = broadcast_if_small(heavy_keys.filter(exceeds_limit).select("_crowded"))

    def filter_sides(how: str) -> JoinSides:
        is_hot = key_hash == col("_crowded")
        return {name: side.join(hot_keys, is_hot, how) for name, side in sides.items()}

    return calm(filter_sides("left_anti"), estimate_task_count(other_load)).unionByName(
        crowded(filter_sides("left_semi"))
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Compute an inner, left or full `plain_join` in tiles by salting both sides.

    Each side of a hot key is salted into blocks, and every pair of blocks (a tile) becomes a
    separate join key. Rows with a null in the key never match and are spread across partitions.
    The salt is checkpointed first, so a retried task assigns each row to the same block as before.
    """
    salt = xxhash64(monotonically_increasing_id())
    left, right = checkpoint_all(
        side.withColumn("_deal", salt) for side in (left, right)
    )
    grid = broadcast_if_small(_compute_tile_grid(left, right, keys))
    tile_keys = [*keys, "_left_block", "_right_block"]
    # A fixed partition count stops AQE from coalescing tiles with small input but large output.
    tasks = get_shuffle_partitions(left.sparkSession)
    left = _replicate_to_tiles(left, grid, keys, "left", "right").repartition(
        tasks, *tile_keys
    )
    right = _replicate_to_tiles(right, grid, keys, "right", "left").repartition(
        tasks, *tile_keys
    )

    # A row replicated to several tiles has a match in at least one, so it must not be emitted
    # as unmatched just because another tile happens to be empty.
    copies = col("_left_copies"), col("_right_copies")
    is_valid = (copies[0].isNotNull() & copies[1].isNotNull()) | (
        coalesce(*copies) == 1
    )
    joined = left.join(right, tile_keys, how).filter(is_valid)
    return joined.drop("_left_block", "_right_block", "_left_copies", "_right_copies")


def count_join_rows(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> float:
    """Compute the output row count of an inner `plain_join` from per-key counts."""
    counts = [
        side.groupBy(*keys).agg(count("*").cast("double").alias(name))
        for name, side in (("_left_rows", left), ("_right_rows", right))
    ]
    pair_count = F.sum(col("_left_rows") * col("_right_rows"))
    return plain_join(*counts, keys, "inner").agg(pair_count).first()[0] or 0.0


def _compute_key_loads(key_dfs: Sequence[DataFrame]) -> DataFrame:
    """Compute each key's row count per input (`_rows_<i>`, at least 1) and product (`_load`)."""
    tagged = union_all(
        df.withColumn("_side", lit(index)) for index, df in enumerate(key_dfs)
    )
    count_exprs = {
        f"_rows_{index}": greatest(count_if(col("_side") == index), lit(1.0))
        for index in range(len(key_dfs))
    }
    key_counts = tagged.groupBy(*key_dfs[0].columns).agg(*alias_columns(count_exprs))
    return key_counts.withColumn("_load", math.prod(map(col, count_exprs)))


def _compute_tile_grid(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute how many blocks each side of a hot key needs for its tiles to fit the task budget."""
    budget = get_task_budget(left.sparkSession)

    def count_blocks(count_column: str, other_count_column: str) -> Column:
        rows_per_block = greatest(
            lit(math.sqrt(budget)), budget / col(other_count_column)
        )
        return least(ceil(col(count_column) / rows_per_block), lit(_MAX_BLOCKS))

    loads = _compute_key_loads(
        [side.select(*keys).filter(all_not_null(*keys)) for side in (left, right)]
    )
    return loads.filter(col("_load") > budget).select(
        *keys,
        count_blocks("_rows_0", "_rows_1").alias("_left_blocks"),
        count_blocks("_rows_1", "_rows_0").alias("_right_blocks"),
    )


def _replicate_to_tiles(
    df: DataFrame, grid: DataFrame, keys: Sequence[str], side: str, other_side: str
) -> DataFrame:
    """Assign each row to a block by its salt, and replicate it for each block of the other side."""
    num_blocks, num_other_blocks = (
        coalesce(f"_{name}_blocks", lit(1)) for name in (side, other_side)
    )
    block_id = when(all_not_null(*keys), pmod("_deal", num_blocks)).otherwise(
        col("_deal")
    )
    return (
        lookup(df, grid, keys)
        .withColumns({f"_{side}_block": block_id, f"_{side}_copies": num_other_blocks})
        .withColumn(
            f"_{other_side}_block", explode(sequence(lit(0), num_other_blocks - 1))
        )
        .drop("_deal", "_left_blocks", "_right_blocks")
    )
