"""Convert chat logs to training text, removing snapshots that are prefixes of longer ones.

A service that logs the full history with every request stores a conversation once per turn.
Only the longest of these snapshots is needed for training. All processing runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from firmfold.llm.tasks import sanitized_text
from firmfold.operators.joins import broadcast_if_small
from firmfold.workspace import stage

_SECTION_KEYS = ["conv_id", "section"]
_PART_KEYS = [*_SECTION_KEYS, "overflow"]
_HASH_HALVES = ["high", "low"]
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text. Defaults to the ChatML format."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def deduplicate_snapshots(log: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Remove duplicate and prefix conversations from a log of (conv_id, turn, role, text).

    Conversations are compared by their ordered roles and texts, regardless of turn numbers. Among
    duplicates, the smallest conv_id is kept and `n_copies` holds the total count. The result has
    conv_id, `part`, `n_turns` (for the whole conversation), `n_copies` and `turns`, an array of
    role and text. Each range of `turns_per_part` turn numbers forms a zero-indexed part, which is
    split further if ties push it over that many turns. This bounds cell and task size for very
    long conversations, even if all turn numbers are equal or null.

    Duplicate rows count once. Turns with the same number are ordered by role and text, and null
    turn numbers sort last. A null role becomes 'unknown' and a null text becomes empty. Rows with
    a null conv_id are dropped. Other columns are ignored.
    """
    sorted_turns = sort_array(collect_set("turn"))
    turns = transform(sorted_turns, lambda turn: turn.dropFields("number")).alias(
        "turns"
    )
    parts = stage(
        _split_into_parts(log, turns_per_part).groupBy(*_PART_KEYS).agg(turns)
    )
    part_offsets = _compute_part_offsets(parts)
    prefix_hashes = stage(_compute_prefix_hashes(parts, part_offsets))

    by_full_hash = prefix_hashes.filter("is_whole").groupBy(*_HASH_HALVES)
    deduped = by_full_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = (
        prefix_hashes.filter("NOT is_whole").select(*_HASH_HALVES).distinct()
    )
    longest_snapshots = deduped.join(proper_prefixes, _HASH_HALVES, "left_anti")
    retained_parts = parts.join(
        part_offsets.join(longest_snapshots, "conv_id"), _PART_KEYS
    )
    return retained_parts.select("conv_id", "part", "n_turns", "n_copies", "turns")


def render_chats(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the chat template, replacing `turns` with `text` and its `trained_spans`.

    Each span covers the text and closing delimiter of a turn with the trained role, as a half-open
    range of code points. Text is not escaped; spans are correct even if it contains a delimiter.
    """

    def render_header(turn: Column) -> Column:
        return concat(lit(template.before_role), turn["role"], lit(template.after_role))

    def render_turn(turn: Column) -> Column:
        return concat(render_header(turn), turn["text"], lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = (acc["end"] + length(render_turn(turn))).alias("end")
        span = struct((acc["end"] + length(render_header(turn))).alias("start"), end)
        is_trained = turn["role"] == template.trained_role
        spans = when(is_trained, array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(end, spans.alias("spans"))

    acc_schema = "struct<end: int, spans: array<struct<start: int, end: int>>>"
    initial_acc = struct(lit(0), array()).cast(acc_schema)
    new_columns = {
        "text": array_join(transform("turns", render_turn), ""),
        "trained_spans": aggregate("turns", initial_acc, accumulate_spans)["spans"],
    }
    return conversations.withColumns(new_columns).drop("turns")


def _split_into_parts(log: DataFrame, part_size: int) -> DataFrame:
    """Assign part keys to each `turn`, with at most `part_size` distinct turns per part."""

    def bucketize(value: Column | str) -> Column:
        return call_function("div", value, lit(part_size))

    number = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    role = coalesce("role", lit("unknown"))
    turn = struct(
        number.alias("number"), role.alias("role"), sanitized_text().alias("text")
    )
    turns = log.filter(col("conv_id").isNotNull()).select(
        "conv_id", bucketize(number).alias("section"), turn.alias("turn")
    )
    oversized = stage(
        turns.groupBy(*_SECTION_KEYS)
        .count()
        .filter(col("count") > part_size)
        .drop("count")
    )
    unsplit_turns = turns.withColumn("overflow", lit(0))
    if oversized.isEmpty():
        return unsplit_turns
    oversized = broadcast_if_small(oversized)
    ranked = _rank_turns(turns.join(oversized, _SECTION_KEYS, "left_semi").distinct())
    split_turns = ranked.withColumn("overflow", bucketize("rank")).drop("rank")
    return unsplit_turns.join(oversized, _SECTION_KEYS, "left_anti").unionByName(
        split_turns
    )


def _rank_turns(turns: DataFrame) -> DataFrame:
    """Add each distinct turn's `rank` within its section, which may span multiple partitions."""
    partitioned = turns.repartitionByRange(*_SECTION_KEYS, "turn")
    sliced = stage(partitioned.withColumn("slice", spark_partition_id()))
    slice_keys = [*_SECTION_KEYS, "slice"]
    # A section has one row per slice here, so the shuffle partition count bounds the window size.
    running_count = F.sum("count").over(
        Window.partitionBy(*_SECTION_KEYS).orderBy("slice")
    )
    offsets = (
        sliced.groupBy(*slice_keys)
        .count()
        .withColumn("start", running_count - col("count"))
    )
    rank = (
        col("start")
        + row_number().over(Window.partitionBy(*slice_keys).orderBy("turn"))
        - 1
    )
    return sliced.join(offsets, slice_keys).select(*turns.columns, rank.alias("rank"))


def _compute_part_offsets(parts: DataFrame) -> DataFrame:
    """Return each part's index, turn offset (`before`) and conversation length (`n_turns`)."""
    conversation_window = Window.partitionBy("conv_id")
    ordered_window = conversation_window.orderBy("section", "overflow")
    return parts.select(*_PART_KEYS, size("turns").alias("size")).select(
        *_PART_KEYS,
        (row_number().over(ordered_window) - 1).alias("part"),
        (F.sum("size").over(ordered_window) - col("size")).alias("before"),
        F.sum("size").over(conversation_window).alias("n_turns"),
    )


def _compute_prefix_hashes(parts: DataFrame, part_offsets: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of each conversation prefix, flagging those that end at the last turn.

    The hash is a cumulative XOR of per-turn hashes of position, role and text. Each part can
    therefore be processed independently, starting from the combined hash of the preceding parts.
    """
    content_hashes = [
        xxhash64(lit(half), "turn.role", "turn.text").alias(half)
        for half in _HASH_HALVES
    ]
    position = col("before") + col("index") + 1
    turns = (
        parts.select(*_PART_KEYS, posexplode("turns").alias("index", "turn"))
        .select(*_PART_KEYS, "index", *content_hashes)
        .join(part_offsets, _PART_KEYS)
        .withColumns({half: xxhash64(position, half) for half in _HASH_HALVES})
    )
    part_hashes = turns.groupBy(*_PART_KEYS).agg(
        *(bit_xor(half).alias(half) for half in _HASH_HALVES)
    )
    ordered_window = Window.partitionBy("conv_id").orderBy("section", "overflow")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    initial_hashes = [
        zeroifnull(bit_xor(half).over(preceding_window)).alias(f"{half}_before")
        for half in _HASH_HALVES
    ]
    part_window = Window.partitionBy(*_PART_KEYS).orderBy("index")
    prefix_hashes = [
        bit_xor(half).over(part_window).bitwiseXOR(col(f"{half}_before")).alias(half)
        for half in _HASH_HALVES
    ]
    is_whole = (position == col("n_turns")).alias("is_whole")
    return turns.join(
        part_hashes.select(*_PART_KEYS, *initial_hashes), _PART_KEYS
    ).select("conv_id", is_whole, *prefix_hashes)
