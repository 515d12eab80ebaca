"""Queries that run each corpus operator on a full table and return a compact result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from firmfold.llm.chats import deduplicate_snapshots, render_chats
from firmfold.llm.decontamination import LeakDetector
from firmfold.llm.host_rules import apply_host_rules, add_text_metrics
from firmfold.llm.jaccard import JaccardJoin
from firmfold.llm.packing import Packer
from firmfold.llm.pii.candidates import BASE_KINDS
from firmfold.llm.pii.examples import generate_synthetic_examples
from firmfold.llm.pii.redaction import Redactor
from firmfold.llm.quality_model import QualityModel
from firmfold.llm.sharding import assign_shards
from firmfold.llm.substrings import SubstringDeduplicator
from firmfold.llm.tables import read_corpus_table
from firmfold.llm.tasks import sanitized_text
from firmfold.llm.tokens import TokenLookup


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the document and host rules."""
    metrics = add_text_metrics(
        _read_documents(spark, data_dir).select("doc_id", "source", "text")
    )
    return apply_host_rules(metrics.drop("text")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host_failure_rate"),
    )


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, keeping identical texts together.

    `law` names the balancing criterion. `grown_shard` is only set for key-based sharding.
    """
    checksum = crc32(sanitized_text().cast("binary")).alias("text_crc32")
    return assign_shards(
        _read_documents(spark, data_dir), 8, ["doc_id", checksum]
    ).select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII spans in each document.

    Return base span counts by kind, a digest of the base spans, and all spans as kind:start:end.
    """

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    docs = _read_documents(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span.chance.isNull())
    redacted = Redactor.fit(generate_synthetic_examples(docs)).redact(docs)
    return redacted.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    components = JaccardJoin(shingle_words=4, percent=85).components(
        _read_documents(spark, data_dir)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining words."""
    deduplicated = SubstringDeduplicator(window=35).remove(
        _read_documents(spark, data_dir)
    )
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def attention_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a quarter of the ids held out, then score every document."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    held_out = fold.eqNullSafe(2)
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = QualityModel.fit(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= 0.7).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    with_counts = TokenLookup().count_tokens(_read_documents(spark, data_dir))
    n_bytes = octet_length(sanitized_text()).cast("long").alias("n_bytes")
    return with_counts.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > 512).alias("over_limit")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    return build_piece_manifest(
        Packer(capacity=1024).pack(_read_documents(spark, data_dir))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum containment."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    with_leaks = LeakDetector().find(_read_documents(spark, data_dir), benchmark)
    return with_leaks.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("containment"),
        array_join(col("leaks.item_id").cast("array<string>"), ",", "null").alias(
            "items"
        ),
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop conversations that are prefixes of others and render ChatML with training spans."""
    chats = render_chats(
        deduplicate_snapshots(read_corpus_table(spark, data_dir, "conversations"))
    )
    spans = transform(
        "trained_spans", lambda span: concat_ws(":", span.start, span.end)
    )
    return chats.withColumn("trained_spans", array_join(spans, ","))


QUERIES = (
    host_quality_rules,
    minimax_shards,
    personal_data_spans,
    jaccard_components,
    repeated_passages,
    attention_quality_scores,
    token_counts,
    packed_sequences,
    benchmark_leaks,
    rendered_chats,
)


def build_piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's position and token id checksum, followed by `extra_cols`."""
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = "doc_tokens", "sequence_id", "offset"
    return pieces.select(
        "doc_id", "start", "length", checksum, *position_cols, *extra_cols
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
