"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the documents table schema and ignore extra columns. The first stage drops rows
without usable text, and the second drops duplicate rows. Every stage accepts an empty table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from firmfold.llm.decontamination import LeakDetector
from firmfold.llm.host_rules import apply_host_rules, add_text_metrics
from firmfold.llm.jaccard import JaccardJoin
from firmfold.llm.packing import Packer
from firmfold.llm.pii.examples import generate_synthetic_examples
from firmfold.llm.pii.redaction import Redactor
from firmfold.llm.queries import build_piece_manifest
from firmfold.llm.tables import read_corpus_table
from firmfold.workspace import release, stage_result

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, too short or too repetitive text, or from rejected sources."""
    return (
        apply_host_rules(add_text_metrics(docs.select(COLUMNS)))
        .filter("kept")
        .select(COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8).

    Documents without words never match others and are deduplicated by doc_id only.
    """
    return JaccardJoin(shingle_words=5, percent=80).deduplicate(docs.select(COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; keep those with null or empty text."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return (
        LeakDetector()
        .find(docs, benchmark_df)
        .filter("NOT contaminated")
        .select(COLUMNS)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update n_chars; rows without PII are unchanged."""
    redacted_df = Redactor.fit(generate_synthetic_examples(docs)).redact(docs)
    n_chars = when(size("spans") > 0, length("redacted_text")).otherwise(col("n_chars"))
    updated_columns = {"text": col("redacted_text"), "n_chars": n_chars}
    return redacted_df.withColumns(updated_columns).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces with their token `ids`, packed into 1024-token sequences.

    Null or empty text yields a single piece containing only the end-of-document token ID.
    """
    return build_piece_manifest(Packer(capacity=1024).pack(docs), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_df = stage_result(partial(stage, spark, docs, sf_dir)), docs
        release(previous_df)
    return docs
