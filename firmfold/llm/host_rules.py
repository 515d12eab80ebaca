"""Text quality rules and host-level filtering based on rule failure rates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    trim,
)

from firmfold.llm.arrays import filter_offsets, hash_spans, run_offsets, segment_sums
from firmfold.llm.tasks import annotate, unique_column_name
from firmfold.llm.words import Words, is_in_byte_set
from firmfold.operators.joins import broadcast_if_small
from firmfold.workspace import stage

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"


@dataclass(frozen=True)
class QualityThresholds:
    """Quality rule thresholds. The first two define the base rules, which reject a text outright."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    mean_word_length: tuple[int, int] = (3, 12)
    max_host_failure_rate: float = 0.5
    prior_strength: tuple[float, float] = (2.0, 10_000.0)

    def base_failed(self) -> Column:
        """Return a predicate on the metric columns for texts that are too short or repetitive."""
        n_words = col("n_words")
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        """Return a predicate for texts that fail any rule, counting toward the host failure rate."""
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (100 * col("n_symbols") > self.max_symbols_per_100_words * n_words)
            | (100 * col("n_dup_lines") > self.max_dup_line_percent * col("n_lines"))
            | ~col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add `METRIC_COLUMNS`, computed over each full text. All are 0 for null, empty or blank text.

    Words are separated by ASCII whitespace. `word_chars` counts their code points, `n_symbols`
    the characters `#*$%&|<>`, `n_lines` the non-blank lines, and `n_dup_lines` the non-blank lines
    that duplicate an earlier line. `n_repeat_words` counts the words covered by trigrams that
    occur more than once in the text.
    """
    return annotate(
        docs, _compute_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )


def compute_host_failure_rates(
    metrics_df: DataFrame,
    host_col: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute `n_docs`, `n_failed`, `host_failure_rate` and `host_rejected` for each `domain`.

    The rate is the posterior mean under a beta prior fitted across all domains. This smoothing
    avoids rejecting a small domain over a few bad pages, while a large one stays near its observed
    rate. A rate equal to the threshold passes. Duplicate rows are counted individually.
    """
    counts = stage(
        metrics_df.select(
            _extract_domain(host_col).alias("domain"),
            rules.any_failed().alias("failed"),
        )
        .filter(col("domain").isNotNull())
        .groupBy("domain")
        .agg(count("*").alias("n_docs"), count_if("failed").alias("n_failed"))
    )
    prior_mean, prior_strength = _fit_prior(counts, *rules.prior_strength)
    rate = (col("n_failed") + prior_mean * prior_strength) / (
        col("n_docs") + prior_strength
    )
    new_columns = {
        "host_failure_rate": rate,
        "host_rejected": rate > rules.max_host_failure_rate,
    }
    return counts.withColumns(new_columns)


def apply_host_rules(
    metrics_df: DataFrame,
    host_col: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add `base_failed`, `host_failure_rate`, `host_rejected` and `kept` based on text metrics.

    A document is kept unless it fails a base rule or `compute_host_failure_rates` rejects its
    domain. `host_col` holds hostnames or URLs. Where it is null or blank, the rate is null and only
    the base rules apply. All rows are preserved, including duplicates, and existing columns with
    the output names are overwritten.

    The input is materialized once, so drop the text column first if it is not needed downstream.
    """
    metrics_df = stage(metrics_df)
    temp_col = unique_column_name(metrics_df, "verdict")
    host_stats = col(temp_col)
    host_stats_df = broadcast_if_small(
        compute_host_failure_rates(metrics_df, host_col, rules).select(
            struct("*").alias(temp_col)
        )
    )
    is_rejected = coalesce(host_stats["host_rejected"], lit(False))
    new_columns = {
        "base_failed": rules.base_failed(),
        "kept": ~rules.base_failed() & ~is_rejected,
        "host_failure_rate": host_stats["host_failure_rate"],
        "host_rejected": is_rejected,
    }
    joined = metrics_df.join(
        host_stats_df, _extract_domain(host_col) == host_stats["domain"], "left"
    )
    return joined.withColumns(new_columns).drop(temp_col)


def _extract_domain(host_col: str) -> Column:
    return nullif(regexp_extract(lower(trim(host_col)), _HOST_PATTERN, 1), lit(""))


def _fit_prior(
    counts: DataFrame, min_strength: float, max_strength: float
) -> tuple[float, float]:
    """Estimate the beta-binomial mean and strength (alpha + beta) by the method of moments."""
    size = col("n_docs").cast("double")
    failed = col("n_failed").cast("double")
    sums = F.sum(size), F.sum(failed), F.sum(size * size), F.sum(failed * failed / size)
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sq_rates = counts.agg(
        count("*"), *sums
    ).first()
    if not n_hosts:
        return 0.0, min_strength
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    # Observed and maximum possible overdispersion of host rates beyond binomial sampling variance.
    excess = weighted_sq_rates - n_docs * mean**2 - variance * (n_hosts - 1)
    max_excess = variance * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
    strength = (
        max_excess / excess - 1 if min(excess, max_excess) > 1e-9 else max_strength
    )
    return mean, min(max(strength, min_strength), max_strength)


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)

    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(filter_offsets(mask, words.text_bounds))

    word_bytes = segment_sums(words.ends - words.starts, words.bounds)
    is_repeated = words.in_repeated_window(words.hashes(), _REPEAT_WINDOW)
    n_lines, n_distinct_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_bytes_per_text(words.data & 0xC0 == 0x80),
        "n_symbols": count_bytes_per_text(is_in_byte_set(words.data, _SYMBOLS)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(is_repeated, words.bounds),
        "n_lines": n_lines,
    }


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    first_words = np.searchsorted(words.starts, offsets)
    non_blank_lines = np.flatnonzero(np.diff(first_words))
    text_indices = words.owners[first_words[non_blank_lines]]
    hashes = hash_spans(
        words.data, offsets[non_blank_lines], np.diff(offsets)[non_blank_lines]
    )
    distinct_lines = run_offsets(
        text_indices, hashes[np.lexsort((hashes, text_indices))]
    )[:-1]
    n_texts = len(words.counts)
    return np.bincount(text_indices, minlength=n_texts), np.bincount(
        text_indices[distinct_lines], minlength=n_texts
    )
