"""Learn match weights without labels, by expectation-maximisation (Fellegi and Sunter, 1969).

Non-matches are heterogeneous: neighbours share a city, and branches share a name and domain. Each
group has its own latent class, so its typical agreement pattern is not mistaken for a match.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from firmfold.functions.text import is_non_empty
from firmfold.operators.frames import constant_map, constant_rows
from firmfold.plans.learning.evidence import (
    LEVEL_COLUMNS,
    LEVELS,
    compare_reviews,
    with_verdict,
)
from firmfold.sources.sinks import write_parquet
from firmfold.sources.tables import read_table
from firmfold.workspace import checkpoint, make_unique_path

# Maps each latent class to the attributes assumed to agree when EM is initialised.
LATENT_CLASSES = {
    "match": tuple(LEVELS),
    "neighbour": ("city",),
    "branch": ("domain", "name"),
}
PRIOR = "prior"

_EM_ITERATIONS = 200


def fit_match_weights(comparison_df: DataFrame) -> DataFrame:
    """Estimate per-class probabilities and a `match_weight` for each attribute and comparison level.

    The weight is the log2 likelihood ratio of match to non-match. An extra row with attribute
    'prior' holds the class priors. Spark counts the agreement patterns, of which there are fewer
    than a thousand, and EM runs on the driver using only those counts.
    """
    columns = list(LEVEL_COLUMNS.values())
    patterns = sorted(comparison_df.groupBy(*columns).count().collect())
    counts = np.array([pattern["count"] for pattern in patterns], dtype=float)
    one_hot_levels = {
        attribute: np.equal.outer(
            np.array([p[column] for p in patterns], str), LEVELS[attribute]
        )
        for attribute, column in LEVEL_COLUMNS.items()
    }
    priors, level_probs = _run_m_step(one_hot_levels, counts)

    weights_pdf = pd.concat(
        {
            a: pd.DataFrame(level_probs[a].T, LEVELS[a], list(LATENT_CLASSES))
            for a in LEVELS
        },
        names=["attribute", "level"],
    )
    non_match_probs = weights_pdf.iloc[:, 1:] @ _normalise(priors[1:])
    weights_pdf["match_weight"] = np.log2(weights_pdf["match"] / non_match_probs)
    weights_pdf.loc[(PRIOR, PRIOR), :] = [
        *priors,
        np.log2(priors[0] / priors[1:].sum()),
    ]
    return constant_rows(
        comparison_df.sparkSession, weights_pdf.reset_index().to_dict("records")
    )


def _run_m_step(
    one_hot_levels: dict[str, np.ndarray], counts: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    priors, level_probs = _normalise(np.ones(len(LATENT_CLASSES))), {}
    for attribute, levels in LEVELS.items():
        agreement_weights = 0.1 + np.linspace(0, 1, len(levels)) ** 2
        initial_weights = [
            agreement_weights if attribute in attrs else agreement_weights[::-1]
            for attrs in LATENT_CLASSES.values()
        ]
        level_probs[attribute] = _normalise(np.array(initial_weights))
    for _ in range(_EM_ITERATIONS):
        joint_probs = priors * np.exp(
            sum(one_hot_levels[a] @ np.log(level_probs[a]).T for a in LEVELS)
        )
        expected_counts = _normalise(joint_probs).T * counts
        priors = _normalise(expected_counts.sum(axis=1) + 1)
        level_probs = {
            attribute: _normalise(expected_counts @ one_hot_levels[attribute] + 1)
            for attribute in LEVELS
        }
    return priors, level_probs


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def predict_matches(comparison_df: DataFrame, weights: DataFrame) -> DataFrame:
    """Add `match_probability` and `predicted`. Missing attributes do not affect the probability."""
    level_probs = {(row.attribute, row.level): row for row in weights.collect()}
    joint_probs = {
        name: lit(level_probs[PRIOR, PRIOR][name]) for name in LATENT_CLASSES
    }
    for attribute, column in LEVEL_COLUMNS.items():
        for name in LATENT_CLASSES:
            prob_by_level = {
                level: level_probs[attribute, level][name]
                for level in LEVELS[attribute]
            }
            joint_probs[name] *= coalesce(
                constant_map(prob_by_level)[col(column)], lit(1.0)
            )
    return with_verdict(comparison_df, joint_probs["match"] / sum(joint_probs.values()))


def unsupervised_pair_matcher(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit match weights without labels, write them to `output`, and score every pair."""
    comparable_flags = [
        (is_non_empty(f"left_{a}") & is_non_empty(f"right_{a}")).cast("int")
        for a in LEVELS
    ]
    comparison_df = compare_reviews(
        read_table(spark, data_dir, "match_reviews")
    ).select(
        "review_id",
        sum(comparable_flags).alias("compared_fields"),
        *LEVEL_COLUMNS.values(),
    )
    comparison_df = checkpoint(comparison_df)
    weights = write_parquet(
        fit_match_weights(comparison_df),
        output or make_unique_path(spark, "match-weights"),
    )
    return predict_matches(comparison_df, weights).drop(*LEVEL_COLUMNS.values())
