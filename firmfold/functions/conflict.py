"""Conflict resolution between two values based on their similarity score."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from firmfold.functions.text import Text, as_column, filled, or_empty

# Pairs that score below this threshold are treated as a mismatch.
AGREEMENT_SCORE = 50

# Named score bands used for conflict resolution. Bounds are inclusive.
SCORE_BANDS = {
    "score_0": (0, 0),
    "score_1_49": (1, AGREEMENT_SCORE - 1),
    "score_50_99": (AGREEMENT_SCORE, 99),
    "score_100": (100, 100),
}


def is_valid_score(score: Text) -> Column:
    """Return true if the score is between 0 and 100, and false if it is out of range or null."""
    return coalesce(as_column(score).between(0, 100), lit(False))


def in_band(score: Text, band: str) -> Column:
    """Check whether the score falls within the named band of `SCORE_BANDS`."""
    return as_column(score).between(*SCORE_BANDS[band])


def pick_by_score(preferred: Text, fallback: Text, score: Text) -> Column:
    """Resolve a conflict in favor of `preferred`, treating null as ''.

    Use `fallback` only if `preferred` is empty and the score is 0 or between 50 and 99. Return
    null if the score is invalid.
    """
    allow_fallback = in_band(score, "score_0") | in_band(score, "score_50_99")
    return when(allow_fallback, coalesce(filled(preferred), fallback)).when(
        is_valid_score(score), or_empty(preferred)
    )
