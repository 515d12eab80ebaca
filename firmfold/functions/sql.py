"""SQL versions of the text functions, for ad hoc analyst queries."""

from pyspark.sql import SparkSession

from firmfold.functions.conflict import AGREEMENT_SCORE
from firmfold.functions.similarity import form_similarity

# These are SQL UDFs, which Spark inlines and compiles like any other expression.
_FUNCTIONS = (
    "normalize_text(text STRING) RETURNS STRING RETURN lower(text)",
    r"""
    token_form(text STRING) RETURNS STRING
    RETURN array_join(
        sort_array(split(lower(trim(regexp_replace(text, r'[^\p{L}\p{N}_]+', ' '))), ' ')), ' ')
    """,
    """
    similarity(a STRING, b STRING) RETURNS INT
    RETURN form_similarity(token_form(a), token_form(b))
    """,
    f"""
    pick_by_score(preferred STRING, fallback STRING, score INT) RETURNS STRING
    RETURN CASE
        WHEN score = 0 OR score BETWEEN {AGREEMENT_SCORE} AND 99
            THEN coalesce(nullif(preferred, ''), fallback)
        WHEN score BETWEEN 0 AND 100 THEN coalesce(preferred, '')
    END
    """,
)


def register_functions(spark: SparkSession) -> None:
    """Register `normalize_text`, `token_form`, `similarity` and `pick_by_score` as SQL UDFs."""
    spark.udf.register("form_similarity", form_similarity)
    for definition in _FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
