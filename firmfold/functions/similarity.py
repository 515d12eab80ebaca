"""Token-sorted partial string similarity, scored from 0 to 100."""

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when
from pyspark.sql.types import IntegerType

from firmfold.functions import window_lcs
from firmfold.functions.text import Text, as_column, has_token, token_form

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(window_lcs)

form_similarity = arrow_udf(window_lcs.window_scores, IntegerType())


def similarity(left: Text, right: Text) -> Column:
    """Score the best subsequence match between the shorter token form and a window of the other.

    The score is symmetric and never null. It ignores case, punctuation and word order, is 100
    when one form contains the other, and is 0 when either input is null or has no tokens. Callers
    with precomputed token forms can use `form_similarity`.
    """
    left, right = as_column(left), as_column(right)
    # Skip tokenization for equal or null values, which account for most linked pairs.
    token_forms = [when(left != right, token_form(column)) for column in (left, right)]
    return when((left == right) & has_token(left), 100).otherwise(
        form_similarity(*token_forms)
    )
