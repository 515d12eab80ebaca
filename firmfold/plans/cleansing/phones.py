"""Convert phone numbers to international format, using dialling codes inferred from the sources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    regexp_substr,
    substr,
    trim,
    when,
)

from firmfold.functions.cleaning import clean_phone, is_well_formed_phone
from firmfold.functions.text import filled, lower_trimmed
from firmfold.operators.frames import repartition_small_scan
from firmfold.operators.joins import broadcast_if_small, lookup
from firmfold.sources.catalog import Sources, union_sources
from firmfold.sources.tables import read_sources

# E.164 country codes with one or two digits. All others have three, and no code is a prefix of
# another, so an international number starts with exactly one.
SHORT_DIALLING_CODES = """
    1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58
    60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98
""".split()

# Country codes whose national numbers keep their leading 0 in international format.
LEADING_ZERO_CODES = ("39", "225", "242", "378")

# Minimum share of a country's international numbers that must use a code for it to be inferred.
MIN_CODE_SHARE = 0.8


def to_international_format(sources: Sources) -> DataFrame:
    """Return each source row that has a phone, with its `notation` and `standard_phone` if any.

    The notation is 'international' for a '+' or '00' prefix, 'bare' if the digits start with the
    country code, and 'national' for a trunk prefix '0', which the country code replaces.
    Placeholders and malformed numbers are 'invalid' and all others 'ambiguous'; both get a null
    `standard_phone`. A '(0)' after the country code is dropped.
    """
    phones = _with_parsed_phone(
        repartition_small_scan(union_sources(sources)).filter(trim("phone") != "")
    )
    codes = broadcast_if_small(_infer_dialling_codes(phones))

    number, code = col("number"), col("code")
    notation = (
        when(number.isNull(), "invalid")
        .when(col("is_international"), "international")
        .when(number.startswith(code), "bare")
        .when(number.startswith("0") & code.isNotNull(), "national")
        .otherwise("ambiguous")
    )
    start_position = when(code.isin(*LEADING_ZERO_CODES), 1).otherwise(2)
    international_digits = when(
        col("notation").isin("international", "bare"), number
    ).when(col("notation") == "national", concat(code, substr(number, start_position)))
    return (
        lookup(phones, codes, ["country"])
        .withColumn("notation", notation)
        .withColumn("standard_phone", concat(lit("+"), international_digits))
        .select(
            "src",
            "domain",
            "name",
            "country_name",
            "phone",
            "notation",
            "standard_phone",
        )
    )


def _with_parsed_phone(records: DataFrame) -> DataFrame:
    phone = regexp_replace("phone", r"([0-9]\)? *)\( *0 *\)", "$1")
    return records.withColumns(
        {
            "country": filled(lower_trimmed("country_name")),
            "number": when(is_well_formed_phone(phone), clean_phone(phone)),
            "is_international": col("phone").rlike(r"\A[ (]*(?:\+|00)"),
        }
    )


def _infer_dialling_codes(phones: DataFrame) -> DataFrame:
    """Infer the `code` of each `country`. A window partition holds at most a few hundred codes."""
    code = regexp_substr(
        "number", lit(rf"\A(?:{'|'.join(SHORT_DIALLING_CODES)}|[2-9][0-9][0-9])")
    )
    share = col("count") / F.sum("count").over(Window.partitionBy("country"))
    return (
        phones.filter(col("is_international") & col("number").isNotNull())
        .groupBy("country", code.alias("code"))
        .count()
        .withColumn("share", share)
        .filter(col("share") >= MIN_CODE_SHARE)
        .select("country", "code")
    )


def standardize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format source phones as '+', country code and number, for dialling and use as join keys."""
    return to_international_format(read_sources(spark, data_dir))
