"""Text functions shared by all jobs. Nulls propagate unless documented otherwise."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    translate,
    trim,
    unhex,
    when,
)

Text = Column | str

MIN_PHONE_DIGITS = 7

_WORD_CHARACTERS = r"\p{L}\p{N}_"

# Maps each decomposable accented Latin letter to its base letter.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x250))
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def as_column(value: Text) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def or_empty(value: Text) -> Column:
    """Replace null with an empty string."""
    return coalesce(value, lit(""))


def is_non_empty(value: Text) -> Column:
    """Return false for null or '', and true otherwise. Whitespace counts as non-empty."""
    return or_empty(value) != ""


def filled(value: Text) -> Column:
    """Replace an empty string with null."""
    return nullif(as_column(value), lit(""))


def first_non_empty(*values: Text) -> Column:
    """Return the first value that is neither null nor '', or null if there is none."""
    return coalesce(*map(filled, values))


def lower_trimmed(value: Text) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(value))


def normalize_whitespace(value: Text) -> Column:
    """Collapse consecutive Unicode whitespace to a single space and trim the result."""
    return trim(regexp_replace(value, r"\p{IsWhite_Space}+", " "))


def strip_accents(value: Text) -> Column:
    """Replace accented Latin letters with their base letters."""
    return translate(value, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values()))


def extract_digits(value: Text) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(value, "[^0-9]+", "")


def extract_phone_digits(value: Text) -> Column:
    """Return a phone number's digits, or null if there are too few to use as an identifier."""
    return regexp_substr(extract_digits(value), lit(f"[0-9]{{{MIN_PHONE_DIGITS},}}"))


def has_token(value: Text) -> Column:
    """Check whether the text contains a Unicode letter, a number or an underscore."""
    return as_column(value).rlike(f"[{_WORD_CHARACTERS}]")


def words(value: Text) -> Column:
    """Return lowercase tokens of letters, numbers and underscores, joined by single spaces.

    Lowercasing is applied last because it can add combining marks that must not split a token.
    """
    return lower(trim(regexp_replace(value, f"[^{_WORD_CHARACTERS}]+", " ")))


def token_form(value: Text) -> Column:
    """Sort tokens by code point and join them with single spaces; return '' if there are none."""
    return array_join(sort_array(split(words(value), " ")), " ")


def ngrams(value: Text, size: int) -> Column:
    """Return the distinct character n-grams of `size` code points, without padding."""
    return array_distinct(regexp_extract_all(value, lit(f"(?s)(?=(.{{{size}}}))."), 1))


def typo_variants(value: Text) -> Column:
    """Return the text and, if it has at least three characters, its single-character deletions.

    Strings share a variant if they differ by one substituted, deleted, inserted or moved character.
    """
    text = as_column(value)

    def delete_char_at(position: Column) -> Column:
        return concat(left(text, position), substr(text, position + 2))

    variants = transform(sequence(lit(0), length(text)), delete_char_at)
    return when(length(text) < 3, array(text)).otherwise(array_distinct(variants))


def fingerprint(*columns: Text) -> Column:
    """Return a non-null 128-bit hash of the columns; 64 bits would collide on billions of rows."""
    return unhex(md5(to_json(struct(*columns))))
