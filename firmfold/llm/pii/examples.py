"""Synthetic training data for an unlabeled corpus: fake values embedded in words from its texts."""

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmfold.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    KINDS,
    iban_remainder,
    passes_luhn,
)
from firmfold.llm.tasks import sample_texts
from firmfold.workspace import stage

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Placeholders for the templates below. Each is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

# Templates for each kind of PII, excluding the base formats, which are detected without a model.
_FORMATS = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~~~(at)~~~~~.org",
        "~~~~## @ ~~~~~~~.net",
        "~~é~~@~~ü~~~.de",
    ),
    "ip": (
        "2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%",
        "2a0#:%%%%:%%::%%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
        "00## ### #######",
    ),
    "iban": (
        "DE" + "#" * 20,
        "GB## ^^^^ #### #### #### ##",
        "ES## #### #### #### #### ####",
    ),
    "national_id": ("###-##-####",),
    "secret": ("~~_" + "*" * 32, "~~~_" + "*" * 36, "~~-" + "*" * 48),
}

# Formats that count as PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_FORMATS = {
    "phone": ("#" * 10, "###-####", "### ### ###"),
    "national_id": ("#" * 9, "### ## ####"),
    "secret": (
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "*" * 20,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    ),
}

# Dates, times, amounts, product numbers and file names.
_NON_PII_FORMATS = (
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "19##-20##",
        "20##-1#-2# 1#:##:##",
        "1#:##:##",
    ),
    *(
        "# ### ###",
        "##.###.###",
        "#####.##",
        "#.########",
        "0." + "#" * 16,
        "## ## ### # ##",
    ),
    *("19## 19## 20## 20##", "#" * 7, "#" * 8, "1" + "#" * 12, "20" + "#" * 12),
    *(
        "978-#-###-#####-#",
        "978" + "#" * 10,
        "#.##.####.###",
        "^^" + "#" * 14,
        "1Z" + "#" * 16,
    ),
    *(
        "~~~~~@2x.png",
        "~~~~~~@#.##.#",
        "~~~~~-~~~~~~~-20##-~~~~",
        "~~~~_~~~~~~~~_v#_~~~~~",
    ),
)

_KEYWORD_SUFFIXES = (" ", ": ", " = ", ' = "', "=", '": "', " no. ", " is ")
_VALUE_SUFFIXES = (" ", " ", ". ", ", ", '" ', ") ", "!! ")
_PLAIN_WORD = re.compile(r"(?<!\S)[^\W\d_]{1,20}[.,]?(?!\S)")
_MAX_TEXT_BYTES = 1 << 15


def generate_synthetic_examples(
    docs: DataFrame,
    num_examples: int = 8000,
    num_context_docs: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Generate short texts with labeled `spans`; about half have PII, the rest are hard negatives.

    Context words come from a sample of `num_context_docs` documents. Only alphabetic words are
    used, so that real PII cannot leak into the examples unlabeled.
    """
    schema = to_arrow_schema(StructType.fromDDL(ANNOTATED_SCHEMA))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = [
            _PLAIN_WORD.findall(text)
            for batch in batches
            for text in batch["text"].to_pylist()
        ]
        rng = Random(seed)
        rows = [
            _generate_example(rng, rng.choice(contexts or [[]]))
            for _ in range(num_examples)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)

    sample_df = sample_texts(docs, num_context_docs, _MAX_TEXT_BYTES)
    return stage(sample_df.coalesce(1).mapInArrow(generate_batches, ANNOTATED_SCHEMA))


def _generate_example(rng: Random, words: list[str]) -> dict:
    kind = rng.choice(KINDS)
    is_pii, value, keywords = _sample_value(rng, kind)
    position = rng.randrange(len(words) + 1)
    before = "".join(
        f"{word} " for word in words[max(position - rng.randrange(8), 0) : position]
    )
    if keywords:
        before += rng.choice(keywords) + rng.choice(_KEYWORD_SUFFIXES)
    after = rng.choice(_VALUE_SUFFIXES) + " ".join(
        words[position : position + rng.randrange(4)]
    )
    span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
    return {"text": before + value + after, "spans": [span] if is_pii else []}


def _sample_value(rng: Random, kind: str) -> tuple[bool, str, tuple[str, ...]]:
    """Sample a value for `kind` and return (is_pii, value, possible context keywords)."""
    non_pii_keywords = rng.choice([CONTEXT_KEYWORDS["harmless"], ()])
    draw = rng.random()
    if draw < 0.3 and kind in _AMBIGUOUS_FORMATS:
        value = _fill(rng, rng.choice(_AMBIGUOUS_FORMATS[kind]))
        return (
            (True, value, CONTEXT_KEYWORDS[kind])
            if draw < 0.15
            else (False, value, non_pii_keywords)
        )
    if draw > 0.6:
        return False, _fill(rng, rng.choice(_NON_PII_FORMATS)), non_pii_keywords
    value = _fill(rng, rng.choice(_FORMATS[kind]))
    if kind in ("card", "phone", "national_id") and rng.random() < 0.2:
        return False, value, CONTEXT_KEYWORDS["harmless"]
    # A mistyped number can still identify its owner, so only some examples get valid check digits.
    value = _with_check_digits(kind, value) if rng.random() < 0.5 else value
    return True, value, rng.choice([CONTEXT_KEYWORDS[kind], ()])


def _fill(rng: Random, template: str) -> str:
    return "".join(rng.choice(_ALPHABETS.get(char, char)) for char in template)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        digits = re.sub(r"\D", "", value[:-1])
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(digits + digit)
        )
    if kind == "iban":
        remainder = iban_remainder(f"{value[:2]}00{value[4:]}".replace(" ", ""))
        return f"{value[:2]}{98 - remainder:02}{value[4:]}"
    return value
