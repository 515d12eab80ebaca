"""Synthetic test corpora and reference implementations of the operators."""

import re
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from firmfold.llm.tables import SCHEMAS
from tests.support import arrow_table, create_df

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = ("ka", "lo", "mi", "ner", "os", "pé", "qua", "ri", "süd", "ta", "Ve", "wy")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def fold_case(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words):
    """Generate `num_words` synthetic words. Texts from different seeds rarely share a trigram."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return `text` with up to `num_edits` randomly chosen words replaced."""
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents():
    """Return (doc_id, text) rows with nulls, blanks, repetition, duplicates, noise and a long text."""
    base_text = generate_text("story", 120)
    shared_passage = generate_text("passage", 60)
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\r\n\v\f ",
            "\n",
            "one",
            "ONE",
            "two words",
            "a b c",
            "a b c d",
        ),
        *(
            base_text,
            base_text,
            base_text.upper(),
            base_text.replace(" ", " \t\n"),
            replace_random_words(base_text, 1, 1),
        ),
        f"{generate_text(1, 80)}\n{shared_passage}\n{generate_text(2, 20)}",
        f"{shared_passage} {generate_text(3, 90)}",
        f"{generate_text(4, 40)} {generate_text(5, 70)} {generate_text(4, 40)}",
        "same line\nsame line\n\n\nsame line \r\nsame line\n \n ",
        "ha " * 200,
        "a b c " * 40,
        "#1 *new* $5 & <b>|</b> 100% " + generate_text(6, 60),
        "no break spaces\x1c\x85 日本語のテキスト 😀😀 é \x00 nul "
        + generate_text(7, 55),
        "x" * 70_000,
        generate_text("long", 150_000),
    ]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[11],
        (12, generate_text(8, 70)),
        (None, generate_text(9, 70)),
        (None, base_text),
        (None, None),
        (-5, ""),
    ]


def create_docs_df(spark, rows):
    return create_df(spark, rows, DOCS_SCHEMA)


def with_conflicting_columns(rows, *extra_columns):
    """Add columns whose names collide with the operators' internal and output columns."""
    internal_columns = (
        "key",
        "row",
        "result",
        "size",
        "panel",
        "start",
        "block",
        "lane",
        "draw",
        "a.b",
    )
    return rows.select(
        "*", *(lit("extra").alias(name) for name in {*internal_columns, *extra_columns})
    )


def write_corpus(data_dir, **tables):
    """Write the corpus tables to `data_dir`, leaving unspecified tables empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def as_documents(rows):
    """Convert (doc_id, text) pairs to rows of the documents table."""
    return [{"doc_id": doc_id, "text": text} for doc_id, text in rows]


def run_corpus_sql(data_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(query).to_arrow_table()
