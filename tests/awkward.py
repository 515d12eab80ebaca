"""Generate random tables from a few edge-case values to produce key collisions, ties and null keys.

All companies, phone numbers and corrupted lines are synthetic test data.
"""

import datetime
import random

from firmfold.sources.catalog import SOURCE_SPECS

START_TIME = datetime.datetime(2025, 3, 1, tzinfo=datetime.UTC)

SKEWED_LOCATION = {
    "domain": "hub.example",
    "country_name": "norland",
    "city": "saint anna",
}

VALUES = {
    "domain": [
        "a.example",
        "b.example",
        "c.test",
        "A.Example",
        "https://www.a.example/x?y",
        "www.",
    ],
    "country_code": ["xa", "xa", "xa", "xb", "XA ", "xyz"],
    "country_name": ["norland", "norland", "Norland ", "süd/west, isles", "007"],
    "region_code": ["r1", "r1", "r2", "R1"],
    "region_name": ["coast", "coast", "Coast", "hills"],
    "city": [
        "saint anna",
        "st. anna",
        "saint ana",
        "Sáint Anna",
        "ely",
        "eli",
        "two\nlines",
    ],
    "zip_code": ["00120", "00120", "4711"],
    "name": [
        "Acme Bakery",
        "ACME BAKERY",
        "Bakery, Acme",
        "Acme Bakerry Ltd",
        "Acme",
        'Café "Été" \\',
        "Cafe\u0301 Ete\u0301",
        "Пекарня 7",
        "😀 Mart_1",
        "𝒜 Ａ",
        "--",
        "_",
        *(f"Shop {letter}" for letter in "abcdefgh"),
    ],
    "address": [
        "1 Main Street, Ely",
        "ely, main street 1",
        "1 main st, 00120, ely",
        "12 Mill\xa0\t Road Unit 3",
        "po box 9",
        " lead,\r\ntrail\r ",
        "???",
    ],
    "phone": [
        "+1 555 0100",
        "15550100",
        "(1) 555-0101",
        "0015550102",
        "0012345",
        "0000000000",
        "2.80E+11",
        "12345",
        "1234567890123456",
        "15550103\n",
    ],
    "category": [
        "Bakers",
        "bakers ",
        "Bakers|Cafes| bakers|",
        "Cafes",
        "|",
        "Odd; Jobs",
    ],
}
OTHER_VALUES = [
    "x",
    '"',
    "\\",
    "#first",
    "a,b;c",
    "NULL",
    "\\N",
    "\ufeffmark",
    "nul\x00",
]


def generate_tables(seed, size=60):
    """Generate rows for every table in a data directory except `legacy_files`."""
    rng = random.Random(seed)
    return {
        **{spec.table: _generate_source_rows(rng, spec, size) for spec in SOURCE_SPECS},
        "extract_lines": list(_generate_extract_lines(rng)),
        "source_changes": _changes(rng, 4 * size),
        "match_reviews": [_random_review(rng, index) for index in range(2 * size)],
        "manual_fixes": [_fix(rng, fix_id) for fix_id in range(3 * size)],
        "gazetteer": [
            (3, "xa", "norland", "r1", "coast", "saint anna", ["st. anna", None]),
            (2, "xa", "Norland", None, None, " Saint Anna", None),
            (1, "xa", "norland", "r2", "hills", "saint hanna", ["saint anna"]),
            (4, "xa", "norland", "r2", "hills", "ely", []),
            (5, "xb", "süd/west, isles", "r1", "coast", "sáint anna", [" ELI"]),
        ],
        "category_map": [
            ("bakers", "food"),
            ("cafes", "food"),
            ("Odd; Jobs", "never matched"),
        ],
    }


def _value(rng, column):
    if rng.random() < 0.25:
        return rng.choice([None, None, None, "", " "])
    return rng.choice(VALUES.get(column, OTHER_VALUES))


def _random_record(rng):
    record = {column: _value(rng, column) for column in VALUES}
    return record | SKEWED_LOCATION if rng.random() < 1 / 3 else record


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_source_rows(rng, spec, size):
    def to_source_row(record):
        return {
            c: record.get(spec.common_names.get(c, c), _value(rng, c))
            for c in spec.columns
        }

    return _with_duplicates(
        rng, [to_source_row(_random_record(rng)) for _ in range(size)] + [{}]
    )


def _format_csv_line(rng, values, delimiter):
    def format_field(value):
        text = (value or "").replace("\n", " ")
        if delimiter in text or text.startswith('"') or rng.random() < 0.2:
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return text

    return delimiter.join(map(format_field, values))


def _maybe_corrupt_line(rng, line, delimiter):
    corrupted_lines = [
        "",
        "  ",
        "\t",
        line[: len(line) // 2],
        line + delimiter,
        f'{line}{delimiter}"a""b"',
        f'"open\\"{delimiter}{line}',
        f'mid"quote{delimiter}"a\\b"{delimiter}{line}',
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.25 else line


def _generate_extract_lines(rng):
    extract_formats = [(spec.stem, spec, spec.delimiter) for spec in SOURCE_SPECS] + [
        ("site_dump", SOURCE_SPECS[2], ",")
    ]
    for stem, spec, delimiter in extract_formats:
        rows, schema_columns = _generate_source_rows(rng, spec, 12), list(spec.columns)
        layouts = [
            schema_columns,
            schema_columns[::-1],
            [*schema_columns[1:], "extra", "", schema_columns[1]],
        ] * 3
        for file_index, columns in enumerate(layouts):
            header = {3: "  ", 4: '"broken', 5: None}.get(
                file_index, _format_csv_line(rng, columns, delimiter)
            )
            data_lines = [
                _format_csv_line(rng, map(row.get, columns), delimiter)
                for row in rng.sample(rows, 9)
            ]
            lines = [
                header,
                *_with_duplicates(
                    rng,
                    [_maybe_corrupt_line(rng, line, delimiter) for line in data_lines],
                ),
            ]
            date = START_TIME.date() + datetime.timedelta(
                weeks=file_index % (2 if spec is SOURCE_SPECS[1] else 3)
            )
            for line_no, text in enumerate(lines, start=1):
                if text is not None:
                    yield f"in/v1.0/{date}/{stem}.{file_index}.csv", line_no, date, text
    yield "in/map_dataset/other.csv", 1, START_TIME.date(), "name"


def _random_time_offset(rng, hours):
    jitter_micros = rng.choice([0, 0, 0, 1, -1, 1_500_000])
    return datetime.timedelta(hours=rng.choice(hours), microseconds=jitter_micros)


def _changes(rng, size):
    records = [_random_record(rng) for _ in range(size // 10)]

    def make_change(change_id):
        changed_at = START_TIME + _random_time_offset(rng, [0, 1, 12, 24, 25, 48, 100])
        return rng.choice(records) | {
            "change_id": change_id,
            "src": rng.choice(["GG", "GG", "GG", "FB", "FB", "FB", "WB", "XX"]),
            "op": rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"]),
            "changed_at": changed_at,
            "received_at": changed_at + _random_time_offset(rng, [-1, 0, 1, 120]),
            "phone": rng.choice(
                ["+1 555 0100", "+1 555 0100", "15550100", "9", "n/a", None]
            ),
        }

    return _with_duplicates(rng, [make_change(change_id) for change_id in range(size)])


def _random_review(rng, index):
    attributes = ("domain", "name", "city", "address", "phone")
    return {
        f"{side}_{a}": _value(rng, a) for side in ("left", "right") for a in attributes
    } | {
        "review_id": index - 5,
        "right_src": rng.choice(["FB", "WB"]),
        "tool_score": rng.choice([None, -1, 0, 1, 49, 50, 99, 100, 101]),
        "is_match": rng.choice([True, False, None]),
    }


def _fix(rng, fix_id):
    record = _random_record(rng)
    return record | {
        "fix_id": fix_id,
        "fixed_at": START_TIME + _random_time_offset(rng, [0, 1]),
        "company_name": record["name"],
        "field_name": rng.choice(
            ["region_name", "address", "phone", "category", "Phone", "city"]
        ),
        "new_value": rng.choice([None, "", "fixed", "fixed again"]),
    }
