"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "count",
    "node",
    "words",
    "spans",
    "rate",
    "segment",
    "score",
    "template",
    "maybe",
    "_lane",
]


def random_text(seed, n_words, vocabulary=3000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_words(text, positions, prefix):
    return " ".join(
        f"{prefix}x{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows(long_text_words=30_000):
    """Return (doc_id, text) pairs covering nulls, empty text, duplicate rows and IDs, Unicode and very long text."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (9003, "?!"),
        (9004, "É\u00a0é 😀 İx\x00y 漢字\u2028z"),
        (9005, random_text("long", long_text_words)),
        (9006, "z" * 70_000),
        (9007, random_text("twice", 70)),
        (9007, random_text("twice", 70)),
        (9007, random_text("same id", 70)),
        (None, random_text("no id", 70)),
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"map('extra', 1) AS {name}" for name in CONFLICTING_COLUMNS)
    )


def make_document_table(rows):
    """Build an Arrow table from (doc_id, text) tuples, optionally followed by language and source."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=row[1] and len(row[1]) or None)
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(make_document_table(rows)))


def table(spark, rows, **types):
    schema = pa.schema(
        {name: pa.type_for_alias(type_alias) for name, type_alias in types.items()}
    )
    return with_conflicting_columns(
        spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(types, row)) for row in rows], schema)
        )
    )
