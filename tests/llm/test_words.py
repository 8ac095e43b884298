"""Tests for tokenization, span replacement and key filtering against plain Python reference implementations."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from hopboard.llm.expressions import replace_spans
from hopboard.llm.selection import semi_join_keys, anti_join_keys
from hopboard.llm.words import NON_SPACE, Words, split_by_size
from tests.expected import collect_rows
from tests.llm.corpus import ascii_lower, plain_words, spaced_words


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aB7é😀_ .\n\x00\x0b\u00a0", max_size=40), max_size=6)
)
def test_words_hashes_and_spans_match_regex_tokenization(texts):
    array = pa.array(["cut off", *texts], pa.string())[1:]
    for words, tokenize in (
        (Words(array), plain_words),
        (Words(array, NON_SPACE), spaced_words),
    ):
        expected = [
            (row, word)
            for row, text in enumerate(texts)
            for word in tokenize(ascii_lower(text))
        ]
        strings = words.strings().to_pylist()
        hashes = words.hashes().tolist()
        assert list(zip(words.owners(), strings)) == expected
        assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))
        assert [
            ascii_lower(texts[row][start:end])
            for row, start, end in zip(words.owners(), *words.character_spans())
        ] == strings


@given(st.lists(st.integers(0, 30)))
def test_split_by_size_covers_all_items_within_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in split_by_size(np.array(sizes, int), 10)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch[:-1]) <= 10 for batch in batches)


def test_overlapping_spans_are_replaced_once(spark, monkeypatch):
    monkeypatch.setattr("hopboard.llm.expressions.BLOCK_CHARACTERS", 3)
    rng, text = random.Random(1), "a😀cdéfgh\njkl"
    cases = [
        [tuple(sorted(rng.sample(range(13), 2))) for _ in range(n % 6)]
        for n in range(60)
    ]
    df = spark.createDataFrame(
        [(spans,) for spans in cases], "spans array<struct<start: long, end: long>>"
    )
    masked = [
        "".join(
            "#" if any(start <= i < end for start, end in spans) else c
            for i, c in enumerate(text)
        )
        for spans in cases
    ]
    assert collect_rows(df, replace_spans(lit(text), col("spans"), "#")) == [
        (re.sub("#+", "#", m),) for m in masked
    ]


def test_semi_and_anti_joins_are_exact_with_bloom_filter(spark, large_cluster):
    df = spark.range(3000)
    keys_df = spark.range(0, 6000, 7)
    assert sorted(collect_rows(semi_join_keys(df, col("id"), keys_df))) == [
        (n,) for n in range(0, 3000, 7)
    ]
    assert sorted(collect_rows(anti_join_keys(df, col("id"), keys_df))) == [
        (n,) for n in range(3000) if n % 7
    ]
