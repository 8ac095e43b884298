import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from hopboard.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.expected import collect_rows
from tests.llm.corpus import make_documents_df, edge_case_rows


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (step / 50, rate) for step in range(50) for rate in (0.0, 0.01, 1.0, 7.5, 64.0)
    ]
    expected = [
        (
            sum(
                cdf <= u
                for cdf in accumulate(
                    math.exp(-rate) * rate**k / math.factorial(k) for k in range(150)
                )
            ),
        )
        for u, rate in cases
    ]
    df = spark.createDataFrame(cases, "u double, rate double")
    assert collect_rows(df, poisson_quantile(col("u"), col("rate"))) == expected


def test_mix_matches_source_weights_and_shuffles_deterministically(
    spark, large_cluster
):
    sources = ["hot"] * 5000 + [None] * 500 + ["unlisted"] * 498 + ["tiny"] * 2
    docs = make_documents_df(
        spark, [(n, "four", "en", source) for n, source in enumerate(sources)]
    )
    weights = {"hot": 2, None: 1, "tiny": 1, "absent": 5}
    mixed = collect_rows(mix_sources(docs, weights), "source", "doc_id", "copy_id")

    source_counts = Counter(source for source, _, _ in mixed)
    assert source_counts == pytest.approx(
        {"hot": 3000, None: 1500, "tiny": 1500}, rel=0.08
    )
    assert len(set(mixed)) == len(mixed)
    sampled_ids = {doc_id for source, doc_id, _ in mixed if source == "hot"}
    assert len(sampled_ids) / 5000 == pytest.approx(1 - math.exp(-0.6), abs=0.03)
    prefix_counts = Counter(source for source, _, _ in mixed[:600])
    assert prefix_counts == pytest.approx({"hot": 300, None: 150, "tiny": 150}, rel=0.3)
    assert (
        collect_rows(
            mix_sources(docs.repartition(5, "doc_id"), weights),
            "source",
            "doc_id",
            "copy_id",
        )
        == mixed
    )


def test_default_weights_scale_with_square_root_of_source_size(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "x" * 90, "en", "big"),
            (2, "x" * 10, "en", "small"),
            (3, None, "en", "hollow"),
        ],
    )
    expected = [
        ("big", 90, 0.75, pytest.approx(75 / 90)),
        ("hollow", 0, 0.0, 0.0),
        ("small", 10, 0.25, 2.5),
    ]
    assert sorted(collect_rows(compute_sampling_rates(docs))) == expected
    with pytest.raises(ValueError, match="not negative"):
        compute_sampling_rates(docs, {"big": -1})


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    docs = make_documents_df(spark, edge_case_rows()).withColumn(
        "copy_id", lit("replaced")
    )
    mixed = mix_sources(docs, epochs=30)
    copy_counts = Counter(collect_rows(mixed, "doc_id", "text"))
    assert mixed.columns == [*docs.columns, "shuffle_key"]
    assert set(copy_counts) == set(edge_case_rows())
    assert copy_counts[edge_case_rows()[7]] % 2 == 0
    assert mix_sources(make_documents_df(spark, [])).collect() == []
