import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from pyspark.sql.functions import col

from hopboard.llm.quality import (
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
    compute_quality_metrics,
    max_tolerated_failures,
)
from hopboard.llm.queries import quality_verdicts
from tests.expected import read_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    spaced_words,
    table,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def labels(spark, rows):
    return table(spark, rows, doc_id="int64", quality="int32")


def brute_force_metrics(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(c in "#*$%&|<>" for c in text or ""), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    half_repeated = f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"
    texts = [
        "a a a",
        "a a a a",
        "a\r\na\n\n \na\n \n<b> #",
        random_text(3, 49),
        random_text(3, 50),
        half_repeated,
    ]
    rows = [
        *enumerate(texts + [random_text(n, 3 * n, vocabulary=5) for n in range(30)]),
        *edge_case_rows(),
    ]
    actual = collect_rows(
        evaluate_quality(make_documents_df(spark, rows), labels(spark, [])),
        "doc_id",
        *METRIC_COLUMNS,
        "kept",
    )
    assert Counter(actual) == Counter(
        (n, *brute_force_metrics(text), not brute_force_metrics(text)[-1])
        for n, text in rows
    )
    assert brute_force_metrics(half_repeated)[-2:] == (30, False)


def test_binomial_bound_is_exact(spark):
    def exact_bound(n, p=Fraction(1, 40)):
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n // 40 + 1))
        return sum(tail <= Fraction(1, 100) for tail in accumulate(pmf)) - 1

    sample_sizes = [0, 1, 181, 182, 500, 3000]
    actual = collect_rows(
        spark.createDataFrame([*sample_sizes, 10**6], "long"),
        max_tolerated_failures(col("value"), 1 / 40, 0.01),
    )
    assert actual[:-1] == [(exact_bound(n),) for n in sample_sizes]
    assert abs(actual[-1][0] - (25_000 - 2.326 * math.sqrt(25_000 * 39 / 40))) < 3


def test_cutoffs_differ_by_stratum_and_respect_false_rejection_bound(
    spark, large_cluster
):
    # Counts of (good, bad) uppercase documents per stratum. Rejecting uppercase text would fit the labels of all three.
    uppercase_counts = {"prose": (0, 60), "legal": (30, 60), "rare": (0, 20)}
    cases = [
        (stratum, False, 1)
        for stratum in uppercase_counts
        for _ in range(20 if stratum == "rare" else 300)
    ]
    for stratum, (n_good, n_bad) in uppercase_counts.items():
        cases += [(stratum, True, 1)] * n_good + [(stratum, True, 0)] * n_bad
    rows = [
        (n, random_text(n, 60).upper() if is_upper else random_text(n, 60), stratum)
        for n, (stratum, is_upper, _) in enumerate(cases)
    ]
    # Duplicates count as a single trial, so the rare stratum stays below the minimum sample size.
    duplicates = [(-n, random_text("copy", 60), "rare") for n in range(1, 400)]
    quality_labels = [(n, is_good) for n, (_, _, is_good) in enumerate(cases)] + [
        (row[0], 1) for row in duplicates
    ]
    docs = make_documents_df(spark, rows + duplicates)
    quality_labels = labels(spark, [*quality_labels, (0, 0), (None, 0), (1, None)])

    good_counts = dict(
        collect_rows(
            calibrate_cutoffs(compute_quality_metrics(docs), quality_labels),
            "stratum",
            "n_good",
        )
    )
    assert good_counts == {"prose": 300, "legal": 330, None: 21}
    filtered_df = drop_low_quality(docs, quality_labels)
    assert filtered_df.columns == docs.columns
    rejected = Counter(cases) - Counter(
        cases[n] for (n,) in collect_rows(filtered_df.filter("doc_id >= 0"), "doc_id")
    )
    assert [rejected[stratum, True, 0] for stratum in ("prose", "rare")] == [60, 0]
    # The binomial test allows at most one failure in 330 trials.
    assert (
        sum(count for (_, _, is_good), count in rejected.items() if is_good)
        == rejected["legal", True, 1]
        <= 1
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_low_quality(
            make_documents_df(spark, []), labels(spark, [(1, 1)])
        ).collect()
        == []
    )


def test_filters_sample_corpus_with_low_error_rate(spark, larger_sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(larger_sample_dir, "documents")
    }
    labelled_ids = {row["doc_id"] for row in read_rows(larger_sample_dir, "labels")}
    actual = collect_rows(
        quality_verdicts(spark, larger_sample_dir), "doc_id", *METRIC_COLUMNS, "kept"
    )
    assert {row[0]: row[1:-1] for row in actual} == {
        doc_id: brute_force_metrics(text) for doc_id, text in texts.items()
    }
    holdout = [row for row in actual if row[0] not in labelled_ids and not row[-2]]
    holdout = [(row[3] > 20 or "!!" in texts[row[0]], row[-1]) for row in holdout]
    assert (
        sum(is_junk == is_kept for is_junk, is_kept in holdout)
        <= 0.01 * len(holdout)
        < sum(is_junk for is_junk, _ in holdout)
    )
