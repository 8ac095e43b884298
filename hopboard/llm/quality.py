"""Quality rules with cutoffs calibrated to bound the false rejection rate. Uses only DataFrame functions.

Cutoffs are chosen by "Learn then Test" (Angelopoulos et al., 2021). The rules and their cutoff grid are
fixed independently of the labels, so all labelled documents serve as the holdout set. An exact binomial test
certifies each cutoff's false rejection rate. Within a rule, cutoffs are tested in a fixed sequence from lenient
to strict, with a Bonferroni correction across all rules and strata. The bound therefore holds for all certified
cutoffs simultaneously, so it is safe to select the one that best fits the labels.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from hopboard.llm.expressions import let, text_or_empty
from hopboard.llm.selection import document_key, anti_join_keys
from hopboard.operators.skew import lookup_join
from hopboard.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Each calibrated rule caps a (numerator, denominator) ratio of counts from :func:`compute_quality_metrics`.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Cutoffs are multiples of one thousandth.
CUTOFF_GRID_SIZE = 1000


@dataclass(frozen=True)
class FalseRejectionBound:
    """With probability ``confidence``, the calibrated rules together reject at most ``false_rejection`` of the good
    documents that pass the base rules, in all strata simultaneously."""

    false_rejection: float = 0.1
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements of ``values`` whose ``key`` occurs more than once. ``key`` must be their leading sort key."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(get(sorted_values, i - 1)))
            | (key(x) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), filter_adjacent_duplicates)


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Candidates are found by sorting longs that pack each trigram's hash and position. Only those candidates are
    compared as strings.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [get(words, pos + offset) for offset in range(3)]

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(lit(3), get(starts, i + 1) - start)
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    positions = sequence(lit(0), size(words) - 3)
    packed_hashes = transform(
        positions,
        lambda pos: shiftleft(F.hash(*trigram_at(pos)).cast("long"), 32) + pos,
    )
    candidates = _filter_to_duplicates(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    candidates = transform(
        candidates, lambda packed: packed.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    trigrams = transform(
        candidates,
        lambda pos: struct(
            concat_ws(" ", *trigram_at(pos)).alias("text"), pos.alias("at")
        ),
    )
    duplicates = _filter_to_duplicates(trigrams, lambda trigram: trigram["text"])
    return when(
        size(words) > 3, let(sort_array(duplicates["at"]), count_covered_words)
    ).otherwise(0)


def count_characters(text: Column, pattern: str) -> Column:
    """Count the code points in ``text`` matched by ``pattern``."""
    return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))


def compute_quality_metrics(
    documents: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Return each document's ``key``, ``stratum``, the counts used by the quality rules, and ``base_failed``."""
    text = text_or_empty()
    words = col("words")
    lines = col("lines")
    tokenized = documents.select(
        document_key().alias("key"),
        coalesce(col(stratum_col).cast("string"), lit("")).alias("stratum"),
        "text",
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_characters(text, SYMBOL_PATTERN),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(words, _count_words_in_repeated_trigrams),
        "n_capitals": count_characters(text, r"\p{Lu}+"),
        "n_lines": size(lines),
    }
    metrics = tokenized.select(
        "key",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _min_passing_cutoffs() -> Column:
    """Return a (``rule``, ``level``) struct per rule, where ``level`` is the lowest grid cutoff the document passes."""
    levels = {
        rule: ceil(CUTOFF_GRID_SIZE * col(numerator) / greatest(denominator, lit(1)))
        for rule, (numerator, denominator) in RULES.items()
    }
    return array(
        *(
            struct(lit(rule).alias("rule"), level.alias("level"))
            for rule, level in levels.items()
        )
    )


def max_tolerated_failures(trials: Column, rate: float, significance: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= significance, or -1 if there is none.

    Computes the exact binomial CDF in log space.
    """

    def step(acc: Column, k: Column) -> Column:
        log_pmf = acc["mass"] + log((trials - k) / (k + 1) * (rate / (1 - rate)))
        log_cdf = greatest(log_pmf, acc["tail"]) + log1p(
            exp(-F.abs(log_pmf - acc["tail"]))
        )
        max_failures = when(acc["tail"] <= math.log(significance), k).otherwise(
            acc["most"]
        )
        return struct(
            log_pmf.alias("mass"), log_cdf.alias("tail"), max_failures.alias("most")
        )

    log_pmf_zero = trials * math.log1p(-rate)
    initial = struct(
        log_pmf_zero.alias("mass"),
        log_pmf_zero.alias("tail"),
        lit(-1).cast("long").alias("most"),
    )
    return aggregate(sequence(lit(0), floor(trials * rate)), initial, step)["most"]


def _build_label_histogram(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Count ``good`` and ``bad`` texts per stratum, rule and level. Duplicate texts count as a single trial."""
    doc_labels = labels.filter(col("quality").isNotNull()).groupBy("doc_id")
    doc_labels = materialize(
        doc_labels.agg(F.max((col("quality") > 0).cast("int")).alias("good"))
    )
    base_passed = metrics.filter("not base_failed").select(
        "key.*", "stratum", _min_passing_cutoffs().alias("levels")
    )
    by_text = lookup_join(base_passed, doc_labels, ["doc_id"]).groupBy(
        "stratum", "version", "levels"
    )
    distinct_texts = by_text.agg(F.max("good").alias("good"))
    by_level = distinct_texts.select("stratum", "good", inline("levels")).groupBy(
        "stratum", "rule", "level"
    )
    return materialize(
        by_level.agg(F.sum("good").alias("good"), F.sum(1 - col("good")).alias("bad"))
    )


def _select_best_cutoffs(
    histogram: DataFrame, rate: float, significance: float
) -> DataFrame:
    """For each rule, select the midpoint of the certified range with the fewest errors, the most lenient on ties."""
    rule_window = Window.partitionBy("stratum", "rule")
    higher_levels = rule_window.orderBy(desc("level")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoff_ranges = histogram.select(
        "stratum",
        "rule",
        coalesce(
            floor((col("level") + F.min("level").over(higher_levels)) / 2),
            lit(CUTOFF_GRID_SIZE),
        ).alias("cutoff"),
        F.sum("good").over(rule_window).alias("n_good"),
        *(
            coalesce(F.sum(label).over(higher_levels), lit(0)).alias(
                f"{label}_rejected"
            )
            for label in ("good", "bad")
        ),
    )
    scored_cutoff = struct(
        (col("bad_rejected") - col("good_rejected")).alias("gain"),
        "cutoff",
        "good_rejected",
    )
    candidates = cutoff_ranges.groupBy("stratum", "rule", "n_good").agg(
        collect_list(scored_cutoff).alias("choices")
    )
    best = let(
        max_tolerated_failures(col("n_good"), rate, significance),
        lambda max_failures: array_max(
            F.filter(
                "choices", lambda candidate: candidate["good_rejected"] <= max_failures
            )
        ),
    )
    return candidates.select(
        "stratum",
        "rule",
        "n_good",
        coalesce(best["cutoff"], lit(CUTOFF_GRID_SIZE)).alias("cutoff"),
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    bound: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Calibrate the rule cutoffs for each ``stratum``.

    Returns ``n_good``, the number of texts labelled good, and ``cutoffs``, a map from rule to cutoff in thousandths.
    Strata with too few good labels to certify any cutoff are pooled into a null stratum, and the bound holds for
    the pool as a whole. If the pool also has too few labels, its cutoffs reject nothing.
    """
    histogram = _build_label_histogram(metrics, labels)
    stratum_sizes = histogram.groupBy("stratum").agg(
        (F.sum("good") / len(RULES)).alias("n_good")
    )
    rate = bound.false_rejection / len(RULES)
    significance = (1 - bound.confidence) / (len(RULES) * max(stratum_sizes.count(), 1))
    has_enough_labels = col("n_good") * math.log1p(-rate) <= math.log(significance)
    pooled = histogram.join(stratum_sizes, "stratum").withColumn(
        "stratum", when(has_enough_labels, col("stratum"))
    )
    pooled = pooled.groupBy("stratum", "rule", "level").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")
    )
    cutoffs = map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs")
    return materialize(
        _select_best_cutoffs(pooled, rate, significance)
        .groupBy("stratum", "n_good")
        .agg(cutoffs)
    )


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    bound: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Evaluate documents against quality cutoffs calibrated on ``labels`` (``doc_id``, ``quality``).

    ``documents`` needs ``doc_id``, ``text`` and the column named by ``stratum_col``; other columns are ignored.
    Returns one row per input row: ``doc_id``, the columns of :func:`compute_quality_metrics`, ``failed_rules``
    and ``kept``.

    A ratio equal to its cutoff passes. Null text is treated as empty and fails the base rules; texts are never
    truncated. A null stratum is treated as ``''``. Null ids and null labels are excluded from calibration, and a
    text with conflicting labels counts as good. Duplicate rows get the same result. Without labels, only the base
    rules apply. Empty input produces empty output.
    """
    metrics = materialize(compute_quality_metrics(documents, stratum_col))
    cutoffs = calibrate_cutoffs(metrics, labels, bound).select("stratum", "cutoffs")
    pooled_cutoffs = cutoffs.filter(col("stratum").isNull()).select("cutoffs").scalar()
    with_cutoffs = lookup_join(metrics, cutoffs, ["stratum"], "left").withColumn(
        "cutoffs", coalesce("cutoffs", pooled_cutoffs)
    )
    failed_rules = F.filter(
        _min_passing_cutoffs(),
        lambda x: x["level"] > try_element_at("cutoffs", x["rule"]),
    )["rule"]
    evaluated = with_cutoffs.select(
        "key.doc_id", *metrics.columns, failed_rules.alias("failed_rules")
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    bound: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    rejected = evaluate_quality(documents, labels, stratum_col, bound).filter(
        "not kept"
    )
    return anti_join_keys(documents, document_key(), rejected.select("key"))
