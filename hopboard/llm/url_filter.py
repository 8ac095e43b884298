"""URL filtering with explicit rules and path templates learned per host. Uses DataFrame functions only.

The paths of a host form a tree. Numbers and identifiers in a segment are replaced with placeholders. Then, level
by level from the root, a node's rare children are collapsed into a wildcard, and children with similar label
distributions are merged along with their subtrees. Each leaf is a template, which is blocked if its smoothed
bad-page rate is high. Every step aggregates by tree node first, so no task ever holds all rows of a host.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from hopboard.llm.expressions import text_or_empty
from hopboard.llm.quality import (
    MIN_WORDS,
    SYMBOL_PATTERN,
    WORD_PATTERN,
    count_characters,
)
from hopboard.operators.skew import lookup_join
from hopboard.storage import materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD = "{*}"
WORSE = "{worse}"
BETTER = "{better}"
# Maximum tree depth. The remainder of a deeper path is treated as a single final segment.
MAX_DEPTH = 8
# A segment with fewer distinct pages under it is treated as a path parameter, not a section of the site.
MIN_SUPPORT = 5
# The 95th percentile of the chi-squared distribution with one degree of freedom.
G_TEST_CRITICAL_VALUE = 3.841
# Pseudo-count for smoothing a template's purity towards the rest of its host, and that rate towards the corpus rate.
PRIOR_PAGES = 4
REJECT_PURITY = 0.6
# A page is junk if it has fewer than MIN_WORDS words, or more symbols per word than this.
MAX_SYMBOLS_PER_WORD = 0.25

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NODE_KEY = ["host", "template"]


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class TemplateTree(NamedTuple):
    """The non-wildcard ``branches`` of each level (``host``, ``template``, ``segment``, ``branch``), and the
    leaf ``templates`` (``host``, ``template``, ``n_pages``, ``n_labelled``, ``n_bad``, ``purity``).
    """

    branches: list[DataFrame]
    templates: DataFrame


def _parse_host_and_path() -> list[Column]:
    host, path = (
        regexp_extract(text_or_empty("url"), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return [translate(host, _UPPER, _UPPER.lower()).alias("host"), path.alias("path")]


def _normalize_path_segments() -> Column:
    """Split ``path`` into non-empty segments, replacing long hexadecimal ids and numbers with placeholders."""
    normalized = regexp_replace(
        "path",
        r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![A-Za-z])",
        "{id}",
    )
    normalized = regexp_replace(regexp_replace(normalized, "[0-9]+", "{n}"), "/+", "/")
    return array_remove(split(btrim(normalized, lit("/")), "/", MAX_DEPTH), "")


def _find_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules take precedence on ties."""
    host = col("host")
    candidates = [lit(None).cast("struct<name: string, verdict: string>")]
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    ):
        is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & col(
            "path"
        ).startswith(rule.path)
        candidates.append(
            when(
                is_match,
                struct(
                    lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
                ),
            )
        )
    return coalesce(*candidates)


def label_junk_pages(pages: DataFrame) -> DataFrame:
    """Label fetched pages (``url``, ``html``) as ``bad`` if too short or symbol-heavy; null if ``html`` is null."""
    # Possessive quantifiers keep matching linear in time, even if a tag or script is never closed.
    markup_pattern = r"(?i)<(script|style)\b(?:[^<]++|<(?!/\1))*+|<[^<>]*+>"
    text = regexp_replace(
        regexp_replace("html", markup_pattern, " "), r"&(?!amp;)#?\w+;", ""
    )
    with_word_counts = pages.select("url", text.alias("text")).withColumn(
        "n_words", regexp_count("text", lit(WORD_PATTERN))
    )
    is_symbol_heavy = count_characters(
        col("text"), SYMBOL_PATTERN
    ) > MAX_SYMBOLS_PER_WORD * col("n_words")
    return with_word_counts.select(
        "url", ((col("n_words") < MIN_WORDS) | is_symbol_heavy).alias("bad")
    )


def _sum_counts(prefix: str = "n") -> list[Column]:
    return [
        F.sum(f"n_{name}").alias(f"{prefix}_{name}")
        for name in ("pages", "labelled", "bad")
    ]


def _smoothed_bad_rate(
    n_bad: Column, n_labelled: Column, prior: Column | float
) -> Column:
    return (n_bad + PRIOR_PAGES * prior) / (n_labelled + PRIOR_PAGES)


def _log_likelihood(n_bad: Column, n_labelled: Column) -> Column:
    """Return the Bernoulli log-likelihood of the labels at their observed bad rate."""
    bad_term, good_term = (
        when(count > 0, count * log(count / n_labelled)).otherwise(0.0)
        for count in (n_bad, n_labelled - n_bad)
    )
    return bad_term + good_term


def _is_similar_to_pool(pool_col: str, is_member: Column) -> Column:
    """Check with a G-test whether a child's bad rate is similar to the rest of the pool. Both must have labels."""
    n_bad = col("n_bad")
    n_labelled = col("n_labelled")
    other_bad = col(f"{pool_col}.bad") - n_bad * is_member.cast("int")
    other_labelled = col(f"{pool_col}.labelled") - n_labelled * is_member.cast("int")
    separate_loglik = _log_likelihood(n_bad, n_labelled) + _log_likelihood(
        other_bad, other_labelled
    )
    pooled_loglik = _log_likelihood(n_bad + other_bad, n_labelled + other_labelled)
    return (
        (n_labelled > 0)
        & (other_labelled > 0)
        & (2 * (separate_loglik - pooled_loglik) <= G_TEST_CRITICAL_VALUE)
    )


def _select_branches(paths: DataFrame, level: int) -> DataFrame:
    """Return the ``branch`` of each child that is not collapsed into its parent's wildcard.

    Children are split into two pools by whether their bad rate exceeds their parent's. The wildcard covers rare
    children and those similar to the pool with more children. Members of the other pool that are similar to it
    share a second branch, and the rest keep their segment names.
    """
    children = paths.groupBy(*_NODE_KEY, get("segments", level).alias("segment")).agg(
        *_sum_counts()
    )
    children = materialize(children.filter(col("segment").isNotNull()))
    is_worse = try_divide("n_bad", "n_labelled") > try_divide(
        "node_bad", "node_labelled"
    )
    flagged_children = lookup_join(
        children, children.groupBy(*_NODE_KEY).agg(*_sum_counts("node")), _NODE_KEY
    )
    flagged_children = materialize(
        flagged_children.select(*children.columns, is_worse.alias("worse"))
    )

    def aggregate_pool(worse: bool) -> Column:
        is_member = col("worse").eqNullSafe(worse)
        sums = [
            F.sum(col(f"n_{name}") * is_member.cast("int")).alias(name)
            for name in ("labelled", "bad")
        ]
        return struct(
            count_if(is_member).alias("children"), lit(not worse).alias("better"), *sums
        )

    pool_stats = aggregate_pool(True), aggregate_pool(False)
    pools = flagged_children.groupBy(*_NODE_KEY).agg(
        greatest(*pool_stats).alias("usual"), least(*pool_stats).alias("unusual")
    )
    in_majority_pool = ~col("worse").eqNullSafe(col("usual.better"))
    merged_branch = when(
        ~in_majority_pool & _is_similar_to_pool("unusual", ~in_majority_pool),
        when(col("worse"), WORSE).otherwise(BETTER),
    )
    frequent_children = lookup_join(
        flagged_children.filter(col("n_pages") >= MIN_SUPPORT), pools, _NODE_KEY
    )
    non_wildcard = frequent_children.filter(
        ~_is_similar_to_pool("usual", in_majority_pool)
    )
    return materialize(
        non_wildcard.select(
            *_NODE_KEY, "segment", coalesce(merged_branch, "segment").alias("branch")
        )
    )


def _descend(df: DataFrame, branches: DataFrame, level: int) -> DataFrame:
    """Extend each row's ``template`` with the branch of its segment at ``level``."""
    with_segment = df.withColumn("segment", get("segments", level))
    joined = lookup_join(
        with_segment.filter(col("segment").isNotNull()),
        branches,
        [*_NODE_KEY, "segment"],
        "left",
    )
    extended = joined.withColumn(
        "template", concat_ws("/", "template", coalesce("branch", lit(WILDCARD)))
    )
    return extended.select(*df.columns).union(df.filter(size("segments") <= level))


def fit_url_templates(labelled_urls: DataFrame) -> TemplateTree:
    """Fit per-host template trees on all rows of ``labelled_urls`` (``url``, and ``bad``, which is null if unknown).

    Rows are deduplicated into pages by host and path, and a page is bad only if all its non-null labels are true.
    URLs without a host are ignored.
    """
    pages = (
        labelled_urls.groupBy(*_parse_host_and_path())
        .agg(bool_and("bad").alias("bad"))
        .filter("host != ''")
    )
    counts = [
        F.count("*").alias("n_pages"),
        F.count("bad").alias("n_labelled"),
        count_if("bad").alias("n_bad"),
    ]
    paths = materialize(
        pages.groupBy(
            "host",
            lit("").alias("template"),
            _normalize_path_segments().alias("segments"),
        ).agg(*counts)
    )
    depth, _, total_labelled, total_bad = (
        value or 0
        for value in paths.agg(F.max(size("segments")), *_sum_counts()).first()
    )

    branches = []
    for level in range(depth):
        branches.append(_select_branches(paths, level))
        paths = materialize(_descend(paths, branches[-1], level))

    leaves = paths.groupBy(*_NODE_KEY).agg(*_sum_counts())
    hosts = paths.groupBy("host").agg(*_sum_counts("host"))
    leave_one_out_counts = expr("host_bad - n_bad"), expr("host_labelled - n_labelled")
    host_purity = _smoothed_bad_rate(
        *leave_one_out_counts, total_bad / (total_labelled + 1)
    )
    purity = _smoothed_bad_rate(col("n_bad"), col("n_labelled"), host_purity).alias(
        "purity"
    )
    templates = lookup_join(leaves, hosts, ["host"], typical_facts=paths).select(
        *leaves.columns, purity
    )
    return TemplateTree(branches, materialize(templates))


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    reject_purity: float = REJECT_PURITY,
) -> DataFrame:
    """Classify pages (``page_id``, ``url``), fetched or not, by the longest matching rule, or else by their template.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and its ``purity``. A template is
    blocked if it has a bad page and reaches ``reject_purity``; unknown templates are allowed. A URL that is null or
    lacks ``://`` gets an empty host and path, and long URLs are not truncated. Each input row yields one output row,
    even if its id is null or duplicated. Other columns are ignored, and empty input yields empty output.
    """
    urls = pages.select("page_id", *_parse_host_and_path()).withColumns(
        {"segments": _normalize_path_segments(), "template": lit("")}
    )
    for level, branches in enumerate(tree.branches):
        urls = materialize(_descend(urls, branches, level))
    wildcard_suffix = repeat(lit(f"/{WILDCARD}"), size("segments") - len(tree.branches))
    urls = lookup_join(
        urls.withColumn("template", concat("template", wildcard_suffix)),
        tree.templates,
        _NODE_KEY,
        "left",
    )
    template_verdict = when(
        (col("n_bad") > 0) & (col("purity") >= reject_purity), BLOCK
    ).otherwise(ALLOW)
    return urls.withColumn("rule", _find_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )
