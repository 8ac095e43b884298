"""Incremental secret scanning backed by a ledger of content-addressed blobs. Uses only DataFrame functions."""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    inline,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hopboard.llm.expressions import prefix_scan, text_digest, text_or_empty
from hopboard.llm.selection import join_and_deduplicate, with_spans_replaced
from hopboard.operators.skew import lookup_join
from hopboard.storage import SharedPath, materialize


class Rule(NamedTuple):
    """A detection rule for one kind of secret: a Java regex and the capture group containing the secret.

    The pattern must not match the empty string, and the group must end where the match ends. Matches are leftmost
    and non-overlapping; those whose secret is shorter than ``min_length`` are dropped after matching.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule or the ledger's findings schema changes."""
        return f"{self.kind}@{hashlib.sha256(repr((*self, FINDINGS)).encode()).hexdigest()[:16]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20})PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END \1PRIVATE KEY-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("prefixed_token", r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[\w-]{24,}"),
    Rule("bearer", r"Bearer\x20+([\w.~+/-]{20,}=*)", 1),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 4),
)
RULES = BASE_RULES + FORMAT_RULES

PLACEHOLDER = "<redacted>"
FINDINGS = "array<struct<rule: string, match_start: int, start: int, end: int>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {FINDINGS}"


def _find_secrets(text: Column, rule: Rule) -> Column:
    """Find the secrets matching ``rule``. End offsets are the cumulative sum of gap and match lengths."""

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda s: length(s))

    def build_finding(end: Column, size: Column) -> Column:
        starts = (end - size["match"]).alias("match_start"), (
            end - size["secret"]
        ).alias("start")
        return struct(lit(rule.version).alias("rule"), *starts, end.alias("end"))

    match_lengths, secret_lengths = (
        get_lengths(regexp_extract_all(text, lit(rule.pattern), group))
        for group in (0, rule.group)
    )
    strides = zip_with(
        get_lengths(split(text, rule.pattern)),
        match_lengths,
        lambda gap, match: gap + match,
    )
    sizes = zip_with(
        match_lengths,
        secret_lengths,
        lambda match, secret: struct(match.alias("match"), secret.alias("secret")),
    )
    findings = zip_with(
        prefix_scan(strides, lambda left, right: left + right), sizes, build_finding
    )
    return F.filter(
        findings, lambda finding: finding["end"] - finding["start"] >= rule.min_length
    )


class BlobLedger:
    """A Parquet directory that tracks which rule versions have scanned each blob, along with their findings.

    Input rows have a ``text`` column and any columns identifying its location, such as a path and a commit.
    Null text is treated as empty, texts are never truncated, and other columns are unconstrained. Identical
    texts, including duplicate rows, share one blob and are scanned once. Empty input produces empty output.

    The ledger stores offsets, never the secrets themselves. Each row is self-contained, so interrupted or
    repeated updates leave the ledger consistent.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("give at least one rule, and only one of each kind")
        self._spark = spark
        self._path = path
        self._rules = rules
        self._versions = lit([rule.version for rule in rules])
        SharedPath(spark, path).make_folder()

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` scan, with the versions of the ``rules`` applied and their ``findings``."""
        return self._spark.read.schema(LEDGER_SCHEMA).parquet(self._path)

    def pending(self, documents: DataFrame) -> DataFrame:
        """Return each ``blob`` in ``documents`` that needs scanning, with the current ``rules`` not yet applied."""
        applied_rules = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        blobs = (
            documents.select(text_digest().alias("blob"))
            .distinct()
            .join(applied_rules, "blob", "left")
        )
        pending_rules = coalesce(array_except(self._versions, "seen"), self._versions)
        return blobs.select("blob", pending_rules.alias("rules")).filter(
            F.size("rules") > 0
        )

    def update(self, documents: DataFrame) -> None:
        """Scan new (blob, rule version) pairs and append the results to the ledger."""
        pending = materialize(self.pending(documents).withColumnRenamed("blob", "key"))
        blobs = join_and_deduplicate(documents.select("text"), text_digest(), pending)
        text = text_or_empty("row.text")
        no_findings = array().cast(FINDINGS)
        needs_scan = {
            rule: array_contains("rules", rule.version) & text.rlike(rule.pattern)
            for rule in self._rules
        }
        findings = concat(
            *(
                when(needs_scan[rule], _find_secrets(text, rule)).otherwise(no_findings)
                for rule in self._rules
            )
        )
        scanned = blobs.select(
            col("key").alias("blob"), "rules", findings.alias("findings")
        )
        scanned.write.mode("append").parquet(self._path)

    def _current_spans(self, whole_matches: bool = False) -> DataFrame:
        """Return ``key`` and ``spans`` for each blob with findings under the current rules.

        Spans are sorted by start offset, then by rule order.
        """
        findings = self.entries().select("blob", inline("findings"))
        if whole_matches:
            findings = findings.withColumn("start", col("match_start"))
        findings = findings.withColumn(
            "place", array_position(self._versions, col("rule"))
        ).filter("place > 0")
        kind = lit([rule.kind for rule in self._rules])[col("place") - 1]
        sorted_spans = sort_array(
            collect_set(struct("start", "place", "end", kind.alias("kind")))
        )
        fields = ["kind", "start", "end"]
        spans = transform(
            sorted_spans,
            lambda span: struct(*(span[name].alias(name) for name in fields)),
        )
        return findings.groupBy(col("blob").alias("key")).agg(spans.alias("spans"))

    def scan(self, documents: DataFrame, whole_matches: bool = False) -> DataFrame:
        """Update the ledger and return every input row with ``text`` dropped and ``blob`` and ``findings`` added.

        Each finding has a ``kind`` and zero-based ``start`` and ``end`` code point offsets (end exclusive). Findings
        with the same start are sorted in rule order. Existing ``blob`` and ``findings`` columns are overwritten.
        A finding spans only the secret or, with ``whole_matches``, the full regex match, such as ``token = ...``.
        """
        self.update(documents)
        spans = materialize(self._current_spans(whole_matches))
        metadata = documents.withColumn("blob", text_digest()).drop("text")
        metadata = materialize(
            metadata.select(col("blob").alias("key"), struct("*").alias("row"))
        )
        joined = lookup_join(
            metadata, spans, ["key"], "left", salt=spark_partition_id()
        )
        row_with_findings = col("row").withField("findings", coalesce("spans", array()))
        return joined.select(row_with_findings.alias("row")).select("row.*")

    def redact(self, documents: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
        """Update the ledger and return every input row with secrets redacted and ``n_chars`` updated, if present."""
        self.update(documents)
        return with_spans_replaced(
            documents, text_digest(), self._current_spans(), placeholder
        )
