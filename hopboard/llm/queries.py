"""Each operator with its production settings, as a function of a session and a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from hopboard.llm import language_model
from hopboard.llm.decontamination import find_contamination
from hopboard.llm.extraction import extract_main_text, train_weakly_supervised_extractor
from hopboard.llm.language_id import identify_languages, fit_language_profiles
from hopboard.llm.mixing import mix_sources
from hopboard.llm.near_duplicates import find_near_duplicates
from hopboard.llm.passages import find_repeated_passages
from hopboard.llm.quality import evaluate_quality
from hopboard.llm.secret_scan import BASE_RULES, BlobLedger
from hopboard.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_junk_pages,
    fit_url_templates,
)
from hopboard.storage import create_scratch_path

# Benchmark windows with up to this many inserted words are reported too, but do not count as hits.
PROXIMITY_SLOP = 2
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int) -> Column:
    """Whether a document is in the one fold that models never learn from. A null id is in none."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2).alias("held_out")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shuffled epoch in which each source's share follows the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is quoted from the benchmark, and from which items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    listing = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark, slop=PROXIMITY_SLOP).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(listing, 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    documents = read_table(spark, data_dir, "documents")
    fold = held_out(4)
    profiles = fit_language_profiles(documents.filter(~fold))
    return identify_languages(documents, profiles).select(
        "doc_id", fold, "lang_pred", "score"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without the furniture around it."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_weakly_supervised_extractor(pages))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and verdict under rules that are calibrated per language."""
    judged = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reasons = array_join("failed_rules", ",").alias("failed_rules")
    return judged.select("doc_id", *counts, "base_failed", "kept", reasons)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its class of exact and near copies."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop("digest")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, from a scan into a new ledger."""

    def listing(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda found: concat_ws(":", found["kind"], found["start"], found["end"]),
        )
        return array_join(spans, ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("findings", lambda found: found["kind"].isin(*kinds))

    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base = [rule.kind for rule in BASE_RULES]
    return (
        BlobLedger(spark, create_scratch_path(spark, "ledger"))
        .scan(documents, whole_matches=True)
        .select(
            "doc_id",
            *(size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base),
            sha2(listing(of_kinds(*base)), 256).alias("base_sha256"),
            listing(col("findings")).alias("spans"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a model that is learnt from six sevenths of them."""
    documents = read_table(spark, data_dir, "documents")
    fold = held_out(7)
    model = language_model.train(documents.filter(~fold))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scored = language_model.score(documents, model)
    return scored.select(
        "doc_id", fold, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has too, exactly or nearly."""
    return find_repeated_passages(read_table(spark, data_dir, "documents")).drop(
        "version"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to fetch each URL: by the standing rules, or else by how much junk its template has yielded."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, fit_url_templates(label_junk_pages(pages)), URL_RULES)
