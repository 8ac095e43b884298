"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes a session, the previous stage's full output, and the data directory. All but the last preserve
their input columns, including extra ones. Null and empty texts fail the quality rules; later stages would treat
them as empty. Rows with null or duplicate ids are evaluated on their own text, deduplication keeps one copy of
duplicate rows, long texts are not truncated, and empty input produces an empty mix.
"""

from pyspark.sql import DataFrame, SparkSession

from hopboard.llm.decontamination import drop_contaminated
from hopboard.llm.mixing import mix_sources
from hopboard.llm.near_duplicates import drop_near_duplicates
from hopboard.llm.quality import drop_low_quality
from hopboard.llm.queries import read_table
from hopboard.llm.secret_scan import BlobLedger
from hopboard.storage import create_scratch_path, temporary_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds calibrated on the labels."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, leaving the rest of the document unchanged."""
    return BlobLedger(spark, create_scratch_path(spark, "ledger")).redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so each source's share is proportional to the square root of its size."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with temporary_steps():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
