"""Page navigation analysis: transitions, PageRank and audience similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from hopboard.operators.pagerank import page_rank
from hopboard.operators.ranking import TOP, top_k
from hopboard.operators.similarity import find_similar_sets
from hopboard.operators.visits import filter_identified_views, extract_page_transitions
from hopboard.plans.common import LOGS_SQL
from hopboard.sources.logs import read_views
from hopboard.storage import materialize


def _count_transitions(views: DataFrame) -> DataFrame:
    return materialize(
        extract_page_transitions(views)
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("moves"))
    )


def rank_next_pages(views: DataFrame, top: int = TOP) -> DataFrame:
    """Rank each page's most frequent next pages, with their ``share`` of its outgoing transitions."""
    transition_counts = _count_transitions(views)
    outgoing_totals = transition_counts.groupBy("from_page").agg(
        F.sum("moves").alias("departures")
    )
    return (
        top_k(transition_counts, ["from_page"], [desc("moves"), "to_page"], top)
        .join(outgoing_totals, "from_page")
        .select(
            "from_page",
            "to_page",
            "moves",
            (col("moves") / col("departures")).alias("share"),
            "rank",
        )
    )


def compute_pagerank_scores(views: DataFrame) -> DataFrame:
    """Compute PageRank over the page transition graph, with edges weighted by transition count."""
    pages = (
        filter_identified_views(views).select(col("pageid").alias("node")).distinct()
    )
    return page_rank(
        pages, _count_transitions(views).toDF("node", "target", "weight")
    ).toDF("pageid", "score")


def find_similar_pages(
    views: DataFrame, threshold: float = 0.5, min_users: int = 10
) -> DataFrame:
    """Find pairs of pages with at least ``min_users`` each whose audiences' Jaccard similarity meets ``threshold``."""
    audiences = filter_identified_views(views).select(
        col("pageid").alias("item"), col("userid").alias("member")
    )
    pairs = find_similar_sets(audiences, threshold, min_users)
    return pairs.toDF(
        "page_a", "page_b", "users_a", "users_b", "shared_users", "jaccard"
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent next pages for each page."""
    return rank_next_pages(read_views(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over users' page transitions."""
    return compute_pagerank_scores(read_views(spark, data_dir))


def similar_pages_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of pages with high audience overlap across the whole site."""
    return find_similar_pages(read_views(spark, data_dir))


TRANSITION_COUNTS_SQL = f"""WITH {LOGS_SQL},
steps AS (
  SELECT *, lag(pageid) OVER visit AS from_page, lag(ts) OVER visit AS from_ts
  FROM (SELECT DISTINCT * FROM views WHERE pageid IS NOT NULL AND userid <> '')
  WINDOW visit AS (PARTITION BY userid ORDER BY ts, log_offset))
SELECT from_page, pageid AS to_page, count(*) AS moves
FROM steps WHERE from_page <> pageid AND ts <= from_ts + INTERVAL 30 MINUTE GROUP BY ALL"""

NEXT_PAGES_SQL = f"""
SELECT *, moves / sum(moves) OVER (PARTITION BY from_page) AS share,
       row_number() OVER (PARTITION BY from_page ORDER BY moves DESC, to_page) AS rank
FROM ({TRANSITION_COUNTS_SQL}) QUALIFY rank <= 10"""
