"""Personalized page recommendations from an item-based nearest-neighbour model of page transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from hopboard.functions.clock import utc_midnight
from hopboard.models.holdout import get_holdout_date
from hopboard.operators.ordered import SkewAwareWindow
from hopboard.operators.ranking import TOP, top_k
from hopboard.operators.skew import repartition_and_apply, lookup_join
from hopboard.operators.visits import filter_identified_views, extract_page_transitions
from hopboard.plans.common import write_scratch_table
from hopboard.session import small_tasks
from hopboard.sources.logs import read_views
from hopboard.storage import materialize

NUM_NEIGHBOURS = 20
# Added to a page's total edge weight, so that a few random transitions do not produce a high affinity.
SHRINKAGE = 20
# Scores are summed as scaled integers, so that ties are deterministic regardless of summation order.
SCORE_SCALE = 1_000_000


def fit_neighbours(views: DataFrame, num_neighbours: int = NUM_NEIGHBOURS) -> DataFrame:
    """Return each page's nearest neighbours. ``affinity`` grows with the number of users navigating between the two."""
    page_pair = [
        least("from_page", "to_page").alias("a"),
        greatest("from_page", "to_page").alias("b"),
    ]
    pair_counts = materialize(
        extract_page_transitions(views)
        .groupBy(*page_pair)
        .agg(count_distinct("userid").alias("users"))
    )
    edges = pair_counts.union(pair_counts.select("b", "a", "users")).toDF(
        "pageid", "neighbour", "users"
    )
    totals = edges.groupBy("pageid").agg((F.sum("users") + SHRINKAGE).alias("links"))
    return (
        top_k(edges, ["pageid"], [desc("users"), "neighbour"], num_neighbours)
        .join(totals, "pageid")
        .select("pageid", "neighbour", (col("users") / col("links")).alias("affinity"))
    )


def _build_page_catalogue(history: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return each page with its index in id order (``number``) and its neighbours' ``numbers`` and ``affinities``."""
    page_refs = history.unionByName(
        neighbours.select(col("neighbour").alias("pageid")), allowMissingColumns=True
    )
    pages = materialize(
        page_refs.groupBy("pageid").agg((-count("userid")).alias("obscurity"))
    )
    pages = materialize(
        SkewAwareWindow(pages, [], ["pageid"]).running_sums(pages, number=lit(1))
    )
    indexed_neighbours = lookup_join(
        neighbours,
        pages.select(col("pageid").alias("neighbour"), "number"),
        ["neighbour"],
    )
    sorted_neighbours = sort_array(collect_list(struct("affinity", "number")))
    neighbour_lists = indexed_neighbours.groupBy("pageid").agg(
        sorted_neighbours["number"].alias("numbers"),
        sorted_neighbours["affinity"].alias("affinities"),
    )
    return pages.join(neighbour_lists, "pageid", "left")


def _get_popular_pages(history: DataFrame, catalogue: DataFrame, k: int) -> DataFrame:
    """Return just enough of the most popular pages per user to include ``k`` unseen ones, with negative scores."""
    pages = catalogue.filter("obscurity < 0").select("number", "obscurity")
    ranked_pages = SkewAwareWindow(pages, [], ["obscurity", "number"]).running_sums(
        pages, place=lit(1)
    )
    # Joining on the square root of the rank limits both the blocks per user and the pages per block.
    blocks = materialize(ranked_pages.withColumn("block", floor(sqrt("place"))))
    user_blocks = (
        history.groupBy("userid")
        .agg((count("*") + k).alias("needed"))
        .withColumn("block", explode(sequence(lit(1), floor(sqrt("needed")))))
    )
    return (
        lookup_join(user_blocks, blocks, ["block"])
        .filter(col("place") <= col("needed"))
        .select("userid", "number", (1 / col("obscurity")).alias("fallback"))
    )


def recommend(views: DataFrame, neighbours: DataFrame, k: int = TOP) -> DataFrame:
    """Return the top ``k`` unseen pages for every identified user in ``views``.

    Each page in a user's history adds to the scores of its neighbours from :func:`fit_neighbours`. Unscored pages
    follow in order of popularity, so a user gets fewer than ``k`` only after seeing nearly every page.

    Neighbours are shuffled as one array per page, and are only exploded and scored within the user's task.
    """
    history = materialize(
        filter_identified_views(views)
        .groupBy("userid", "pageid")
        .agg(count("*").alias("views"))
    )
    catalogue = materialize(_build_page_catalogue(history, neighbours))
    history_with_neighbours = lookup_join(history, catalogue, ["pageid"]).select(
        "userid", "number", "views", "numbers", "affinities"
    )

    def rank_unseen_pages(df: DataFrame, hot: bool) -> DataFrame:
        page_indices = concat(array("number"), coalesce("numbers", array()))
        is_source_page = col("place") == 0
        contribution = ceil(
            sqrt("views") * get("affinities", col("place") - 1) * SCORE_SCALE
        )
        score = coalesce(
            F.sum(contribution) / SCORE_SCALE,
            F.max(when(is_source_page, col("fallback"))),
        )
        scores = (
            df.select(
                "userid",
                "views",
                "affinities",
                "fallback",
                posexplode(page_indices).alias("place", "number"),
            )
            .groupBy("userid", "number")
            .agg(
                score.alias("score"),
                F.max(when(is_source_page, col("views"))).alias("seen"),
            )
            .filter(isnull("seen"))
            .drop("seen")
        )
        return top_k(scores, ["userid"], [desc("score"), "number"], k)

    candidates = history_with_neighbours.unionByName(
        _get_popular_pages(history, catalogue, k), allowMissingColumns=True
    )
    recommendations = materialize(
        repartition_and_apply(
            candidates, ["userid"], rank_unseen_pages, NUM_NEIGHBOURS, history
        )
    )
    with_page_ids = lookup_join(
        recommendations, catalogue.select("number", "pageid"), ["number"]
    )
    return with_page_ids.select("userid", "pageid", "score", "rank")


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all days but the last, and write the top ten unseen pages for each user."""
    views = filter_identified_views(read_views(spark, data_dir))
    train_views = views.filter(col("ts") < utc_midnight(get_holdout_date(views)))
    with small_tasks(spark):
        return write_scratch_table(
            recommend(
                train_views,
                write_scratch_table(fit_neighbours(train_views), "neighbours"),
            ),
            "recommendations",
        )
