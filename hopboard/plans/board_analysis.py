"""Leaderboard analytics: rank changes, streaks, overlap and dominant viewers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from hopboard.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    utc_date,
)
from hopboard.operators.ranking import (
    LEADERBOARD_KEY,
    ENTRY_KEY,
    TOP,
    rank_pages,
    top_pages,
)
from hopboard.operators.skew import lookup_join
from hopboard.operators.windows import (
    DAILY,
    HOPPING_MINUTE,
    HOURLY,
    MINUTELY,
    compute_page_totals,
)
from hopboard.plans.common import (
    WITH_VALID_VIEWS_SQL,
    leaderboards_sql,
    hopping_windows_sql,
    read_valid_views,
    read_reusable_valid_views,
    stats_sql,
)
from hopboard.storage import materialize


def compute_rank_changes(leaderboards: DataFrame, hop: int) -> DataFrame:
    """Compute each page's ``rank``, ``previous_rank`` and ``movement`` between leaderboards ``hop`` seconds apart."""
    rank = col("rank")
    previous_rank = col("previous_rank")
    delay = col("delay")
    movement = (
        when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        leaderboards.withColumn("delay", explode(lit([0, hop])))
        .groupBy(
            add_seconds("window_start", delay).alias("window_start"), "gender", "pageid"
        )
        .agg(
            F.max(when(delay == 0, rank)).alias("rank"),
            F.max(when(delay > 0, rank)).alias("previous_rank"),
        )
        .withColumn("movement", movement)
    )


def compute_rank_streaks(leaderboards: DataFrame, hop: int) -> DataFrame:
    """Find each page's streaks of consecutive appearances on leaderboards that start ``hop`` seconds apart.

    A page has at most one row per window here, so even the most viewed page has a small partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy("gender", "pageid").orderBy("window_start")
    )
    return (
        leaderboards.withColumn(
            "streak", unix_seconds("window_start") - row_number.cast("long") * hop
        )
        .groupBy("gender", "pageid", "streak")
        .agg(
            F.min("window_start").alias("first_start"),
            F.max("window_start").alias("last_start"),
            count("*").alias("window_count"),
            F.min("rank").alias("best_rank"),
            count_if(col("rank") == 1).alias("windows_led"),
        )
        .drop("streak")
    )


def compute_cutoff_margins(totals: DataFrame, top: int = TOP) -> DataFrame:
    """Return the last ranked page, the first excluded page and their ``margin`` for each truncated leaderboard.

    A margin of 0 means that the two pages tied and the page ID was the tiebreaker.
    """
    last_ranked, runner_up = (
        [
            F.max(when(col("rank") == rank, col(name)))
            for name in ("pageid", "total_viewtime")
        ]
        for rank in (top, top + 1)
    )
    return (
        rank_pages(totals, top + 1)
        .filter(col("rank") >= top)
        .groupBy(*LEADERBOARD_KEY)
        .agg(
            last_ranked[0].alias("last_page"),
            runner_up[0].alias("runner_up"),
            (last_ranked[1] - runner_up[1]).alias("margin"),
        )
        .filter(isnotnull("runner_up"))
    )


def compute_gender_overlap(leaderboards: DataFrame) -> DataFrame:
    """Compute leaderboard similarity for each pair of genders in a window. Each joined pair is one result row."""
    page_lists = leaderboards.groupBy(*LEADERBOARD_KEY).agg(
        sort_array(collect_list(struct("rank", "pageid")))["pageid"]
    )
    left, right = (
        page_lists.toDF("window_start", f"gender_{side}", f"pages_{side}")
        for side in "ab"
    )
    shared_pages = size(array_intersect("pages_a", "pages_b")).cast("long")
    return (
        left.join(right, "window_start")
        .filter(col("gender_a") < col("gender_b"))
        .select(
            "window_start",
            "gender_a",
            "gender_b",
            shared_pages.alias("shared_pages"),
            (shared_pages / size(array_union("pages_a", "pages_b"))).alias("jaccard"),
            (col("pages_a")[0] == col("pages_b")[0]).alias("same_leader"),
        )
    )


def find_dominant_viewers(views: DataFrame, period: int = HOUR) -> DataFrame:
    """Find each ranked page's top viewer by view time per period, and the page's rank without that viewer."""
    # Bitwise NOT reverses the order of longs like negation does, but cannot overflow.
    top_viewer = F.min(struct(bitwise_not("viewtime"), "userid"))["userid"]
    page_totals = materialize(
        views.groupBy(
            floor_time("ts", period).alias("window_start"), "gender", "pageid", "userid"
        )
        .agg(F.sum("viewtime").alias("viewtime"))
        .groupBy(*ENTRY_KEY)
        .agg(
            F.sum("viewtime").alias("total_viewtime"),
            top_viewer.alias("top_userid"),
            F.max("viewtime").alias("top_user_viewtime"),
        )
    )
    competitors = page_totals.select(
        *LEADERBOARD_KEY,
        col("pageid").alias("rival"),
        col("total_viewtime").alias("rival_viewtime"),
    )
    page = col("pageid")
    other_page = col("rival")
    other_viewtime = col("rival_viewtime")
    adjusted_viewtime = col("total_viewtime") - col("top_user_viewtime")
    ranks_higher = (other_page != page) & (
        (other_viewtime > adjusted_viewtime)
        | ((other_viewtime == adjusted_viewtime) & (other_page < page))
    )
    # Join fan-out is bounded: each page matches only the ten entries of its leaderboard.
    return (
        lookup_join(competitors, materialize(rank_pages(page_totals)), LEADERBOARD_KEY)
        .groupBy(
            *ENTRY_KEY, "rank", "total_viewtime", "top_userid", "top_user_viewtime"
        )
        .agg((count_if(ranks_higher) + 1).alias("rank_without"))
    )


def compute_audience_overlap(views: DataFrame) -> DataFrame:
    """Count the users shared by each pair of pages on a daily leaderboard.

    Each user is reduced to a bitmask of the ranks they viewed. A leaderboard then has at most 1,023 masks
    and 45 page pairs, regardless of the number of users.
    """
    leaderboards = materialize(
        top_pages(views, DAILY).withColumn("bit", expr("shiftleft(1L, int(rank))"))
    )
    visits = views.select(
        floor_time("ts", DAY).alias("window_start"), "gender", "pageid", "userid"
    )
    mask_counts = (
        lookup_join(visits, leaderboards.select(*ENTRY_KEY, "bit"), ENTRY_KEY)
        .groupBy(*LEADERBOARD_KEY, "userid")
        .agg(bit_or("bit").alias("mask"))
        .groupBy(*LEADERBOARD_KEY, "mask")
        .count()
    )
    entries = leaderboards.select(*ENTRY_KEY, "unique_users", "bit")
    left, right = (
        entries.toDF(*LEADERBOARD_KEY, f"page_{side}", f"users_{side}", f"bit_{side}")
        for side in "ab"
    )
    pair_mask = col("bit_a") + col("bit_b")
    shared_users = F.sum(
        when(col("mask").bitwiseAND(pair_mask) == pair_mask, col("count")).otherwise(0)
    )
    return (
        left.join(right, LEADERBOARD_KEY)
        .filter(col("page_a") < col("page_b"))
        .join(mask_counts, LEADERBOARD_KEY)
        .groupBy(
            utc_date("window_start").alias("view_date"),
            "gender",
            "page_a",
            "page_b",
            "users_a",
            "users_b",
        )
        .agg(
            shared_users.alias("shared_users"),
            (shared_users / (col("users_a") + col("users_b") - shared_users)).alias(
                "jaccard"
            ),
        )
    )


def leaderboard_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pages enter, leave, or move up or down each gender's leaderboard from one minute to the next."""
    leaderboards = rank_pages(
        compute_page_totals(read_valid_views(spark, data_dir), MINUTELY)
    )
    return compute_rank_changes(leaderboards, MINUTE).withColumnRenamed(
        "window_start", "minute_start"
    )


def leaderboard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many consecutive windows each page stays on a gender's hopping-minute leaderboard."""
    return compute_rank_streaks(
        rank_pages(compute_page_totals(read_valid_views(spark, data_dir))),
        HOPPING_MINUTE.hop,
    )


def leaderboard_cut_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the view time margin between the tenth and eleventh pages of each hopping-minute leaderboard."""
    return compute_cutoff_margins(
        compute_page_totals(read_valid_views(spark, data_dir))
    )


def leaderboard_gender_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the similarity of hourly leaderboards between genders."""
    leaderboards = rank_pages(
        compute_page_totals(read_valid_views(spark, data_dir), HOURLY)
    )
    return compute_gender_overlap(leaderboards).withColumnRenamed(
        "window_start", "hour_start"
    )


def leaderboard_dominant_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the rank of each hourly leaderboard entry depends on a single viewer."""
    return find_dominant_viewers(read_valid_views(spark, data_dir)).withColumnRenamed(
        "window_start", "hour_start"
    )


def leaderboard_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audience overlap between each day's top pages."""
    return compute_audience_overlap(read_reusable_valid_views(spark, data_dir))


RANK_CHANGES_SQL = f"""{WITH_VALID_VIEWS_SQL},
boards AS ({leaderboards_sql(hopping_windows_sql(size=MINUTE, hop=MINUTE))})
SELECT *, CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
               WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down' ELSE 'same' END AS movement
FROM (SELECT window_start AS minute_start, gender, pageid, rank FROM boards)
FULL JOIN (SELECT window_end AS minute_start, gender, pageid, rank AS previous_rank FROM boards)
  USING (minute_start, gender, pageid)"""

RANK_STREAKS_SQL = f"""{WITH_VALID_VIEWS_SQL},
marked AS (
  SELECT *, lag(window_start) OVER (PARTITION BY gender, pageid ORDER BY window_start)
              IS DISTINCT FROM window_start - INTERVAL 10 SECOND AS starts
  FROM ({leaderboards_sql(hopping_windows_sql())})),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY gender, pageid ORDER BY window_start) AS streak FROM marked)
SELECT gender, pageid, min(window_start) AS first_start, max(window_start) AS last_start, count(*) AS window_count,
       min(rank) AS best_rank, count(*) FILTER (rank = 1) AS windows_led
FROM numbered GROUP BY gender, pageid, streak"""

CUTOFF_MARGINS_SQL = f"""{WITH_VALID_VIEWS_SQL}
SELECT window_start, gender, pageid AS last_page, lead(pageid) OVER board AS runner_up,
       total_viewtime - lead(total_viewtime) OVER board AS margin
FROM ({stats_sql(hopping_windows_sql())})
WINDOW board AS (PARTITION BY window_start, gender ORDER BY total_viewtime DESC, pageid)
QUALIFY row_number() OVER board = 10 AND runner_up IS NOT NULL"""

GENDER_OVERLAP_SQL = f"""{WITH_VALID_VIEWS_SQL},
boards AS ({leaderboards_sql(hopping_windows_sql(size=HOUR, hop=HOUR))})
SELECT a.window_start AS hour_start, a.gender AS gender_a, b.gender AS gender_b,
       count(*) FILTER (a.pageid = b.pageid) AS shared_pages,
       shared_pages / (max(a.rank) + max(b.rank) - shared_pages) AS jaccard,
       bool_or(a.pageid = b.pageid AND a.rank = 1 AND b.rank = 1) AS same_leader
FROM boards a JOIN boards b ON a.window_start = b.window_start AND a.gender < b.gender GROUP BY 1, 2, 3"""

DOMINANT_VIEWERS_SQL = f"""{WITH_VALID_VIEWS_SQL},
hourly AS {hopping_windows_sql(size=HOUR, hop=HOUR)},
pages AS ({stats_sql("hourly")}),
heaviest AS (
  SELECT window_start, gender, pageid, userid AS top_userid, sum(viewtime)::BIGINT AS top_user_viewtime
  FROM hourly GROUP BY 1, 2, 3, 4
  QUALIFY row_number() OVER (PARTITION BY window_start, gender, pageid ORDER BY top_user_viewtime DESC, userid) = 1),
entries AS (
  SELECT *, total_viewtime - top_user_viewtime AS reduced
  FROM ({leaderboards_sql("hourly")}) JOIN heaviest USING (window_start, gender, pageid))
SELECT window_start AS hour_start, gender, pageid, rank, total_viewtime, top_userid, top_user_viewtime,
       (SELECT count(*) + 1 FROM pages p
        WHERE p.window_start = e.window_start AND p.gender = e.gender AND p.pageid <> e.pageid
          AND (p.total_viewtime > reduced OR p.total_viewtime = reduced AND p.pageid < e.pageid)) AS rank_without
FROM entries e"""

AUDIENCE_OVERLAP_SQL = f"""{WITH_VALID_VIEWS_SQL},
daily AS {hopping_windows_sql(size=DAY, hop=DAY)},
audiences AS (
  SELECT window_start, gender, pageid, list(DISTINCT userid) AS users
  FROM daily SEMI JOIN ({leaderboards_sql("daily")}) USING (window_start, gender, pageid) GROUP BY ALL)
SELECT window_start::DATE AS view_date, gender, a.pageid AS page_a, b.pageid AS page_b,
       len(a.users) AS users_a, len(b.users) AS users_b, len(list_intersect(a.users, b.users)) AS shared_users,
       shared_users / (users_a + users_b - shared_users) AS jaccard
FROM audiences a JOIN audiences b USING (window_start, gender) WHERE a.pageid < b.pageid"""
