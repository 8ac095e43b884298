"""One-hour-ahead forecasts of each page's views.

A linear model combines three features: the page's seasonal baseline for that hour of the day, its views in the
previous hour, and its minimum over the previous two. Traffic spikes last minutes and are unpredictable, so hours
with unusually heavy site traffic are down-weighted throughout training.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    isnotnull,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
)

from hopboard.functions.clock import HOUR, utc_midnight
from hopboard.models.holdout import get_holdout_date
from hopboard.operators.skew import lookup_join
from hopboard.sinks.tables import Table
from hopboard.sources.logs import read_views
from hopboard.storage import materialize, create_scratch_path

HOURS_PER_DAY = 24
FEATURE_COLUMNS = ("usual", "previous", "sustained")
# Keep every coefficient positive, so that forecasts rise with recent views even when training data is sparse.
MIN_COEFFICIENT = 0.02
SOLVER_ITERATIONS = 500


def _epoch_hour(timestamp: Column | str) -> Column:
    return floor(unix_seconds(timestamp) / HOUR)


def _seasonal_baseline(seasonality: list[int], hour: Column) -> Column:
    return get(lit(seasonality), pmod(hour, HOURS_PER_DAY).cast("int"))


def _with_features(df: DataFrame, seasonality: list[int]) -> DataFrame:
    """Add the features derived from ``share``, ``hour``, ``previous`` and ``second_previous``."""
    baseline = col("share") * _seasonal_baseline(seasonality, col("hour"))
    return df.withColumns(
        {"usual": baseline, "sustained": least("previous", "second_previous")}
    )


def _fit_coefficients(examples: DataFrame) -> list[float]:
    """Fit weighted least squares with a lower bound on the coefficients, which MLlib's regression does not support.

    A single aggregation reduces all examples to the twelve sums of the normal equations.
    """
    sum_exprs = [
        f"coalesce(sum(weight * {row} * {column}), 0)"
        for row in FEATURE_COLUMNS
        for column in (*FEATURE_COLUMNS, "label")
    ]
    sums = np.array(examples.selectExpr(*sum_exprs).first()).reshape(
        len(FEATURE_COLUMNS), -1
    )
    gram, target = sums[:, :-1], sums[:, -1]
    coefficients = np.full(len(FEATURE_COLUMNS), 1 / len(FEATURE_COLUMNS))
    for _ in range(SOLVER_ITERATIONS):
        for index in np.flatnonzero(gram.diagonal()):
            step = (target[index] - gram[index] @ coefficients) / gram[index, index]
            coefficients[index] = max(MIN_COEFFICIENT, coefficients[index] + step)
    return coefficients.tolist()


def count_hourly_views(views: DataFrame) -> DataFrame:
    """Count ``views`` per ``pageid`` and ``hour`` since the epoch."""
    page_views = views.filter(isnotnull("pageid"))
    return page_views.groupBy("pageid", _epoch_hour("ts").alias("hour")).agg(
        count("*").alias("views")
    )


def fit_forecast(hourly_views: DataFrame, cutoff_date: date, model: Table) -> None:
    """Train on the output of :func:`count_hourly_views` before ``cutoff_date``, and save the result to ``model``."""
    hour = col("hour")
    views = col("views")
    hour_weight = col("calm")
    is_before_cutoff = hour < _epoch_hour(utc_midnight(cutoff_date))
    train_views = hourly_views.filter(is_before_cutoff)
    site_traffic = materialize(
        train_views.groupBy("hour").agg(F.sum(views).alias("traffic"))
    )
    medians = dict(
        site_traffic.groupBy(pmod(hour, HOURS_PER_DAY))
        .agg(percentile_approx("traffic", 0.5))
        .collect()
    )
    seasonality = [medians.get(hour_of_day, 0) for hour_of_day in range(HOURS_PER_DAY)]

    site_traffic = site_traffic.withColumn(
        "calm",
        least(lit(1.0), _seasonal_baseline(seasonality, hour) / col("traffic")) ** 2,
    )
    weighted_traffic = site_traffic.agg(F.sum(col("traffic") * hour_weight)).first()[0]
    page_shares = materialize(
        lookup_join(train_views, site_traffic, ["hour"])
        .groupBy("pageid")
        .agg((F.sum(views * hour_weight) / lit(weighted_traffic)).alias("share"))
    )

    def views_at(hour_offset: int) -> Column:
        offset_window = (
            Window.partitionBy("pageid")
            .orderBy("hour")
            .rangeBetween(hour_offset, hour_offset)
        )
        return coalesce(F.max(views).over(offset_window), lit(0))

    # Each hour in which a page was viewed yields one training example, labelled with the next hour's views.
    next_hours = (
        train_views.join(page_shares, "pageid")
        .withColumns(
            {"second_previous": views_at(-1), "previous": views, "label": views_at(1)}
        )
        .withColumn("hour", hour + 1)
        .filter(is_before_cutoff)
    )
    examples = lookup_join(next_hours, site_traffic, ["hour"], "left").withColumn(
        "weight", coalesce(hour_weight**2, lit(1.0))
    )
    model.replace(
        page_shares,
        rhythm=seasonality,
        coefficients=_fit_coefficients(_with_features(examples, seasonality)),
    )


def predict_day(hourly_views: DataFrame, day: date, model: Table) -> DataFrame:
    """Forecast each hour of ``day`` from the preceding hours, for every page in the saved ``model``."""
    hour = col("hour")
    first_hour = _epoch_hour(utc_midnight(day))
    last_hour = first_hour + HOURS_PER_DAY - 1
    recent_views = (
        hourly_views.filter(hour.between(first_hour - 2, last_hour))
        .groupBy("pageid")
        .agg(map_from_entries(collect_list(struct("hour", "views"))).alias("counts"))
    )

    def views_at(hour_offset: int) -> Column:
        return coalesce(try_element_at("counts", hour + hour_offset), lit(0))

    model_params = model.notes()
    page_hours = (
        model.read()
        .join(recent_views, "pageid", "left")
        .withColumn("hour", explode(sequence(first_hour, last_hour)))
        .withColumns({"previous": views_at(-1), "second_previous": views_at(-2)})
    )
    prediction = sum(
        col(name) * weight
        for name, weight in zip(
            FEATURE_COLUMNS, model_params["coefficients"], strict=True
        )
    )
    return _with_features(page_hours, model_params["rhythm"]).select(
        "pageid",
        timestamp_seconds(hour * HOUR).alias("hour_start"),
        views_at(0).alias("actual_views"),
        prediction.alias("predicted_views"),
    )


def page_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all days but the last, and return predicted and actual views for each hour of that holdout day."""
    hourly_views = materialize(count_hourly_views(read_views(spark, data_dir)))
    holdout_date = get_holdout_date(
        hourly_views.select(timestamp_seconds(col("hour") * HOUR).alias("ts"))
    )
    model = Table(spark, create_scratch_path(spark, "forecast"))
    fit_forecast(hourly_views, holdout_date, model)
    return predict_day(hourly_views, holdout_date, model)
