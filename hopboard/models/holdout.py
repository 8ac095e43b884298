"""Selection of the holdout period, which is excluded from training and used to evaluate models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopboard.functions.clock import utc_date


def get_holdout_date(views: DataFrame) -> date:
    """Return the UTC date of the latest view, or an arbitrary default (1970-01-01) if there are no views."""
    return views.agg(utc_date(F.max("ts"))).first()[0] or date(1970, 1, 1)
