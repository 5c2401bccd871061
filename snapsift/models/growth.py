"""Forecast backup size growth per table for storage and cluster capacity planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.keys import SNAPSHOT, TABLE
from snapsift.operators.objects import BACKUP, is_data, get_live_objects


def forecast_growth(events: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Fit a least-squares regression of backup size on calendar day for each table with at least two backups.

    ``bytes_per_day`` is the slope and ``forecast_bytes`` is the predicted size ``horizon_days`` after the last backup.
    All tables are fitted in a single aggregation.
    """
    backup_sizes = (
        get_live_objects(events, BACKUP)
        .where(is_data())
        .groupBy(*SNAPSHOT)
        .agg(F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("size"))
    )
    day = F.unix_date("snap_date")
    slope = F.regr_slope("size", day)
    forecast_date = F.date_add(F.max("snap_date"), horizon_days)
    return (
        backup_sizes.groupBy(*TABLE)
        .agg(
            F.count("*").alias("n_days"),
            slope.alias("bytes_per_day"),
            forecast_date.alias("forecast_date"),
            (F.avg("size") + slope * (F.unix_date(forecast_date) - F.avg(day))).alias(
                "forecast_bytes"
            ),
        )
        .where(F.col("n_days") >= 2)
    )
