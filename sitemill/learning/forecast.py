"""Forecast each site's hourly requests one week ahead.

A forecast is the product of the site's daily mean, its hour-of-day share and the network-wide
day-of-week factor. Hourly shares for low-traffic sites are shrunk towards the network-wide shares.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    when,
)

from sitemill.functions.times import minutes, period_start
from sitemill.operators.ranking import deduplicate_records
from sitemill.plans.workspace import materialize, resolve_output_folder, working_tables
from sitemill.sources.store import StoredTable
from sitemill.sources.tables import read_table

_WEEK_DAYS, _DAY_HOURS = 7, 24
_SITE_HOUR_KEYS = ["site_id", "hour_start"]
# Weight of the network-wide hourly prior, as a pseudo-count of requests per site.
_PRIOR_REQUESTS = 50


def forecast_week(history: DataFrame, first_day: date, week_start: date) -> DataFrame:
    """Return the `forecast` for each site and hour of a week, based on hourly `requests` since `first_day`."""
    history_days = [
        first_day + timedelta(days=i) for i in range((week_start - first_day).days)
    ]
    hour = F.hour("hour_start")
    weekday = F.weekday("hour_start")
    hour_totals = [0] * _DAY_HOURS
    weekday_totals = [0] * _WEEK_DAYS
    for hour_index, weekday_index, request_count in (
        history.groupBy(hour, weekday).sum("requests").collect()
    ):
        hour_totals[hour_index] += request_count
        weekday_totals[weekday_index] += request_count
    total = max(sum(hour_totals), 1)
    observed_weekdays = [day.weekday() for day in history_days]
    weekday_factors = [
        (
            n / observed_weekdays.count(day) / (total / len(history_days))
            if day in observed_weekdays
            else 1.0
        )
        for day, n in enumerate(weekday_totals)
    ]

    site_hour_totals = array(
        *(
            F.sum(when(hour == i, col("requests")).otherwise(0))
            for i in range(_DAY_HOURS)
        )
    )
    site_totals = history.groupBy("site_id").agg(
        F.sum("requests").alias("total"), site_hour_totals.alias("by_hour")
    )
    start_ts = lit(week_start).cast("timestamp_ntz")
    horizon_df = site_totals.withColumn(
        "ahead", explode(sequence(lit(0), lit(_WEEK_DAYS * _DAY_HOURS - 1)))
    )
    horizon_df = horizon_df.withColumn(
        "hour_start", start_ts + make_dt_interval(hours="ahead")
    )
    prior = _PRIOR_REQUESTS * lit([n / total for n in hour_totals])[hour]
    hourly_share = (col("by_hour")[hour] + prior) / (col("total") + _PRIOR_REQUESTS)
    daily_forecast = (
        col("total") / max(len(history_days), 1) * lit(weekday_factors)[weekday]
    )
    return horizon_df.select(
        *_SITE_HOUR_KEYS, (daily_forecast * hourly_share).alias("forecast")
    )


def site_traffic_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest each site's hourly request forecast, holding out the last seven days.

    Writes `forecasts` and `errors`, which holds the sum of squared errors for the model and two
    baselines: the previous week (seasonal naive) and each site's hourly mean.
    """
    output = resolve_output_folder(spark, output)
    requests = deduplicate_records(
        read_table(spark, data_dir, "edge_requests"), "request_id", "site_id", "ts"
    )
    hourly = requests.groupBy("site_id", period_start("ts", 60).alias("hour_start"))
    day = to_date("hour_start")
    with working_tables():
        hourly = materialize(hourly.agg(count("*").alias("requests")))
        first_day, last_day = (
            bound or date.today()
            for bound in hourly.agg(F.min(day), F.max(day)).first()
        )
        week_start = last_day - timedelta(days=_WEEK_DAYS - 1)
        history = hourly.filter(day < week_start)
        next_week_ts = col("hour_start") + minutes(_WEEK_DAYS * _DAY_HOURS * 60)
        backtest_df = (
            forecast_week(history, first_day, week_start)
            .join(hourly, _SITE_HOUR_KEYS, "left")
            .join(
                history.select("site_id", next_week_ts, "requests").toDF(
                    *_SITE_HOUR_KEYS, "week_before"
                ),
                _SITE_HOUR_KEYS,
                "left",
            )
            .select(*_SITE_HOUR_KEYS, "requests", "week_before", "forecast")
        )
        forecasts = (
            StoredTable(spark, f"{output}/forecasts")
            .overwrite(backtest_df.fillna(0))
            .read()
        )
        history_hours = max((week_start - first_day).days, 1) * _DAY_HOURS
        site_means = history.groupBy("site_id").agg(
            (F.sum("requests") / history_hours).alias("site_mean")
        )
        methods = "forecast", "week_before", "site_mean"
        squared_errors = (
            F.sum((col(method) - col("requests")) ** 2).alias(method)
            for method in methods
        )
        StoredTable(spark, f"{output}/errors").overwrite(
            forecasts.join(site_means, "site_id").agg(*squared_errors)
        )
    return forecasts
