"""Forecast daily revenue per category for a month using trend, seasonality and weekday effects.

The forecast is top-down. Total revenue is forecast first, as its daily series is far less noisy
than a category's: the same dates in all prior years are scaled by subsequent growth and adjusted
to this year's weekdays. The total is then allocated by category share, which can also be seasonal.
"""

import calendar
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    expr,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from ordermill.plans import totals
from ordermill.runtime.scratch import materialize

_DAYS_PER_YEAR = 365

#: Annual order count at which a category's seasonal and annual shares are weighted equally.
#: With fewer orders, the seasonal share is mostly noise.
_ORDERS_FOR_SEASON = 300

#: Number of observed days at which the growth estimate gets half weight.
_DAYS_FOR_GROWTH = 7

#: Each prior year's seasonal estimate is weighted by its revenue, decayed by this factor per year.
_DECAY_FACTOR = 0.5


def forecast_month(orders: DataFrame, year: int, month: int) -> DataFrame:
    """Return ``forecast``, flat ``baseline`` and ``actual`` revenue per category and day.

    The forecast uses only orders dated before the month. The baseline is the category's mean
    daily revenue over the preceding 365 days.
    """
    month_start = date(year, month, 1)
    forecast_dates = pd.date_range(
        month_start, periods=calendar.monthrange(year, month)[1], unit="s"
    )
    daily_df = materialize(
        orders.where(col("order_date") <= forecast_dates[-1].date())
        .groupBy("product_category", "order_date")
        .agg(
            *totals.build_agg_exprs([totals.MEAN_REVENUE]),
            expr("sum(pow(total_revenue, 2)) AS noise"),
        )
    )
    history_df = daily_df.where(col("order_date") < month_start)
    total_forecast = _forecast_total_revenue(
        _collect_daily_revenue(history_df), forecast_dates
    )

    forecast_df = _estimate_category_shares(history_df, month_start).select(
        "*", posexplode(lit(total_forecast)).alias("day_no", "overall")
    )
    join_keys = ["product_category", "order_date"]
    return (
        forecast_df.withColumn("order_date", date_add(lit(month_start), "day_no"))
        .join(daily_df.where(col("order_date") >= month_start), join_keys, "left")
        .select(
            *join_keys,
            zeroifnull(totals.REVENUE.column()).alias("actual"),
            "baseline",
            expr("share * overall AS forecast"),
        )
    )


def _estimate_category_shares(history_df: DataFrame, month_start: date) -> DataFrame:
    """Return each category's baseline and expected share of the month's revenue."""
    year_filter = f"order_date >= DATE '{month_start - timedelta(_DAYS_PER_YEAR)}'"
    season_filter = f"trunc(order_date, 'MM') = add_months(DATE '{month_start}', -12)"
    categories_df = history_df.groupBy("product_category").agg(
        expr(
            f"double(nvl(sum(revenue_sum) FILTER (WHERE {year_filter}), 0)) AS in_year"
        ),
        expr(
            f"double(nvl(sum(revenue_sum) FILTER (WHERE {season_filter}), 0)) AS in_season"
        ),
        expr(f"nvl(sum(order_rows) FILTER (WHERE {year_filter}), 0) AS orders"),
        expr(f"min(order_date) < add_months(DATE '{month_start}', -11) AS saw_season"),
    )
    annual_share, seasonal_share = (
        try_divide(name, F.sum(name).over(Window.partitionBy()))
        for name in ("in_year", "in_season")
    )
    seasonal_weight = expr(
        f"if(saw_season, orders / (orders + {_ORDERS_FOR_SEASON}), 0)"
    )
    share = zeroifnull(
        annual_share
        + seasonal_weight * (coalesce(seasonal_share, annual_share) - annual_share)
    )
    baseline = col("in_year") / _DAYS_PER_YEAR
    return categories_df.select(
        "product_category", baseline.alias("baseline"), share.alias("share")
    )


def _collect_daily_revenue(history_df: DataFrame) -> pd.DataFrame:
    """Collect revenue and its sampling variance. The result is bounded: one row per sales day."""
    daily_df = (
        history_df.groupBy("order_date")
        .agg(expr("double(sum(revenue_sum)) AS revenue"), expr("sum(noise) AS noise"))
        .where("revenue > 0")
    )
    history = pd.DataFrame(daily_df.collect(), columns=daily_df.columns)
    dates = pd.DatetimeIndex(np.array(history.pop("order_date"), "datetime64[s]"))
    return history.set_index(dates).sort_index().astype(float)


def _forecast_total_revenue(
    history: pd.DataFrame, forecast_dates: pd.DatetimeIndex
) -> np.ndarray:
    """Forecast total revenue across all categories for each of ``forecast_dates``."""
    recent = history.revenue[forecast_dates[0] - pd.DateOffset(years=1) :]
    if recent.empty:
        return np.zeros(len(forecast_dates))
    weekday_factors = recent.groupby(recent.index.weekday).mean() / recent.mean()

    def get_weekday_factors(dates: pd.DatetimeIndex) -> np.ndarray:
        return weekday_factors.reindex(dates.weekday, fill_value=1.0).to_numpy()

    adjusted = history.assign(
        revenue=history.revenue / get_weekday_factors(history.index)
    )
    season_dates = adjusted.index[adjusted.index.month == forecast_dates[0].month]
    estimates = [
        _estimate_seasonality(
            adjusted, recent.index, forecast_dates, forecast_dates[0].year - y
        )
        for y in set(season_dates.year)
    ]
    if not any(weight for _, weight in estimates):
        return (
            recent.sum()
            / (forecast_dates[0] - recent.index[0]).days
            * get_weekday_factors(forecast_dates)
        )
    forecasts, weights = zip(*estimates, strict=True)
    return np.average(forecasts, axis=0, weights=weights) * get_weekday_factors(
        forecast_dates
    )


def _estimate_seasonality(
    adjusted: pd.DataFrame,
    recent_dates: pd.DatetimeIndex,
    forecast_dates: pd.DatetimeIndex,
    years_back: int,
) -> tuple[np.ndarray, float]:
    """Return a forecast based on the same dates ``years_back`` years earlier, and its weight."""
    offset = pd.DateOffset(years=years_back)
    prior_period = adjusted.reindex(forecast_dates - offset, fill_value=0.0)
    season = prior_period.revenue
    # Skip months that start before the history does, and older months with only sparse data.
    if adjusted.index[0] > season.index[0] or (years_back > 1 and not season.median()):
        return np.zeros(len(forecast_dates)), 0.0

    base_revenue = (
        adjusted.revenue.reindex(recent_dates - offset).set_axis(recent_dates).dropna()
    )
    growth = (
        adjusted.revenue[base_revenue.index].sum() / base_revenue.sum()
        if len(base_revenue)
        else 1.0
    )
    growth **= len(base_revenue) / (len(base_revenue) + _DAYS_FOR_GROWTH)

    # Keep promotion effects to the extent that they exceed noise. Outages are not projected forward.
    deviations = (season - season.mean()).where(season > 0, 0.0)
    noise_variance = prior_period.noise.mean()
    signal_ratio = (
        1 - noise_variance / deviations.var()
        if deviations.var() > noise_variance
        else 0.0
    )
    return (
        growth * (season.mean() + signal_ratio * deviations.to_numpy()),
        season.sum() * _DECAY_FACTOR**years_back,
    )
