"""Forecasting hourly load from daily and weekly seasonality.

The model is a table with one expected volume for each of the week's 168 hours.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.instants import HOUR_MS, WEEK_MS, epoch_ms, floor_to

_HOURS_PER_WEEK = WEEK_MS // HOUR_MS
# Spikes and outages are clipped to a margin around the level-adjusted median for that hour of the
# week: this many standard deviations of Poisson noise, plus this fraction of the median.
_OUTLIER_DEVIATIONS = 4.0
_OUTLIER_SHARE = 0.5
# Cap hourly volumes at this quantile of their week when computing the level used to clip outliers.
_LEVEL_QUANTILE = 0.98
# Weeks with at least this hourly volume get full weight in the weighted median.
_FULL_WEIGHT_VOLUME = 10
# Two weeks have the same seasonality unless they differ by over this multiple of Poisson noise.
_NOISE_ALLOWANCE = 1.5


def hourly_volumes(records: DataFrame) -> DataFrame:
    """Count records as `volume` per UTC hour (`hour_ms`) of `record_ts`, omitting empty hours."""
    hour = floor_to(F.unix_millis("record_ts"), HOUR_MS).alias("hour_ms")
    return records.groupBy(hour).agg(F.count("*").alias("volume"))


def fit_weekly_seasonality(
    volumes: DataFrame, until: datetime, level_weeks: int = 3
) -> DataFrame:
    """Fit a `forecast` per `hour_of_week` on all hours before `until`, which must be on the hour.

    Each week is normalized by its own level, so that growth is not mistaken for outliers, and the
    weeks are averaged into a seasonal profile. Weeks that differ from the latest ones by more than
    noise are down-weighted. The profile is scaled to the current level, the mean of the last
    `level_weeks`. Hours before the first record are treated as missing, not zero.

    A short history gives a noisy profile. A pooled estimate (weekday factor times hour-of-day
    factor) is far more stable, so the profile is shrunk toward it by the fraction of their
    difference that noise explains.
    """
    week, hour, clipped, shape, weight = map(
        F.col, "week hour_of_week tamed shape weight".split()
    )
    is_recent = week < level_weeks
    hours = _with_clipped_volume(_observed_hours(volumes, epoch_ms(until)))
    weighted = _with_weighted_shape(hours, is_recent)

    mean = _safe_divide(F.sum(weight * shape), F.sum(weight))
    variance = F.greatest(
        _safe_divide(F.sum(weight * shape**2), F.sum(weight)) - mean**2, F.lit(0.0)
    )
    effective_weeks = _safe_divide(F.sum(weight) ** 2, F.sum(weight**2))
    poisson_noise = _safe_divide(mean, F.sum(weight))
    noise = F.when(effective_weeks >= 2, variance / (effective_weeks - 1)).otherwise(
        poisson_noise
    )
    per_hour = weighted.groupBy(hour).agg(
        mean.alias("mean"),
        noise.alias("noise"),
        F.sum(F.when(is_recent, clipped)).alias("recent_volume"),
        F.least(F.max(week) + 1, F.lit(level_weeks)).alias("recent_hours"),
    )
    all_hours = volumes.sparkSession.range(0, _HOURS_PER_WEEK, 1, 1).select(
        F.col("id").cast("int")
    )
    return _pooled_forecast(
        all_hours.toDF("hour_of_week").join(per_hour, "hour_of_week", "left")
    )


def forecast_week(
    seasonality: DataFrame, volumes: DataFrame, start: datetime
) -> DataFrame:
    """Return the `forecast` and `actual` volume for each `hour_ms` of the week from `start`."""
    start_ms = epoch_ms(start)
    hours = volumes.sparkSession.range(start_ms, start_ms + WEEK_MS, HOUR_MS, 1).toDF(
        "hour_ms"
    )
    week = _with_volume(hours, volumes).join(seasonality, "hour_of_week")
    return week.select("hour_ms", F.col("volume").alias("actual"), "forecast")


def _observed_hours(volumes: DataFrame, end_ms: int) -> DataFrame:
    """Return all hours of each non-empty `week` from the first record on. Week 0 is the latest."""
    past = volumes.filter(F.col("hour_ms") < end_ms)
    weeks = past.select(
        F.floor((end_ms - 1 - F.col("hour_ms")) / WEEK_MS).alias("week")
    ).distinct()
    week_end = end_ms - F.col("week") * WEEK_MS
    hour = F.explode(
        F.sequence(week_end - WEEK_MS, week_end - 1, F.lit(HOUR_MS).cast("long"))
    )
    hours = weeks.withColumn("hour_ms", hour)
    return _with_volume(
        hours.filter(F.col("hour_ms") >= past.agg(F.min("hour_ms")).scalar()), past
    )


def _with_volume(hours: DataFrame, volumes: DataFrame) -> DataFrame:
    """Add `hour_of_week` and `volume`, which is 0 for hours with no records."""
    hour = (F.pmod("hour_ms", F.lit(WEEK_MS)) / HOUR_MS).cast("int")
    joined = hours.join(volumes, "hour_ms", "left")
    return joined.withColumns({"hour_of_week": hour, "volume": F.zeroifnull("volume")})


def _with_clipped_volume(hours: DataFrame) -> DataFrame:
    week, volume, scale, typical = map(F.col, ("week", "volume", "scale", "typical"))
    ceiling = F.percentile(volume, _LEVEL_QUANTILE).over(Window.partitionBy(week))
    # Down-weight near-empty weeks, which carry little signal however many there are.
    weight = F.ceil(F.least(scale, F.lit(_FULL_WEIGHT_VOLUME)) * _HOURS_PER_WEEK)
    median = F.percentile(volume / scale, 0.5, weight).over(
        Window.partitionBy("hour_of_week")
    )
    margin = _OUTLIER_DEVIATIONS * F.sqrt(typical + 1) + _OUTLIER_SHARE * typical
    return (
        hours.withColumn("ceiling", F.greatest(ceiling, F.lit(1)))
        .withColumn("scale", _window_mean(F.least(volume, "ceiling"), week))
        .withColumn("typical", scale * median)
        .withColumn(
            "tamed", F.greatest(typical - margin, F.least(volume, typical + margin))
        )
    )


def _with_weighted_shape(hours: DataFrame, is_recent: Column) -> DataFrame:
    """Add each hour's seasonal index `shape` and its week's `weight`.

    The weight is the inverse of the week's error as an estimate of the current profile.
    """
    week, level, shape, latest = map(F.col, ("week", "level", "shape", "latest"))
    window = Window.partitionBy("hour_of_week")
    volumes, levels = (
        F.sum(F.when(is_recent, x)).over(window) for x in (F.col("tamed"), level)
    )
    noise = _safe_divide(F.lit(1), level) + _safe_divide(F.lit(1), F.col("levels"))
    drift = _window_mean((shape - latest) ** 2 - _NOISE_ALLOWANCE * noise, week)
    # A shift in seasonality does not average out over earlier weeks, so the penalty grows with age.
    staleness = F.when(is_recent, 0).otherwise(F.greatest(drift, F.lit(0)) * week**2)
    return (
        hours.withColumn("level", _window_mean(F.col("tamed"), week))
        .withColumn("shape", _safe_divide(F.col("tamed"), level))
        .withColumns({"latest": _safe_divide(volumes, levels), "levels": levels})
        .withColumn("weight", level / (1 + level * staleness))
    )


def _pooled_forecast(per_hour: DataFrame) -> DataFrame:
    """Compute the shrinkage forecast from the week's 168 rows, where unobserved hours are null."""
    hour, mean, pooled = map(F.col, ("hour_of_week", "mean", "pooled"))
    factors = (_window_mean(mean, period) for period in (F.floor(hour / 24), hour % 24))
    by_day, by_hour = (F.coalesce(factor, F.lit(1.0)) for factor in factors)
    variance = pooled + _safe_divide(F.lit(1), F.col("level"))
    noise, distance = (
        _window_mean(F.try_divide(x, variance)) for x in ("noise", (mean - pooled) ** 2)
    )
    shrinkage = F.least(_safe_divide(noise, distance), F.lit(1.0))
    shape = F.coalesce((1 - shrinkage) * mean + shrinkage * pooled, pooled)
    recent = (
        F.sum(name).over(Window.partitionBy())
        for name in ("recent_volume", "recent_hours")
    )
    cols = {
        "pooled": _safe_divide(by_day * by_hour, _window_mean(mean)),
        "level": _safe_divide(*recent),
    }
    return per_hour.withColumns(cols).select(
        hour, (F.col("level") * shape).alias("forecast")
    )


def _window_mean(value: Column, *partition_cols: Column) -> Column:
    return F.avg(value).over(Window.partitionBy(*partition_cols))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))
