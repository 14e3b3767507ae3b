"""Demand and population forecasts, backtested with the latest period as the holdout."""

import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions.numbers import safe_ratio, sum_or_zero
from railgap.functions.periods import dated_readings, is_month, is_weekend, month_number
from railgap.operators.skew import lookup_join
from railgap.plans.updates.facts import get_latest_ridership, prepare_keyed_ridership
from railgap.schemas import HOURS
from railgap.sources.tables import read_table
from railgap.workspace import materialize

LOOKBACK_MONTHS = 3

# Per stop: last month's demand, the average demand of routes active last month, and the average
# demand of routes that have been absent for only that month and may resume.
DEMAND_FEATURES = ["latest", "running", "paused"]

# Weak prior towards the naive forecast (repeat last month), which is the result without training rows.
NAIVE_WEIGHTS = np.array([1.0, 0.0, 0.0])
PRIOR_PASSENGERS = 10.0

# Weight, in days, of the zone's overall hourly profile when smoothing a weekday or weekend estimate.
PRIOR_DAYS = 0.5


def compute_seasonal_levels(monthly_ridership: DataFrame) -> DataFrame:
    """Compute the seasonal level shared by all stops: each month's mean passengers per route and stop."""
    return monthly_ridership.groupBy("month").agg(
        F.greatest(F.avg("passengers"), F.lit(1.0)).alias("level")
    )


def build_demand_features(monthly_ridership: DataFrame, levels: DataFrame) -> DataFrame:
    """Build lag features and the ``outcome`` label, if known, per stop and month with prior-month data.

    Values are divided by their own month's seasonal level so that seasonality does not bias the fit.
    """
    lag_months = F.col("age")
    normalized_demand = F.col("passengers") / F.col("level")
    route_features = (
        lookup_join(monthly_ridership, levels, ["month"])
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_MONTHS))))
        .groupBy("stops_id", "rte_no", (F.col("month") + lag_months).alias("month"))
        .agg(
            F.max(F.when(lag_months == 0, normalized_demand)).alias("outcome"),
            F.max(F.when(lag_months == 1, normalized_demand)).alias("latest"),
            F.avg(F.when(lag_months > 0, normalized_demand)).alias("usual"),
            F.min(F.when(lag_months > 0, lag_months)).alias("age"),
        )
    )
    stop_features = route_features.groupBy("stops_id", "month").agg(
        F.sum("outcome").alias("outcome"),
        F.sum("latest").alias("latest"),
        sum_or_zero("usual", where=lag_months == 1).alias("running"),
        sum_or_zero("usual", where=lag_months == 2).alias("paused"),
    )
    return stop_features.dropna(subset=["latest"])


def fit_demand_model(features: DataFrame, level: float) -> np.ndarray:
    """Fit by weighted least squares, downweighting large counts because they have higher variance."""
    weight = 1 / (F.abs("running") + F.abs("paused") + 1 / level)
    products = [
        F.array(
            *(
                sum_or_zero(weight * F.col(a) * F.col(b))
                for b in [*DEMAND_FEATURES, "outcome"]
            )
        )
        for a in DEMAND_FEATURES
    ]
    sums = np.array(features.dropna(subset=["outcome"]).agg(*products).first())
    prior = PRIOR_PASSENGERS / level * np.eye(len(DEMAND_FEATURES))
    return np.linalg.solve(sums[:, :-1] + prior, sums[:, -1] + prior @ NAIVE_WEIGHTS)


def predict_demand(history: DataFrame, target_month: int) -> DataFrame:
    """Predict each stop's demand in ``target_month``, training on ``history``, which must end before it."""
    levels = materialize(compute_seasonal_levels(history))
    recent_levels = levels.filter(F.col("month") >= target_month - LOOKBACK_MONTHS)
    level = recent_levels.agg(F.median("level")).first()[0] or 1.0
    features = materialize(build_demand_features(history, levels))
    weights = (level * fit_demand_model(features, level)).tolist()
    predicted = sum(
        weight * F.col(name) for weight, name in zip(weights, DEMAND_FEATURES)
    )
    return features.filter(F.col("month") == target_month).select(
        "stops_id",
        F.round(F.greatest(predicted, F.lit(0.0)), 2).alias("predicted_demand"),
    )


def backtest_demand(ridership: DataFrame) -> DataFrame:
    """Hold out the latest month and predict it for stops that were active in the previous month."""
    month = F.col("month")
    monthly_ridership = materialize(
        get_latest_ridership(
            prepare_keyed_ridership(ridership.filter(is_month("use_ym")))
        ).select(
            "stops_id", "rte_no", month_number("use_ym").alias("month"), "passengers"
        )
    )
    holdout_month = monthly_ridership.agg(F.max(month)).first()[0] or 0
    actuals = (
        monthly_ridership.filter(month >= holdout_month - 1)
        .groupBy("stops_id")
        .agg(
            F.sum(F.when(month < holdout_month, F.col("passengers"))).alias(
                "previous_demand"
            ),
            F.sum(F.when(month == holdout_month, F.col("passengers"))).alias(
                "actual_demand"
            ),
        )
    )
    return actuals.join(
        predict_demand(monthly_ridership.filter(month < holdout_month), holdout_month),
        "stops_id",
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual demand per stop for the latest month, training on earlier months.

    Only the latest version of each ridership record is used.
    """
    return backtest_demand(read_table(spark, data_dir, "ridership"))


def predict_population(history: DataFrame, target_date: datetime.date) -> DataFrame:
    """Predict each zone's hourly population on ``target_date`` from readings summed by zone, day and hour.

    The prediction is the hour's median on days of the same type (weekday or weekend), shrunk towards
    its median across all days. Medians are robust to bad totals and are computed over one value per day.
    Hours with no history fall back to the zone mean.
    """
    mean_population = safe_ratio("people", "readings")
    day_type_pop = F.when(
        is_weekend("reading_date") == is_weekend(F.lit(target_date)), mean_population
    )
    weighted_sum = (
        F.coalesce(F.median(day_type_pop), F.lit(0.0)) * F.count(day_type_pop)
        + F.median(mean_population) * PRIOR_DAYS
    )
    hourly_profiles = history.groupBy("adstrd_code_se", "hour_of_day").agg(
        (weighted_sum / (F.count(day_type_pop) + PRIOR_DAYS)).alias("expected")
    )
    return (
        history.groupBy("adstrd_code_se")
        .agg(safe_ratio(F.sum("people"), F.sum("readings")).alias("zone_mean"))
        .withColumn("hour_of_day", F.explode(F.lit(list(HOURS))))
        .join(hourly_profiles, ["adstrd_code_se", "hour_of_day"], "left")
        .withColumn("predicted_population", F.coalesce("expected", "zone_mean"))
        .drop("expected")
    )


def backtest_population(population: DataFrame) -> DataFrame:
    """Hold out the latest day and predict it for zones that have earlier readings."""
    reading_date = F.col("reading_date")
    key_columns = ["adstrd_code_se", "hour_of_day"]
    totals = materialize(
        dated_readings(population.filter("tot_lvpop_co >= 0"))
        .groupBy(*key_columns, reading_date)
        .agg(F.sum("tot_lvpop_co").alias("people"), F.count("*").alias("readings"))
    )
    holdout_date = totals.agg(F.max(reading_date)).first()[0] or datetime.date.max
    actuals = totals.filter(reading_date == holdout_date).select(
        *key_columns, safe_ratio("people", "readings").alias("actual_population")
    )
    return (
        predict_population(totals.filter(reading_date < holdout_date), holdout_date)
        .join(actuals, key_columns, "left")
        .select(*key_columns, "zone_mean", "actual_population", "predicted_population")
    )


def population_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual hourly population per zone for the latest day, training on earlier days.

    Use :func:`predict_population` to forecast any other date.
    """
    return backtest_population(read_table(spark, data_dir, "living_population"))
