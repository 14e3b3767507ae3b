"""Month, day and hour keys: ``yyyyMM``, ``yyyyMMdd`` and ``HH``, in local time."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgap.functions import ColumnOrName, as_column

UNKNOWN_PERIOD = "unknown"


def is_month(key: ColumnOrName) -> Column:
    """Return true for a valid ``yyyyMM`` key and false otherwise, including for null."""
    key = as_column(key)
    return key.isNotNull() & key.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z")


def month_number(key: ColumnOrName) -> Column:
    """Convert a ``yyyyMM`` key to a sequential month index from year 0, or null if malformed."""
    year = F.substring(key, 1, 4).try_cast("int")
    month = F.substring(key, 5, 2).try_cast("int")
    return F.when(is_month(key), year * 12 + month - 1)


def parse_day(key: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` key as a date, returning null if invalid."""
    iso_date = F.concat_ws(
        "-", F.substring(key, 1, 4), F.substring(key, 5, 2), F.substring(key, 7, 2)
    )
    return F.when(as_column(key).rlike(r"^[0-9]{8}\z"), iso_date.try_cast("date"))


def parse_hour(key: ColumnOrName) -> Column:
    """Parse an ``HH`` key (00 to 23) as an integer, returning null if invalid."""
    key = as_column(key)
    return F.when(key.rlike(r"^([01][0-9]|2[0-3])\z"), key.try_cast("int"))


def is_weekend(day: ColumnOrName) -> Column:
    return F.weekday(day) >= 5


def month_partition(key: ColumnOrName) -> Column:
    """Return the partition value for a month key. Malformed keys map to ``UNKNOWN_PERIOD``."""
    return F.when(is_month(key), as_column(key)).otherwise(UNKNOWN_PERIOD)


def day_partition(key: ColumnOrName) -> Column:
    """Return the partition value for a day key. Malformed keys map to ``UNKNOWN_PERIOD``."""
    return F.when(parse_day(key).isNotNull(), as_column(key)).otherwise(UNKNOWN_PERIOD)


def dated_readings(population: DataFrame) -> DataFrame:
    """Return the readings with a non-null zone and total and a valid ``reading_date`` and ``hour_of_day``."""
    return population.select(
        "adstrd_code_se",
        parse_day("stdr_de_id").alias("reading_date"),
        parse_hour("tmzon_pd_se").alias("hour_of_day"),
        "tot_lvpop_co",
    ).dropna()


def month_keys(spark: SparkSession, year: int) -> DataFrame:
    """Generate one ``period_key`` row for each month of ``year``."""
    months = spark.range(1, 13, numPartitions=1)
    return months.select(
        F.format_string("%04d%02d", F.lit(year), "id").alias("period_key")
    )


def day_keys(
    spark: SparkSession, start_date: datetime.date, num_days: int
) -> DataFrame:
    """Generate ``period_key`` rows for ``num_days`` consecutive days from ``start_date``."""
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    key = F.date_format(day, "yyyyMMdd")
    return spark.range(0, num_days, numPartitions=1).select(key.alias("period_key"))
