"""Column expressions derived from a single weather document or observation."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailway.functions.clock import SECONDS_PER_HOUR, UTC, to_local_time

# Maps the primary condition to a weather category by exact match. All other conditions get the default.
CATEGORIES = {
    "Clear": "Clair",
    "Clouds": "Nuageux",
    "Rain": "Pluvieux",
    "Drizzle": "Pluvieux",
}
DEFAULT_CATEGORY = "Orageux"
ALL_CATEGORIES = [*dict.fromkeys(CATEGORIES.values()), DEFAULT_CATEGORY]

WET_CONDITIONS = ["Rain", "Drizzle"]


def has_content() -> Column:
    """Check whether ``body`` contains any non-whitespace character."""
    return F.col("body").rlike(r"\S")


def body_length() -> Column:
    """Return the length of ``body`` in code points."""
    return F.length("body").cast("long")


def weather_category() -> Column:
    """Map ``condition`` to its category. Snow, mist and null all fall back to the default."""
    labels = F.map_from_arrays(
        F.lit(list(CATEGORIES)), F.lit(list(CATEGORIES.values()))
    )
    return F.coalesce(
        F.try_element_at(labels, F.col("condition")), F.lit(DEFAULT_CATEGORY)
    )


def is_wet() -> Column:
    """Check whether ``condition`` is rain or drizzle. Never returns null."""
    return F.coalesce(F.col("condition").isin(WET_CONDITIONS), F.lit(False))


def precipitation() -> Column:
    """Return 'rain', 'snow', 'storm' or 'none'. Unlike the category, this distinguishes snow from mist and null."""
    condition = F.col("condition")
    return (
        F.when(is_wet(), "rain")
        .when(condition == "Snow", "snow")
        .when(condition == "Thunderstorm", "storm")
        .otherwise("none")
    )


def wind_class() -> Column:
    """Bucket the wind speed (m/s) as light, moderate or strong. Returns null if the speed is null."""
    speed = F.col("wind_speed")
    return F.when(speed < 5, "<5").when(speed < 10, "5-10").when(speed >= 10, ">=10")


def observed_hour(time_zone: str = UTC) -> Column:
    """Return the observation's wall-clock time in ``time_zone`` as an epoch hour."""
    return F.floor(
        F.unix_timestamp(to_local_time("timestamp", time_zone)) / SECONDS_PER_HOUR
    )


def observed_date() -> Column:
    """Return the UTC date of the observation."""
    return to_local_time("timestamp").cast("date")


def is_late(grace_period: timedelta = timedelta(hours=1)) -> Column:
    """Check whether the file landed more than ``grace_period`` after its observation. False if either time is null."""
    return F.coalesce(
        F.col("landed_at") > to_local_time("timestamp") + F.lit(grace_period),
        F.lit(False),
    )
