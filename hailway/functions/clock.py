"""Wall-clock arithmetic that is independent of the session time zone.

``date_trunc`` and ``timestampdiff`` convert a TIMESTAMP_NTZ through the session time zone, which shifts times near
a DST transition. This module instead represents wall-clock times as whole seconds or hours since 1970-01-01 00:00
local time. These integers are also the cheapest grouping and join keys.
"""

from datetime import date, datetime, time, timedelta
from itertools import pairwise
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
CITY_TIME_ZONE = "America/New_York"

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

# Weekday labels used in the fact table, starting with Monday.
WEEKDAY_NAMES = [
    "Lundi",
    "Mardi",
    "Mercredi",
    "Jeudi",
    "Vendredi",
    "Samedi",
    "Dimanche",
]

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_second(column: str) -> Column:
    """Convert the wall-clock time in ``column`` to epoch seconds, rounded down."""
    # unix_timestamp truncates towards zero, so it rounds up for times before 1970.
    return F.expr(f"""IF({column} >= {_EPOCH}, unix_timestamp({column}),
               unix_date(CAST({column} AS DATE)) * 86400L
               + hour({column}) * 3600 + minute({column}) * 60 + second({column}))""")


def epoch_hour(column: str) -> Column:
    """Convert the wall-clock time in ``column`` to epoch hours, rounded down."""
    return F.floor(epoch_second(column) / SECONDS_PER_HOUR)


def hour_start(hour: Column | str) -> Column:
    """Return the wall-clock start time of an epoch hour."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 HOUR") * (
        F.col(hour) if isinstance(hour, str) else hour
    )


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a TIMESTAMP_NTZ literal, which allows predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def epoch_day(hour_col: str) -> Column:
    """Convert an epoch hour to its epoch day."""
    return F.floor(F.col(hour_col) / HOURS_PER_DAY)


def hour_of_day(hour_col: str) -> Column:
    """Convert an epoch hour to the hour of day, 0 to 23."""
    return F.pmod(hour_col, F.lit(HOURS_PER_DAY)).cast("int")


def hour_of_week(hour_col: str) -> Column:
    """Convert an epoch hour to the hour of week, 0 (Monday 00:00) to 167. The epoch fell on a Thursday."""
    return F.pmod(F.col(hour_col) + 3 * HOURS_PER_DAY, F.lit(HOURS_PER_WEEK)).cast(
        "int"
    )


def to_local_time(instant: Column | str, time_zone: str = UTC) -> Column:
    """Convert a TIMESTAMP to wall-clock time (TIMESTAMP_NTZ) in ``time_zone``."""
    utc_time = F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(
        instant
    )
    return (
        utc_time
        if time_zone == UTC
        else F.convert_timezone(F.lit(UTC), F.lit(time_zone), utc_time)
    )


def to_utc_seconds(column: str, time_zone: str) -> Column:
    """Convert the wall-clock time in ``column`` from ``time_zone`` to an array of matching UTC epoch seconds.

    The array has two entries in a DST overlap (repeated hour) and is empty in a DST gap (skipped hour).
    """
    local_secs = epoch_second(column)

    def utc_offset(instant: Column) -> Column:
        return (
            F.unix_timestamp(to_local_time(F.timestamp_seconds(instant), time_zone))
            - instant
        )

    day_secs = HOURS_PER_DAY * SECONDS_PER_HOUR
    candidates = F.array_distinct(
        F.array(
            local_secs - utc_offset(local_secs - day_secs),
            local_secs - utc_offset(local_secs + day_secs),
        )
    )
    return F.filter(
        candidates, lambda instant: instant + utc_offset(instant) == local_secs
    )


def get_dst_transition_dates(time_zone: str, start: date, end: date) -> list[date]:
    """Return the dates whose end-of-day UTC offset differs from the previous day's."""
    tz = ZoneInfo(time_zone)
    day_ends = [
        datetime.combine(start + timedelta(days), time.max, tz)
        for days in range((end - start).days + 1)
    ]
    return [
        curr.date()
        for prev, curr in pairwise(day_ends)
        if curr.utcoffset() != prev.utcoffset()
    ]


def month_start(column: str) -> Column:
    """Truncate a wall-clock time to the first day of its month."""
    return F.trunc(F.col(column).cast("date"), "month")


def month_label(local_time: Column) -> Column:
    """Return a month partition value that sorts chronologically, such as '2026-01-01', or 'none' for null."""
    return F.coalesce(
        F.trunc(local_time.cast("date"), "month").cast("string"), F.lit("none")
    )


def weekday_name(weekday: Column) -> Column:
    """Return the label for a weekday index, 0 (Monday) to 6."""
    return F.get(F.lit(WEEKDAY_NAMES), weekday)


def is_holiday(day: Column) -> Column:
    """Check whether a date is a major holiday: New Year's Day, Independence Day, Thanksgiving or Christmas."""
    is_fourth_thursday = (F.weekday(day) == 3) & F.dayofmonth(day).between(22, 28)
    month_and_day = F.month(day) * 100 + F.dayofmonth(day)
    return month_and_day.isin(101, 704, 1225) | (
        (F.month(day) == 11) & is_fourth_thursday
    )
