"""Estimate the causal effect of bad weather on trip counts and revenue.

Hours are stratified by 12-hour shift: bad-weather hours are compared only with fair-weather hours of the same
shift. This controls for season, holidays and the number of taxis on the road. To adjust for time of day, each
hour is measured against the citywide baseline for that hour of the week. Shifts are pooled with the
Mantel-Haenszel rate ratio, and its variance treats each shift as one independent observation.

The estimate assumes no other confounders within a shift. Trips that rain only displaces within a shift are
attributed to the weather, as is the effect of cabs that stop early because of it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailway.functions.clock import CITY_TIME_ZONE, HOURS_PER_WEEK, hour_of_week
from hailway.functions.weather import precipitation
from hailway.models.factors import fit_factors_to_convergence
from hailway.plans.facts import with_pickup_zone
from hailway.plans.pairs import aggregate_trips_by_hour
from hailway.plans.weather import local_hourly_weather
from hailway.session import materialize

SHIFT_HOURS, FIRST_SHIFT_STARTS = 12, 5

# Maps each reported bad-weather category to the precipitation types it covers.
BAD_WEATHER = {
    "rain": ["rain"],
    "snow": ["snow"],
    "storm": ["storm"],
    "any": ["rain", "snow", "storm"],
}

_Z_95 = 1.96


def weather_effect(
    trips: DataFrame,
    zones: DataFrame,
    weather: DataFrame,
    time_zone: str = CITY_TIME_ZONE,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Estimate the effect per area (city or borough), bad-weather category and measure (trips or revenue).

    ``observed`` is the measure's total in bad-weather hours and ``ratio`` is the rate ratio against fair weather.
    ``effect`` is ``observed`` minus the fair-weather counterfactual, negative for a loss, with a 95% confidence
    interval from ``effect_low`` to ``effect_high``. ``shifts`` counts the shifts with both bad and fair hours; if
    there are none, the estimates are null. The interval needs two such shifts and more than a week of weather data.

    The baseline fit stops when the L1 change in fitted counts is at most ``tolerance`` times the total trips.
    """
    counts = materialize(
        aggregate_trips_by_hour(
            with_pickup_zone(trips, zones, "borough"), "borough", amount="total_amount"
        )
    )
    hours = materialize(
        _with_weekly_seasonality(
            local_hourly_weather(weather, time_zone), counts, tolerance
        )
    )
    group_keys = ["scope", "borough", "weather", "measure"]
    baseline_bad = F.col("usual_bad")
    baseline_fair = F.col("usual_fair")
    terms = _shift_totals(counts, hours).withColumns(
        {
            "gain": F.zeroifnull(
                F.try_divide(F.col("bad") * baseline_fair, baseline_bad + baseline_fair)
            ),
            "base": F.zeroifnull(
                F.try_divide(F.col("fair") * baseline_bad, baseline_bad + baseline_fair)
            ),
        }
    )
    numerator = F.col("gain")
    denominator = F.col("base")
    ratio = F.col("ratio")
    num_shifts = F.col("shifts")
    window = Window.partitionBy(group_keys)
    pooled = (
        terms.withColumn(
            "ratio",
            F.try_divide(
                F.sum(numerator).over(window), F.sum(denominator).over(window)
            ),
        )
        .groupBy(*group_keys, "ratio")
        .agg(
            F.count_if((baseline_bad > 0) & (baseline_fair > 0)).alias("shifts"),
            F.sum("bad").alias("observed"),
            F.try_divide(
                F.sqrt(F.sum((numerator - ratio * denominator) ** 2)),
                F.abs(F.sum(numerator)),
            ).alias("log_error"),
        )
    )
    # Fitting weekly seasonality uses one degree of freedom per hour of the week, which understates the error.
    residual_dof_fraction = F.lit(1 - HOURS_PER_WEEK / max(hours.count(), 1))
    log_std_error = (
        F.col("log_error")
        * F.sqrt(num_shifts / (num_shifts - 1))
        / residual_dof_fraction
    )
    error_factor = F.when(
        (num_shifts > 1) & (residual_dof_fraction > 0), F.exp(log_std_error * _Z_95)
    )
    observed = F.col("observed")
    counterfactual = F.when(ratio > 0, observed / ratio)
    return pooled.select(
        *group_keys,
        "shifts",
        "observed",
        "ratio",
        (observed - counterfactual).alias("effect"),
        (observed - counterfactual * error_factor).alias("effect_low"),
        (observed - counterfactual / error_factor).alias("effect_high"),
    )


def _with_weekly_seasonality(
    hourly_weather: DataFrame, counts: DataFrame, tolerance: float
) -> DataFrame:
    """Return each observed hour's ``shift``, precipitation type (``sky``) and hour-of-week baseline (``usual``).

    Seasonality is fitted jointly with the shift and weather factors. A simple mean per hour of the week would be
    confounded by the shifts and weather that happened to fall on that hour.
    """
    cells = hourly_weather.join(
        counts.groupBy("hour").agg(F.sum("trips").alias("trips")), "hour", "left"
    ).select(
        "hour",
        "trips",
        precipitation().alias("sky"),
        F.floor((F.col("hour") - FIRST_SHIFT_STARTS) / SHIFT_HOURS).alias("shift"),
        hour_of_week("hour").alias("slot"),
    )
    factors = {"usual": "slot", "by_shift": "shift", "by_sky": "sky"}
    return fit_factors_to_convergence(cells, factors, tolerance).select(
        "hour", "shift", "sky", "usual"
    )


def _shift_totals(counts: DataFrame, hours: DataFrame) -> DataFrame:
    """Sum each measure and the baseline per shift, separately for ``bad`` and ``fair`` hours."""
    precipitation_type = F.col("sky")
    is_fair = precipitation_type == "none"
    weather_categories = F.map_from_arrays(
        F.lit(list(BAD_WEATHER)), F.lit(list(BAD_WEATHER.values()))
    )
    hours_by_category = hours.select(
        "*", F.explode(weather_categories).alias("weather", "skies")
    )
    comparison_hours = hours_by_category.filter(
        is_fair | F.array_contains("skies", precipitation_type)
    )

    def sum_by_weather(column: str, prefix: str = ""):
        return (
            F.zeroifnull(F.sum(F.when(~is_fair, F.col(column)))).alias(f"{prefix}bad"),
            F.zeroifnull(F.sum(F.when(is_fair, F.col(column)))).alias(f"{prefix}fair"),
        )

    areas = F.create_map(F.lit("borough"), "borough", F.lit("city"), F.lit(None))
    measures = F.create_map(F.lit("trips"), "trips", F.lit("revenue"), "amount_sum")
    totals = (
        counts.select(
            "hour",
            F.explode(areas).alias("scope", "borough"),
            measures.alias("measures"),
        )
        .select("*", F.explode("measures").alias("measure", "value"))
        .join(comparison_hours, "hour")
        .groupBy("scope", "borough", "weather", "measure", "shift")
        .agg(*sum_by_weather("value"))
    )
    return totals.join(
        comparison_hours.groupBy("weather", "shift").agg(
            *sum_by_weather("usual", "usual_")
        ),
        ["weather", "shift"],
    )
