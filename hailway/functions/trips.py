"""Column expressions derived from a single trip record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailway.functions.clock import epoch_hour, epoch_second
from hailway.schemas import DROPOFF, PICKUP

KM_PER_MILE = 1.609

# In miles. Longer distances are treated as meter errors.
MAX_TRIP_DISTANCE = 200

# Labels for the meter's payment codes.
PAYMENT_LABELS = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
OTHER_PAYMENT = "Other/Unknown"
CARD_PAYMENT = 1

# A tip above this percentage of the fare counts as generous.
GENEROUS_TIP_PERCENT = 15


def pickup_hour() -> Column:
    """Return the wall-clock pickup time as an epoch hour."""
    return epoch_hour(PICKUP)


def pickup_date() -> Column:
    """Return the local pickup date."""
    return F.col(PICKUP).cast("date")


def duration_seconds() -> Column:
    """Return dropoff minus pickup in wall-clock time, each floored to seconds. Can be negative."""
    return epoch_second(DROPOFF) - epoch_second(PICKUP)


def duration_minutes() -> Column:
    """Return ``duration_seconds`` converted to minutes."""
    return duration_seconds() / 60


def distance_km() -> Column:
    """Convert the metered distance from miles to kilometres."""
    return F.col("trip_distance") * KM_PER_MILE


def distance_class() -> Column:
    """Bucket the distance as short, medium or long. Negative distances count as short and nulls as long."""
    km = distance_km()
    return F.when(km <= 2, "0-2 km").when(km <= 5, "2-5 km").otherwise(">5 km")


def tip_percentage() -> Column:
    """Return the tip as a percentage of the fare: 0 if the fare is null or not positive, else null for a null tip."""
    fare = F.col("fare_amount").cast("double")
    return F.when(fare > 0, F.col("tip_amount") / fare * 100).otherwise(0.0)


def payment_label() -> Column:
    """Map the payment code to its label, falling back to ``OTHER_PAYMENT`` for null and unmapped codes."""
    labels = F.map_from_arrays(
        F.lit(list(PAYMENT_LABELS)), F.lit(list(PAYMENT_LABELS.values()))
    )
    return F.coalesce(
        F.try_element_at(labels, F.col("payment_type")), F.lit(OTHER_PAYMENT)
    )


def has_card_tip() -> Column:
    """Check for a card payment with a positive fare and a non-null tip. Cash tips are never recorded."""
    paid_by_card = F.col("payment_type") == CARD_PAYMENT
    return paid_by_card & (F.col("fare_amount") > 0) & F.isnotnull("tip_amount")


def has_valid_distance() -> Column:
    """Check whether the metered distance is positive and at most ``MAX_TRIP_DISTANCE``."""
    return (F.col("trip_distance") > 0) & (F.col("trip_distance") <= MAX_TRIP_DISTANCE)


def has_route() -> Column:
    """Check whether the pickup and dropoff zone ids are both non-null."""
    return F.isnotnull("pulocationid") & F.isnotnull("dolocationid")
