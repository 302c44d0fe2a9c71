"""The trip fact table: every trip record, enriched with its pickup zone and derived columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailway.functions.clock import weekday_name
from hailway.functions.trips import (
    distance_class,
    duration_minutes,
    payment_label,
    tip_percentage,
)
from hailway.operators.joins import lookup_join
from hailway.schemas import PICKUP, ZONE_ATTRIBUTE_COLUMNS


def with_pickup_zone(trips: DataFrame, zones: DataFrame, *attributes: str) -> DataFrame:
    """Add the given pickup zone attributes (all by default), or nulls if the zone is missing from the lookup."""
    return lookup_join(
        trips,
        zones.select("locationid", *(attributes or ZONE_ATTRIBUTE_COLUMNS)),
        {"locationid": "pulocationid"},
    )


def with_features(trips: DataFrame) -> DataFrame:
    """Add distance class, duration in minutes, tip percentage, pickup hour and weekday, and payment label."""
    return trips.withColumns(
        {
            "categorie_distance": distance_class(),
            "duree_trajet": duration_minutes(),
            "pourcentage_pourboire": tip_percentage(),
            "heure_prisencharge": F.hour(PICKUP),
            "jour_prisencharge": weekday_name(F.weekday(PICKUP)),
            "type_paiement": payment_label(),
        }
    )


def trip_facts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the trip fact table. No rows are filtered out: duplicates, reversals and outliers are all retained."""
    return with_features(with_pickup_zone(trips, zones))
