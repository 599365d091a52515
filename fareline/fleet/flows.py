"""Origin-destination flows between planning zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from fareline.functions.geo import dropoff_point, pickup_point
from fareline.functions.money import revenue
from fareline.operators.zone_lookup import ZoneIndex


def aggregate_zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by pickup and dropoff zone. Invalid or unmatched points get a null zone."""
    index = ZoneIndex.build(zones)
    with_zones = index.locate(
        index.locate(trips, pickup_point(), "pickup_zone_id"),
        dropoff_point(),
        "dropoff_zone_id",
    )
    by_zone_pair = with_zones.groupBy("pickup_zone_id", "dropoff_zone_id")
    return by_zone_pair.agg(count("*").alias("trips"), revenue().alias("revenue"))
