"""Row-level validation of raw taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.codes import PAYMENT_TYPES
from ridemill.operators.joins import join_dimension_by_role
from ridemill.plans.zones import RAW_ZONE_ROLES
from ridemill.sources.warehouse import Warehouse, register_view

# Maps each quarantine reason to the SQL predicate that triggers it, in reporting order.
QUARANTINE_RULES = {
    "null_key": "vendorid IS NULL OR pickup_datetime IS NULL",
    "bad_dropoff_time": "dropoff_datetime IS NULL OR dropoff_datetime < pickup_datetime",
    "unlisted_pickup_zone": "pickup_listed IS NULL",
    "unlisted_dropoff_zone": "dropoff_listed IS NULL",
    "bad_payment_type": f"payment_type NOT IN {tuple(PAYMENT_TYPES)}",
    "negative_total": "total_amount < 0",
}


def with_quarantine_reasons(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``reasons`` array listing the validation rules each row fails."""
    zone_lookup = zones.select("locationid", F.lit(True).alias("listed"))
    violations = F.array(
        *(
            F.when(F.expr(condition), reason)
            for reason, condition in QUARANTINE_RULES.items()
        )
    )
    trips_with_zones = join_dimension_by_role(
        raw_trips, zone_lookup, "locationid", RAW_ZONE_ROLES, "left"
    )
    return trips_with_zones.select(
        *raw_trips.columns, F.array_compact(violations).alias("reasons")
    )


def validate_and_publish_trips(
    raw_trips: DataFrame, zones: DataFrame, output: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Validate trips, then publish and return the ``clean_trips`` and ``quarantined_trips`` views.

    Both keep all input columns. They are partitions of a single write, so the input is scanned
    once and every row ends up in exactly one of them.
    """
    status = F.when(F.size("reasons") == 0, "clean").otherwise("quarantined")
    validated = with_quarantine_reasons(raw_trips, zones).withColumn("verdict", status)
    writer = validated.write.partitionBy("verdict").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(output.path("validated_trips"), mode="overwrite")
    stored = output.read("validated_trips", validated.schema)
    clean = stored.filter("verdict = 'clean'").drop("verdict", "reasons")
    quarantined = stored.filter("verdict = 'quarantined'").drop("verdict")
    return register_view("clean_trips", clean), register_view(
        "quarantined_trips", quarantined
    )
