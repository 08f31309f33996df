"""Output schemas and column order for each model. Dashboards depend on these names and types."""

from __future__ import annotations

from pyspark.sql.types import DataType, DecimalType, StructType

from ridemill.functions.amounts import CENTS
from ridemill.schemas import BIGINT, DOUBLE, TEXT, TIME, YELLOW, Service, build_schema

# Maps each trip charge column to the mart column that holds its sum.
REVENUE_SUMS = {
    "fare_amount": "revenue_monthly_fare",
    "extra": "revenue_month_extra",
    "mta_tax": "revenue_monthly_mta_tax",
    "tip_amount": "revenue_monthly_tip_amount",
    "tolls_amount": "revenue_monthly_tolls_amount",
    "ehail_fee": "revenue_monthly_ehail_fee",
    "improvement_surcharge": "revenue_monthly_improvement_surcharge",
    "total_amount": "revenue_monthly_total_amount",
}

STAGED_FHV_SCHEMA = build_schema(
    tripid=TEXT,
    dispatching_base_num=TEXT,
    pickup_locationid=BIGINT,
    dropoff_locationid=BIGINT,
    affiliated_base_number=TEXT,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    sr_flag=TEXT,
    sr_flag_description=TEXT,
)

_ZONE_FIELDS = {
    "pickup_locationid": BIGINT,
    "pickup_borough": TEXT,
    "pickup_zone": TEXT,
    "dropoff_locationid": BIGINT,
    "dropoff_borough": TEXT,
    "dropoff_zone": TEXT,
}

FHV_FACTS_SCHEMA = build_schema(
    tripid=TEXT,
    dispatching_base_num=TEXT,
    affiliated_base_number=TEXT,
    **_ZONE_FIELDS,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    sr_flag=TEXT,
    sr_flag_description=TEXT,
)


def staged_taxi_schema(
    service: Service, amount_type: DecimalType = CENTS
) -> StructType:
    """Return the staging schema for green or yellow trips; only the fee column's name differs."""
    return build_schema(
        tripid=TEXT,
        vendorid=BIGINT,
        ratecodeid=BIGINT,
        pickup_locationid=BIGINT,
        dropoff_locationid=BIGINT,
        **_trip_detail_fields(
            "airport_fee" if service == YELLOW else "ehail_fee", amount_type
        ),
    )


def taxi_facts_schema(amount_type: DecimalType = CENTS) -> StructType:
    """Return the schema of the trip fact table."""
    return build_schema(
        tripid=TEXT,
        vendorid=BIGINT,
        service_type=TEXT,
        ratecodeid=BIGINT,
        **_ZONE_FIELDS,
        **_trip_detail_fields("ehail_fee", amount_type),
    )


def revenue_mart_schema(amount_type: DecimalType = CENTS) -> StructType:
    """Return the schema of the monthly revenue mart."""
    return build_schema(
        revenue_zone=TEXT,
        revenue_month=TIME,
        service_type=TEXT,
        **dict.fromkeys(REVENUE_SUMS.values(), DecimalType(38, amount_type.scale)),
        total_monthly_trips=BIGINT,
        avg_monthly_passenger_count=DOUBLE,
        avg_monthly_trip_distance=DOUBLE,
    )


def _trip_detail_fields(
    fee_column: str, amount_type: DecimalType
) -> dict[str, DataType]:
    return {
        "pickup_datetime": TIME,
        "dropoff_datetime": TIME,
        "store_and_fwd_flag": TEXT,
        "passenger_count": BIGINT,
        "trip_distance": amount_type,
        "trip_type": BIGINT,
        "fare_amount": amount_type,
        "extra": amount_type,
        "mta_tax": amount_type,
        "tip_amount": amount_type,
        "tolls_amount": amount_type,
        fee_column: amount_type,
        "improvement_surcharge": amount_type,
        "total_amount": amount_type,
        "payment_type": BIGINT,
        "payment_type_description": TEXT,
    }
