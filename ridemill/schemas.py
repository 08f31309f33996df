"""Definitions of the four ride services and the schemas of all source tables.

Readers and writers share these definitions to prevent schema drift. All timestamps are
wall-clock times without a time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(*fields: StructField, **column_types: DataType) -> StructType:
    """Build a schema from existing fields followed by nullable ``name=type`` columns."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in column_types.items())]
    )


@dataclass(frozen=True)
class Service:
    """A ride service type and the schema of its monthly files.

    ``provider`` is the column that identifies who reported a trip. Together with the pickup time
    it forms the trip's business key. ``other_names`` lists alternative file name prefixes.
    """

    name: str
    provider: str
    pickup: str
    dropoff: str
    schema: StructType
    other_names: tuple[str, ...] = ()

    @property
    def file_prefixes(self) -> tuple[str, ...]:
        """Accepted name prefixes for the service's monthly files."""
        return self.name, *self.other_names

    @property
    def table(self) -> str:
        """Name of the service's source table."""
        return f"{self.name}_trips"

    @property
    def label(self) -> str:
        """Service label used in the fact tables and the mart."""
        return self.name.title()

    @property
    def business_key(self) -> tuple[str, str]:
        """Key columns, timestamp first because Spark sorts fastest on a high-cardinality prefix."""
        return self.pickup, self.provider

    @property
    def table_schema(self) -> StructType:
        """The file schema plus ``file_month``, the month of each row's source file."""
        return build_schema(*self.schema, file_month=DATE)

    @property
    def csv_schema(self) -> StructType:
        """Schema of a CSV export, which never includes ``airport_fee``."""
        return build_schema(
            *(field for field in self.schema if field.name != "airport_fee")
        )


# Columns of the published monthly trip files, in file order.
YELLOW = Service(
    name="yellow",
    provider="vendorid",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    schema=build_schema(
        vendorid=BIGINT,
        tpep_pickup_datetime=TIME,
        tpep_dropoff_datetime=TIME,
        passenger_count=BIGINT,
        trip_distance=DOUBLE,
        ratecodeid=BIGINT,
        store_and_fwd_flag=TEXT,
        pulocationid=BIGINT,
        dolocationid=BIGINT,
        payment_type=BIGINT,
        fare_amount=DOUBLE,
        extra=DOUBLE,
        mta_tax=DOUBLE,
        tip_amount=DOUBLE,
        tolls_amount=DOUBLE,
        improvement_surcharge=DOUBLE,
        total_amount=DOUBLE,
        congestion_surcharge=DOUBLE,
        airport_fee=DOUBLE,
    ),
)

GREEN = Service(
    name="green",
    provider="vendorid",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    schema=build_schema(
        vendorid=BIGINT,
        lpep_pickup_datetime=TIME,
        lpep_dropoff_datetime=TIME,
        store_and_fwd_flag=TEXT,
        ratecodeid=BIGINT,
        pulocationid=BIGINT,
        dolocationid=BIGINT,
        passenger_count=BIGINT,
        trip_distance=DOUBLE,
        fare_amount=DOUBLE,
        extra=DOUBLE,
        mta_tax=DOUBLE,
        tip_amount=DOUBLE,
        tolls_amount=DOUBLE,
        ehail_fee=DOUBLE,
        improvement_surcharge=DOUBLE,
        total_amount=DOUBLE,
        payment_type=BIGINT,
        trip_type=BIGINT,
        congestion_surcharge=DOUBLE,
    ),
)

FHV = Service(
    name="fhv",
    provider="dispatching_base_num",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    schema=build_schema(
        dispatching_base_num=TEXT,
        pickup_datetime=TIME,
        dropoff_datetime=TIME,
        pulocationid=BIGINT,
        dolocationid=BIGINT,
        sr_flag=TEXT,
        affiliated_base_number=TEXT,
    ),
)

HVFHV = Service(
    name="hvfhv",
    provider="hvfhs_license_num",
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    schema=build_schema(
        hvfhs_license_num=TEXT,
        dispatching_base_num=TEXT,
        originating_base_num=TEXT,
        request_datetime=TIME,
        on_scene_datetime=TIME,
        pickup_datetime=TIME,
        dropoff_datetime=TIME,
        pulocationid=BIGINT,
        dolocationid=BIGINT,
        trip_miles=DOUBLE,
        trip_time=BIGINT,
        base_passenger_fare=DOUBLE,
        tolls=DOUBLE,
        bcf=DOUBLE,
        sales_tax=DOUBLE,
        congestion_surcharge=DOUBLE,
        airport_fee=DOUBLE,
        tips=DOUBLE,
        driver_pay=DOUBLE,
        shared_request_flag=TEXT,
        shared_match_flag=TEXT,
        access_a_ride_flag=TEXT,
        wav_request_flag=TEXT,
        wav_match_flag=TEXT,
    ),
    other_names=("fhvhv",),
)

TAXIS = (YELLOW, GREEN)
# The services that are loaded into the warehouse and deduplicated by business key.
KEYED_SERVICES = (YELLOW, GREEN, FHV)
ALL_SERVICES = (YELLOW, GREEN, FHV, HVFHV)

ZONE_SCHEMA = build_schema(
    locationid=BIGINT, borough=TEXT, zone=TEXT, service_zone=TEXT
)
TRIP_LINE_SCHEMA = build_schema(file_path=TEXT, line_no=BIGINT, line_text=TEXT)
ZONE_LINE_SCHEMA = build_schema(release_no=BIGINT, line_no=BIGINT, line_text=TEXT)
DELIVERY_SCHEMA = build_schema(
    delivery_id=BIGINT,
    service=TEXT,
    file_month=DATE,
    delivered_at=TIME,
    file_columns=ArrayType(build_schema(column_name=TEXT, column_type=TEXT)),
)
