"""Spark SQL definitions of the view models, since a catalog can only store a view as SQL text.

They return the same rows as ``staging`` and ``zones`` and share their schemas, labels and patterns.
The tests check that the SQL and DataFrame implementations match.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from ridemill.functions.amounts import CENTS, amount_expression
from ridemill.functions.codes import (
    NULL_KEY_PLACEHOLDER,
    PAYMENT_TYPES,
    UNLISTED_PAYMENT_TYPE,
)
from ridemill.functions.text import DECIMAL_NUMBER
from ridemill.plans import layouts
from ridemill.plans.staging import STREET_HAIL, get_staging_renames
from ridemill.schemas import FHV, GREEN, YELLOW, ZONE_SCHEMA, Service
from ridemill.sources.catalog import Catalog

_PAYMENT_LABELS = " ".join(
    f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_TYPES.items()
)

_DERIVED_COLUMNS = {
    "payment_type": "coalesce(payment_type, 0)",
    "payment_type_description": (
        f"CASE payment_type {_PAYMENT_LABELS} ELSE '{UNLISTED_PAYMENT_TYPE}' END"
    ),
    "sr_flag_description": (
        f"if(trim(sr_flag) RLIKE r'{DECIMAL_NUMBER}' AND try_cast(sr_flag AS DECIMAL(38)) = 1,"
        " 'Shared', 'Non-Shared')"
    ),
}


def build_view_queries(source: Catalog) -> dict[str, str]:
    """Build the query for each view model over a catalog's source tables."""
    zones_sql = _typed_source_sql(source, "zone_lookup", ZONE_SCHEMA)
    return {
        "stg_green": _staging_sql(source, GREEN, layouts.staged_taxi_schema(GREEN)),
        "stg_yellow": _staging_sql(source, YELLOW, layouts.staged_taxi_schema(YELLOW)),
        "stg_fhv": _staging_sql(source, FHV, layouts.STAGED_FHV_SCHEMA),
        "dim_zones": (
            "SELECT locationid, borough, zone,"
            f" replace(service_zone, 'Boro', 'Green') AS service_zone FROM {zones_sql}"
        ),
    }


def _staging_sql(source: Catalog, service: Service, staged_schema: StructType) -> str:
    """Build the staging query for a service.

    Deduplication uses ``min`` rather than a window rank, so counting the view shuffles only keys.
    """
    id_columns = service.provider, service.pickup
    id_parts = (
        f"coalesce(string({name}), '{NULL_KEY_PLACEHOLDER}')" for name in id_columns
    )
    amount_columns = (field.name for field in staged_schema if field.dataType == CENTS)
    expressions = {
        "tripid": f"md5(concat_ws('-', {', '.join(id_parts)}))",
        "trip_type": (
            "trip_type" if "trip_type" in service.schema.names else f"{STREET_HAIL}L"
        ),
        **{staged: raw for raw, staged in get_staging_renames(service).items()},
        **{name: amount_expression(name) for name in amount_columns},
        **_DERIVED_COLUMNS,
    }
    select_list = ", ".join(
        f"{expressions.get(name, name)} AS {name}" for name in staged_schema.names
    )
    group_keys = ", ".join(service.business_key)
    non_key_columns = [
        name for name in service.schema.names if name not in service.business_key
    ]
    nulls_last_fields = ", ".join(
        f"{name} IS NULL AS no_{name}, {name}" for name in non_key_columns
    )
    return f"""
        SELECT {select_list}
        FROM (
            SELECT {group_keys}, {", ".join(f"kept.{name} AS {name}" for name in non_key_columns)}
            FROM (
                SELECT {group_keys}, min(struct({nulls_last_fields})) AS kept
                FROM {_typed_source_sql(source, service.table, service.schema)}
                WHERE {service.provider} IS NOT NULL
                GROUP BY {group_keys}
            )
        )
    """


def _typed_source_sql(source: Catalog, table_name: str, schema: StructType) -> str:
    """Build a subquery that casts a source table to the declared schema."""
    casts = (
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    )
    return f"(SELECT {', '.join(casts)} FROM {source.identifier(table_name)})"
