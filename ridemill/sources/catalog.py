"""Access to a Spark catalog database, whose tables and views any session can read by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridemill import storage
from ridemill.functions import quoted

_SOURCE_VERSION_PROPERTY = "ridemill.built_from"


@dataclass(frozen=True)
class Catalog:
    """Wrapper for an existing ``database``. ``table_names`` overrides the default table names."""

    spark: SparkSession
    database: str
    table_names: Mapping[str, str] = field(default_factory=dict)

    def identifier(self, name: str) -> str:
        """Return the quoted, qualified SQL identifier of a table or view."""
        parts = [*self.database.split("."), self.table_names.get(name, name)]
        return ".".join(map(quoted, parts))

    def has(self, name: str) -> bool:
        """Return whether a table or view exists."""
        return self.spark.catalog.tableExists(self.identifier(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view as a DataFrame."""
        return self.spark.table(self.identifier(name))

    def fingerprint(self, names: Sequence[str], settings: str = "") -> str:
        """Return a digest that changes whenever the settings or any table's files change.

        Changes cannot be detected for a source with no storage location, such as a view, so it is
        always treated as changed.
        """
        locations = []
        for name in names:
            self.spark.catalog.refreshTable(self.identifier(name))
            locations.append(self._describe(name).get("Location"))
        return (
            storage.fingerprint(self.spark, locations, settings)
            if all(locations)
            else uuid4().hex
        )

    def built_from(self, name: str) -> str | None:
        """Return the source fingerprint recorded when the table was last replaced, if any."""
        if not self.has(name):
            return None
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.identifier(name)}"
        ).collect()
        return dict(properties).get(_SOURCE_VERSION_PROPERTY)

    def store_view(self, name: str, query: str) -> None:
        """Create or replace a persistent view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.identifier(name)} AS {query}")

    def replace(self, name: str, df: DataFrame, built_from: str) -> None:
        """Write a new table version under the database location, then point the table at it.

        Previous versions are retained so that in-flight queries finish on their original version.
        """
        database_location = self.spark.catalog.getDatabase(self.database).locationUri
        path = f"{database_location}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        df.write.parquet(path)
        self.point(name, path, df.schema)
        self._alter(
            name,
            f"SET TBLPROPERTIES ('{_SOURCE_VERSION_PROPERTY}' = {_quote_sql_string(built_from)})",
        )

    def point(
        self, name: str, path: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Register ``name`` as an external Parquet table at ``path``. No files are modified."""
        table = self.identifier(name)
        location = _quote_sql_string(storage.qualify_path(self.spark, path))
        if self.has(name):
            if self._describe(name)["Type"] != "EXTERNAL":
                raise storage.TableOwnershipError(f"{table} is not an external table")
            if (
                not partition_by
                and self.read(name).schema.simpleString() == schema.simpleString()
            ):
                self._alter(name, f"SET LOCATION {location}")
                return
            self.spark.sql(f"DROP TABLE {table}")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        table_definition = (
            f"({schema.toNullable().toDDL()}) USING parquet {partition_clause}"
        )
        self.spark.sql(f"CREATE TABLE {table} {table_definition} LOCATION {location}")
        if partition_by:
            self._alter(name, "RECOVER PARTITIONS")

    def _alter(self, name: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier(name)} {clause}")

    def _describe(self, name: str) -> dict[str, str]:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier(name)}"
        ).collect()
        return {row.col_name: row.data_type for row in details}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
