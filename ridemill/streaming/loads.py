"""Exactly-once streaming file ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridemill.operators.unions import union_by_name
from ridemill.quality.csv_audit import load_checked_lines, read_quarantined_lines
from ridemill.schemas import TAXIS, TEXT, TIME, Service, build_schema
from ridemill.sources.csv_files import numbered, placed
from ridemill.sources.csv_lines import filter_data_lines, extract_relative_path
from ridemill.sources.lake import Lake
from ridemill.sources.parquet_files import read_if_present
from ridemill.sources.stage import Stage, create_file_stream_reader
from ridemill.sources.warehouse import Warehouse
from ridemill.streaming.control import start


def start_table_load(
    warehouse: Warehouse, stage: Stage, service: Service, every: str | None = None
) -> list[StreamingQuery]:
    """Append each staged file to the service's table exactly once, even if it is redelivered.

    The checkpoint tracks which files have been loaded, and the table's commit log hides output
    from incomplete batches.
    """
    warehouse.claim(service.table, "stream")
    writer = (
        stage.stream(service).writeStream.partitionBy("file_month").format("parquet")
    )
    writer = writer.option("path", warehouse.path(service.table))
    return [start(writer, warehouse.root, service.table, every)]


def start_csv_ingest(
    lake: Lake,
    raw_root: str,
    services: Sequence[Service] = TAXIS,
    every: str | None = None,
    max_batch_bytes: int | None = None,
) -> list[StreamingQuery]:
    """Append incoming CSV exports to the lake and quarantine invalid lines.

    Gzip files are not splittable, so lines are rebalanced across partitions before parsing.
    """

    def start_service_ingest(service: Service) -> StreamingQuery:
        def load_batch(batch: DataFrame, batch_id: int) -> None:
            lines = _extract_data_lines(batch, service).hint("rebalance")
            load_checked_lines(lines, service, lake, batch_id)

        reader = create_file_stream_reader(lake.spark, max_batch_bytes)
        raw_stream = placed(
            reader.text(f"{raw_root}/{service.name}/*/*", recursiveFileLookup=True)
        )
        return start(
            raw_stream.writeStream.foreachBatch(load_batch),
            lake.root,
            service.name,
            every,
        )

    for service in services:
        lake.claim(service, "stream")
    return [start_service_ingest(service) for service in services]


def summarize_ingested_files(
    lake: Lake, services: Sequence[Service] = TAXIS
) -> DataFrame:
    """Return loaded and quarantined row counts and the latest loaded pickup for each CSV file."""
    loaded_dfs = (
        read_if_present(
            lake.spark,
            lake.path(service),
            build_schema(file_path=TEXT, **{service.pickup: TIME}),
        ).toDF("file_path", "pickup")
        for service in services
    )
    return (
        union_by_name([*loaded_dfs, read_quarantined_lines(lake, services)])
        .groupBy("file_path")
        .agg(
            F.count_if(F.isnull("reason")).alias("loaded_rows"),
            F.count("reason").alias("quarantined_rows"),
            F.max("pickup").alias("last_pickup"),
        )
    )


def _extract_data_lines(batch: DataFrame, service: Service) -> DataFrame:
    """Return a batch's data lines, normalizing paths to ``raw/<service>/<YYYY>/<MM>/<name>``."""
    export_path = F.substring_index(extract_relative_path("file_path", service), "/", 3)
    # A plus sign is literal in a URI path, so escape it to stop it being decoded as a space.
    decoded_path = F.url_decode(F.replace(export_path, F.lit("+"), F.lit("%2B")))
    return filter_data_lines(numbered(batch)).select(
        F.concat(F.lit(f"raw/{service.name}/"), decoded_path).alias("file_path"),
        "line_text",
    )
