"""Helpers for inspecting the shuffles in a job's writes."""

import re
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter

from tests.support.compare import get_physical_plan


def get_shuffle_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@contextmanager
def shuffles_of_writes():
    """Capture the shuffle columns of every Parquet write in the block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_shuffles_and_write(writer, *args, **kwargs):
        shuffles.extend(get_shuffle_columns(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_shuffles_and_write):
        yield shuffles
