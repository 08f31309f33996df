"""Run vectorised Python functions on text inside Spark tasks, in chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import ridemill
from ridemill.functions import ColumnOrName
from ridemill.llm.arrays import get_string_buffers
from ridemill.llm.documents import sanitize_text
from ridemill.storage import get_fs_and_path, qualify_path, new_scratch_path

BATCH_BYTES = 8 << 20
CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 1 << 13

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to the session's Python workers and limit the Arrow batch size.

    Each batch is held in both JVM and Python memory, and Spark's default size is large for text
    data. An explicitly configured batch size is left unchanged.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    package_dir = Path(ridemill.__file__).parent
    if package_dir.is_dir() and spark.sparkContext not in _contexts_with_library:
        spark.sparkContext.addPyFile(_zip_to_shared_folder(spark, package_dir))
        _contexts_with_library.add(spark.sparkContext)


def iter_row_slices(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of whole rows, split on reaching ``target_size`` elements or ``CHUNK_ROWS``."""
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + target_size)),
            start + CHUNK_ROWS,
            num_rows,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, each exceeding ``CHUNK_BYTES`` by at most one text."""
    return (
        texts[row_slice]
        for row_slice in iter_row_slices(get_string_buffers(texts)[1], CHUNK_BYTES)
    )


def map_texts(
    text_col: ColumnOrName, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF, treating nulls as empty strings.

    Memory use scales with chunk size rather than partition size. The UDF is marked nondeterministic
    only to stop the optimizer from duplicating it in every expression that uses its result.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_chunks(texts))
        # Workers are reused across tasks, so release memory that the next stage may need.
        pa.default_memory_pool().release_unused()

    prepare_workers(SparkSession.active())
    return F.arrow_udf(apply, result_type).asNondeterministic()(sanitize_text(text_col))


def _zip_to_shared_folder(spark: SparkSession, package_dir: Path) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = qualify_path(spark, f"{new_scratch_path(spark, 'library')}.zip")
    file_system, hadoop_path = get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(buffer.getvalue())
    return path
