"""UDF extension point for business rules that are easier to express in Python than in SQL."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ridemill.functions import ColumnOrName


def apply_scalar_udf(
    column: ColumnOrName, rule: Callable[[Any], Any], result_type: DataType | str
) -> Column:
    """Apply a pure scalar function to a column as an Arrow UDF. Nulls are passed as ``None``.

    The rule is called once per distinct value in each Arrow batch, so on a low-cardinality column
    it adds little to the serialization cost.
    """
    spark_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(spark_type)

    def apply_rule(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode(null_encoding="encode")
        results = [rule(value) for value in encoded.dictionary.to_pylist()]
        return pa.array(results, type=arrow_type).take(encoded.indices)

    return F.arrow_udf(apply_rule, spark_type)(column)
