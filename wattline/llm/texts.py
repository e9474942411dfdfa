"""Shared helpers of the training-data operators: inputs, stored tables, text functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wattline.operators.core import materialize

__all__ = ["constant_table", "materialize", "read_table", "text_function"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder, by Spark's own reader."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def constant_table(spark: SparkSession, rows: Sequence[Sequence], names: Sequence[str]) -> DataFrame:
    """A one-partition table of a few constant rows, made inside the JVM."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def text_function(measure: Callable[[str], Sequence], schema: str) -> Callable[..., Column]:
    """A column function that applies ``measure`` to each text.

    ``measure`` gets an empty string for a null text and returns one value per
    field of ``schema``.  Texts leave their Arrow batch one at a time, so a task never
    holds more than one of them as a Python string.  The function is marked as
    nondeterministic so that a filter on its result does not make Spark compute it a second time.
    """

    def apply(text: Column) -> Column:
        kind = to_arrow_type(StructType.fromDDL(schema))

        def per_batch(texts: pa.Array) -> pa.Array:
            columns = list(zip(*[measure(text.as_py() or "") for text in texts])) or [()] * kind.num_fields
            fields = [pa.array(values, kind.field(i).type) for i, values in enumerate(columns)]
            return pa.StructArray.from_arrays(fields, fields=list(kind))

        return F.arrow_udf(per_batch, schema).asNondeterministic()(text)

    return apply
