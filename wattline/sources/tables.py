"""Declared schemas of the landed tables and of the clean tables we build.

Landed feed values are text and are read with a declared all-text schema;
nothing is ever inferred, so codes such as ``7E12`` stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L = StringType(), LongType()
HOUR_COLUMNS = tuple(f"h{h:02d}" for h in range(24))

LANDED_SCHEMAS: dict[str, StructType] = {
    "spot_feed": _schema(
        ("batch", S), ("seq", L), ("variable", S), ("ts", S), ("value", S), ("version", S)
    ),
    "spot_books": _schema(
        ("book", S),
        ("sheet_row", L),
        ("date", S),
        *[(h, S) for h in HOUR_COLUMNS],
        ("version", S),
    ),
    "offer_feed": _schema(
        ("batch", S), ("seq", L), ("ts", S), ("plant_code", S), ("value", S)
    ),
    "generation_feed": _schema(
        ("batch", S),
        ("seq", L),
        ("date", S),
        ("plant_code", S),
        ("actual", S),
        ("scheduled", S),
        ("redispatched", S),
    ),
    "plant_master": _schema(
        ("row_id", L), ("plant_code", S), ("unit_name", S), ("gen_type", S), ("commissioned", S)
    ),
    "plant_registry": _schema(
        ("row_id", L),
        ("name", S),
        ("operator", S),
        ("status", S),
        ("department", S),
        ("municipality", S),
    ),
    "name_aliases": _schema(("name_key", S), ("alias", S)),
    "operator_overrides": _schema(("plant_code", S), ("operator", S)),
}

D, DBL, I = DateType(), DoubleType(), IntegerType()

CLEAN_SCHEMAS: dict[str, StructType] = {
    "spot_prices": _schema(("date", D), ("hour", I), ("price", DBL)),
    "plants": _schema(("plant_code", S), ("unit_name", S), ("gen_type", S), ("commissioned", D)),
    "operator_map": _schema(
        ("name", S),
        ("name_key", S),
        ("operator", S),
        ("status", S),
        ("department", S),
        ("municipality", S),
    ),
    "offers": _schema(
        ("date", D),
        ("operator", S),
        ("plant_code", S),
        ("unit_name", S),
        ("gen_type", S),
        ("commissioned", D),
        ("offer_price", DBL),
    ),
    "generation": _schema(
        ("date", D),
        ("operator", S),
        ("plant_code", S),
        ("unit_name", S),
        ("gen_type", S),
        ("actual", DBL),
        ("scheduled", DBL),
        ("redispatched", DBL),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table under ``data_dir`` (a local path or URI)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_clean(spark: SparkSession, clean_dir: str, name: str) -> DataFrame:
    """Read one clean table that ``build_market_tables`` has written to ``clean_dir``."""
    return spark.read.schema(CLEAN_SCHEMAS[name]).parquet(f"{clean_dir.rstrip('/')}/{name}")


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(table_path(data_dir, name))
