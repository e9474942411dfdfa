"""Plant dimensions: the plant master, the operator map and plant operators.

These tables grow with the number of plants, not with the feeds, which is
why they may be broadcast into the fact joins (after a size check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.names import name_key
from wattline.functions.parsing import calendar_date, strip_text
from wattline.operators.core import attach_dimension, keep_first, materialize
from wattline.operators.nearest_names import nearest_names
from wattline.sources.tables import read_landed


def build_plants(plant_master: DataFrame) -> DataFrame:
    """One row per plant code: the earliest master row, name stripped.

    Codes are exact text (case matters); later rows for a code are ignored
    even when they differ.  ``commissioned`` is the calendar date of its text.
    """
    first = keep_first(
        plant_master.where(F.col("plant_code").isNotNull()), ["plant_code"], [F.col("row_id")]
    )
    return first.select(
        "plant_code",
        strip_text("unit_name").alias("unit_name"),
        "gen_type",
        calendar_date("commissioned").alias("commissioned"),
    )


def build_operator_map(plant_registry: DataFrame) -> DataFrame:
    """Registry rows keyed by the plant-name key, the earliest row per key.

    Rows without a name share the null key and keep one row, like any other
    key; the null key never matches anything in a join.
    """
    keyed = plant_registry.withColumn("name_key", name_key("name"))
    first = keep_first(keyed, ["name_key"], [F.col("row_id")])
    return first.select("name", "name_key", "operator", "status", "department", "municipality")


def resolve_plant_operators(
    plants: DataFrame,
    operator_map: DataFrame,
    aliases: DataFrame,
    overrides: DataFrame,
) -> DataFrame:
    """Every plant with its operating company.

    All inputs are dimension tables (their size follows the number of plants),
    so these joins are left to adaptive execution, which broadcasts them.

    Plants are the clean master rows plus each override code absent from them.
    The lookup key is the name key of the unit name, replaced by its alias
    where one is listed; the operator comes from the operator map by exact key
    equality, and an override by plant code wins over any match.
    """
    extra = (
        overrides.select("plant_code")
        .join(plants.select("plant_code"), "plant_code", "left_anti")
        .select(
            "plant_code",
            F.lit(None).cast("string").alias("unit_name"),
            F.lit(None).cast("string").alias("gen_type"),
            F.lit(None).cast("date").alias("commissioned"),
        )
    )
    keyed = plants.unionByName(extra).withColumn("own_key", name_key("unit_name"))
    alias_map = aliases.select(F.col("name_key").alias("own_key"), "alias")
    keyed = keyed.join(alias_map, "own_key", "left").withColumn(
        "lookup_key", F.coalesce("alias", "own_key")
    )
    matches = operator_map.where(F.col("name_key").isNotNull()).select(
        F.col("name_key").alias("lookup_key"), F.col("operator").alias("matched_operator")
    )
    forced = overrides.select("plant_code", F.col("operator").alias("forced_operator"))
    keyed = keyed.join(matches, "lookup_key", "left").join(forced, "plant_code", "left")
    return keyed.select(
        "plant_code",
        "unit_name",
        "gen_type",
        "commissioned",
        "lookup_key",
        F.coalesce("forced_operator", "matched_operator").alias("operator"),
    )


def normalize_plant_names(plant_master: DataFrame, plant_registry: DataFrame) -> DataFrame:
    """Each distinct stored name of either source with its name key."""
    names = (
        plant_master.select(F.col("unit_name").alias("name"))
        .unionByName(plant_registry.select("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    return names.select("name", name_key("name").alias("name_key"))


def registry_key_conflicts(plant_registry: DataFrame) -> DataFrame:
    """Name keys held by several registry rows, with the kept and dropped operators."""
    keyed = plant_registry.withColumn("name_key", name_key("name")).where(
        F.col("name_key").isNotNull()
    )
    grouped = keyed.groupBy("name_key").agg(
        F.count("*").alias("rows"),
        F.min_by(F.struct("name", "operator"), F.col("row_id")).alias("kept"),
        F.array_sort(F.collect_set("operator")).alias("operators"),
    )
    return grouped.where(F.col("rows") >= 2).select(
        "name_key",
        "rows",
        F.col("kept.name").alias("kept_name"),
        F.col("kept.operator").alias("kept_operator"),
        "operators",
        (F.size("operators") > 1).alias("conflict"),
    )


def plant_master_conflicts(plant_master: DataFrame) -> DataFrame:
    """Plant codes found in several master rows, the row kept and any disagreement."""
    attrs = F.struct("unit_name", "gen_type", "commissioned")
    grouped = (
        plant_master.where(F.col("plant_code").isNotNull())
        .groupBy("plant_code")
        .agg(
            F.count("*").alias("rows"),
            F.min_by(attrs, F.col("row_id")).alias("kept"),
            F.array_sort(F.collect_set("unit_name")).alias("names"),
            F.count_distinct(F.to_json(attrs)).alias("_variants"),
        )
    )
    return grouped.where(F.col("rows") >= 2).select(
        "plant_code",
        "rows",
        F.col("kept.unit_name").alias("kept_name"),
        F.col("kept.gen_type").alias("kept_type"),
        F.col("kept.commissioned").alias("kept_commissioned"),
        "names",
        (F.col("_variants") > 1).alias("disagree"),
    )


def plant_name_collisions(plant_operators: DataFrame, operator_map: DataFrame) -> DataFrame:
    """Lookup keys shared by several plant codes, with their operators."""
    keys = operator_map.where(F.col("name_key").isNotNull()).select(
        F.col("name_key").alias("lookup_key"), F.lit(True).alias("_hit")
    )
    grouped = (
        plant_operators.where(F.col("lookup_key").isNotNull())
        .groupBy("lookup_key")
        .agg(
            F.count("*").alias("plants"),
            F.array_sort(F.collect_list("plant_code")).alias("plant_codes"),
            F.array_sort(F.collect_set("operator")).alias("operators"),
        )
        .where(F.col("plants") >= 2)
    )
    return attach_dimension(grouped, keys, "lookup_key").select(
        "lookup_key",
        "plants",
        "plant_codes",
        "operators",
        F.coalesce("_hit", F.lit(False)).alias("matched"),
    )


def suggest_plant_operators(plant_operators: DataFrame, operator_map: DataFrame, k: int = 5) -> DataFrame:
    """For each plant without an operator, the ``k`` registry names closest to its lookup key.

    The proposals are for review, before a name alias or an operator override is added;
    nothing is assigned.  Registry rows without a name or an operator propose nothing.
    """
    open_plants = plant_operators.where("operator IS NULL AND lookup_key IS NOT NULL").select(
        "plant_code", "unit_name", "lookup_key"
    )
    known = operator_map.where("name_key IS NOT NULL AND operator IS NOT NULL").select("name_key", "operator")
    close = nearest_names(open_plants.select("lookup_key"), known.select("name_key"), k)
    return (
        open_plants.join(close.withColumnsRenamed({"wanted": "lookup_key", "name": "name_key"}), "lookup_key")
        .join(known, "name_key")
        .select("plant_code", "position", "unit_name", "lookup_key", "name_key", "operator", "distance")
    )


# ------------------------------------------------ readers over a data folder


def plants_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_plants(read_landed(spark, data_dir, "plant_master"))


def operator_map_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_operator_map(read_landed(spark, data_dir, "plant_registry"))


def plant_operators_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plant dimension, computed once (name keys run in Python) and materialized."""
    resolved = resolve_plant_operators(
        plants_from(spark, data_dir),
        operator_map_from(spark, data_dir),
        read_landed(spark, data_dir, "name_aliases"),
        read_landed(spark, data_dir, "operator_overrides"),
    )
    return materialize(resolved, "plant_operators")


def run_build_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return plants_from(spark, data_dir)


def run_build_operator_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return operator_map_from(spark, data_dir)


def run_resolve_plant_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_operators_from(spark, data_dir)


def run_normalize_plant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_plant_names(
        read_landed(spark, data_dir, "plant_master"), read_landed(spark, data_dir, "plant_registry")
    )


def run_registry_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_key_conflicts(read_landed(spark, data_dir, "plant_registry"))


def run_plant_master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_master_conflicts(read_landed(spark, data_dir, "plant_master"))


def run_plant_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return plant_name_collisions(
        plant_operators_from(spark, data_dir), operator_map_from(spark, data_dir)
    )


def run_suggest_plant_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    # The operator map is read twice, and its keys are computed in Python.
    operator_map = materialize(operator_map_from(spark, data_dir), "operator_map")
    return suggest_plant_operators(plant_operators_from(spark, data_dir), operator_map)
