"""Keep the clean tables current as feed files land, without rebuilding history.

Two entry styles share the same merges:

* **Upserts** merge a DataFrame of newly landed records into a state folder.
* **Streams** read landed files (Parquet record files or JSON payload files)
  with Structured Streaming and apply the same merge to every micro-batch
  through ``foreachBatch``.

State per feed, of which a merge writes the months that it touches as a new version
(see :mod:`.state`):

* spot: the winning record per market hour (rank, batch, seq, version, value).
  Keeping the winner instead of the price is what lets a later version
  replace, or delete, an hour.  The merge keeps the best of old and new, so it
  is idempotent and independent of arrival order.
* offers: price sums and counts per plant-day, plus a ledger of merged batch
  names; a batch already in the ledger is ignored, so a file that lands twice
  changes nothing.
* generation: measure sums per plant-day and the same ledger.

A batch with a malformed time contributes nothing, as in the batch builds; a
malformed spot time fails the merge.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wattline.operators.core import materialize
from wattline.plans.feeds import (
    MEASURES,
    drop_bad_batches,
    enrich_generation,
    enrich_offers,
    generation_batch_partials,
    generation_sums_from_partials,
    offer_batch_partials,
    offer_prices_from_partials,
)
from wattline.plans.spot import hourly_rows, settled_records, spot_records
from wattline.sources.json_payloads import PAYLOAD_FILE, payload_records, payload_rows
from wattline.sources.tables import LANDED_SCHEMAS
from wattline.streaming import state

log = logging.getLogger(__name__)

NAMED_FILES = 20  # unusable files that a log message lists by name

SPOT_STATE = StructType(
    [
        StructField("batch", StringType()),
        StructField("seq", LongType()),
        StructField("market_ts", TimestampNTZType()),
        StructField("version", StringType()),
        StructField("value", StringType()),
        StructField("rank", IntegerType()),
    ]
)
OFFER_STATE = StructType(
    [
        StructField("date", DateType()),
        StructField("plant_code", StringType()),
        StructField("price_sum", DoubleType()),
        StructField("price_count", LongType()),
    ]
)
GENERATION_STATE = StructType(
    [StructField("date", DateType()), StructField("plant_code", StringType())]
    + [StructField(m, DoubleType()) for m in MEASURES]
)
LEDGER = StructType([StructField("batch", StringType())])


# ----------------------------------------------------------------- merges


def merge_spot(current: DataFrame, winners: DataFrame) -> DataFrame:
    """New spot state: the best record per hour among the current and the new winners."""
    return settled_records(current.unionByName(winners))


def merge_sums(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """New plant-day sums after adding those of batches not merged before."""
    keys = ("date", "plant_code")
    return (
        current.unionByName(fresh)
        .groupBy(*keys)
        .agg(*[F.sum(c).alias(c) for c in current.columns if c not in keys])
    )


# ----------------------------------------------------- tables from state


def spot_table(current: DataFrame) -> DataFrame:
    return hourly_rows(current)


def offers_table(current: DataFrame, plant_operators: DataFrame) -> DataFrame:
    return enrich_offers(offer_prices_from_partials(current), plant_operators)


def generation_table(current: DataFrame, plant_operators: DataFrame) -> DataFrame:
    return enrich_generation(generation_sums_from_partials(current), plant_operators)


# ----------------------------------------------------- one merge step


@dataclass(frozen=True)
class Feed:
    """One feed's incremental state: the landed table it reads, the state schema, the column
    that dates a row, and, for state made of sums, the aggregate per batch that is merged into it."""

    name: str
    schema: StructType
    day: str
    partials: Callable[[DataFrame], DataFrame] | None = None


SPOT = Feed("spot_feed", SPOT_STATE, "market_ts")
OFFERS = Feed("offer_feed", OFFER_STATE, "date", offer_batch_partials)
GENERATION = Feed("generation_feed", GENERATION_STATE, "date", generation_batch_partials)


def _log_skipped(what: str, files: DataFrame) -> None:
    """Warn of unusable files: how many, and the names of the first few."""
    count = files.count()
    if count:
        names = [r[0] for r in files.orderBy(files.columns[0]).limit(NAMED_FILES).collect()]
        log.warning("skipped %d file(s) with %s: %s", count, what, ", ".join(names))


def upsert(spark: SparkSession, feed: Feed, folder: str, records: DataFrame) -> int:
    """Merge newly landed records (whole batches) into the state; returns the new version.

    The merge always starts from the latest published version, so streams and
    upserts may share a folder.  Merging the same records again changes nothing:
    spot state keeps the best record per hour, and the other feeds pass over
    batches that their ledger lists, before any of their records is parsed or moved.
    A restarted stream or upsert may therefore repeat its last step.

    New records are summed up per batch and plant-day, or settled per hour, and
    stored first, so they are read once.  Only the months that they belong to are then read
    from the state and written again.
    """
    latest = state.latest_version(spark, folder)
    version = latest + 1
    columns = feed.schema.fieldNames()
    if feed.partials is None:
        fresh = materialize(settled_records(spot_records(records)).select(*columns), f"{feed.name}-winners")
    else:
        ledger = state.read_version(spark, f"{folder}/ledger", latest, LEDGER)
        unseen = records.join(ledger, "batch", "left_anti")
        partials = materialize(feed.partials(unseen), f"{feed.name}-partials")
        _log_skipped("malformed times", partials.where("bad > 0").select("batch").distinct())
        fresh = drop_bad_batches(partials).select(*columns)
        merged = ledger.unionByName(partials.select("batch").distinct()).distinct()
        state.write_version(merged, f"{folder}/ledger", version)
    month = F.date_format(feed.day, "yyyy-MM")
    touched = sorted(row[0] for row in fresh.select(month).distinct().collect())
    manifest = state.read_manifest(spark, f"{folder}/table", latest)
    stored = {m: manifest[m] for m in touched if m in manifest}
    current = state.read_months(spark, f"{folder}/table", stored, feed.schema)
    table = (merge_spot if feed.partials is None else merge_sums)(current, fresh)
    state.write_months(table.withColumn(state.MONTH, month), f"{folder}/table", version, manifest, touched)
    state.publish(spark, folder, version)
    return version


def read_state(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """The latest published state of a feed."""
    manifest = state.read_manifest(spark, f"{folder}/table", state.latest_version(spark, folder))
    return state.read_months(spark, f"{folder}/table", manifest, feed.schema)


# ----------------------------------------------------------------- streams


def start_stream(
    spark: SparkSession,
    feed: Feed,
    landing: str,
    folder: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream landed record files of ``feed`` from ``landing`` into ``folder``.

    Each landed file holds whole batches of records with the feed's declared
    columns.  The stream's own checkpoint sits in ``folder``; restarting with
    the same folder resumes where it stopped.
    """
    reader = spark.readStream.schema(LANDED_SCHEMAS[feed.name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing)

    def apply(records: DataFrame, epoch: int) -> None:
        upsert(records.sparkSession, feed, folder, records)

    writer = source.writeStream.foreachBatch(apply).option(
        "checkpointLocation", f"{folder.rstrip('/')}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def payload_fields(feed: Feed) -> tuple[str, ...]:
    """Record fields a payload file of ``feed`` carries (all but batch and seq)."""
    return tuple(f for f in LANDED_SCHEMAS[feed.name].fieldNames() if f not in ("batch", "seq"))


def start_payload_stream(
    spark: SparkSession,
    feed: Feed,
    landing: str,
    folder: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream landed JSON payload files (``batch=<name>/part-*.txt``) into ``folder``.

    Each file is one JSON array of records; a file is read whole within one
    micro-batch, where records are numbered by their array position; broken files
    give nothing and are named in the log.  The merge is the same as for record files, so a file
    landed twice or out of order changes nothing.
    """
    fields = payload_fields(feed)
    reader = spark.readStream.schema(PAYLOAD_FILE).option("pathGlobFilter", "*.txt")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = payload_rows(reader.text(landing, wholetext=True), fields)

    def apply(parsed: DataFrame, epoch: int) -> None:
        rows = materialize(parsed, "payload-rows")
        _log_skipped("broken content", rows.where("broken").select("file"))
        upsert(rows.sparkSession, feed, folder, payload_records(rows, fields))

    writer = source.writeStream.foreachBatch(apply).option(
        "checkpointLocation", f"{folder.rstrip('/')}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
