"""Upserts and file streams converge to the batch builds, whatever the arrival order."""

from __future__ import annotations

import pytest

from wattline.plans.feeds import build_offers
from wattline.plans.spot import build_spot_prices
from wattline.sources.tables import LANDED_SCHEMAS
from wattline.streaming import incremental as inc
from wattline.streaming.state import latest_version


def landed(spark, name, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMAS[name])


SPOT = [
    ("spot/2024-03/run-00001.json", 0, "PB_Nal", "2024-03-01T05:00:00", "10", "TX1"),
    ("spot/2024-03/run-00001.json", 1, "PB_Nal", "2024-03-01T06:00:00", "20", "TX1"),
    ("spot/2024-03/run-00002.json", 0, "PB_Nal", "2024-03-01T05:00:00", "12", "TXR"),
    ("spot/2024-03/run-00002.json", 1, "PB_Nal", "2024-03-01T06:00:00", "n/d", "TX2"),
    ("spot/2024-04/run-00001.json", 0, "PB_Nal", "2024-04-01T00:00:00", "30", "TX1"),
]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_spot_upserts_in_any_order_equal_the_build(spark, scratch, order):
    feed = landed(spark, "spot_feed", SPOT)
    batches = sorted({r[0] for r in SPOT})
    folder = f"{scratch}/spot"
    for i in order:
        inc.upsert(spark, inc.SPOT, folder, feed.where(feed.batch == batches[i]))
    inc.upsert(spark, inc.SPOT, folder, feed.where(feed.batch == batches[order[0]]))
    got = rows_of(inc.spot_table(inc.read_state(spark, inc.SPOT, folder)))
    assert got == rows_of(build_spot_prices(feed))
    assert latest_version(spark, folder) == 4


def test_a_later_version_deletes_an_hour(spark, scratch):
    feed = landed(spark, "spot_feed", SPOT)
    folder = f"{scratch}/spot"
    inc.upsert(spark, inc.SPOT, folder, feed.where(feed.batch == "spot/2024-03/run-00001.json"))
    hours = {r.hour for r in inc.spot_table(inc.read_state(spark, inc.SPOT, folder)).collect()}
    assert hours == {5, 6}
    inc.upsert(spark, inc.SPOT, folder, feed.where(feed.batch == "spot/2024-03/run-00002.json"))
    rows = inc.spot_table(inc.read_state(spark, inc.SPOT, folder)).collect()
    assert [(r.hour, r.price) for r in rows] == [(5, 12.0)]


OFFERS = [
    ("o/2024-03/run-00001.json", 0, "2024-03-01T01:00:00", "P1", "10"),
    ("o/2024-03/run-00001.json", 1, "2024-03-01T02:00:00", "P1", "20"),
    ("o/2024-03/run-00002.json", 0, "2024-03-01T03:00:00", "P1", "30"),
    ("o/2024-03/run-00002.json", 1, "2024-03-02T03:00:00", "P2", "n/d"),
    ("o/2024-03/run-00003.json", 0, "2024-03-01T03:00:00", "P1", "99"),
    ("o/2024-03/run-00003.json", 1, "2024-02-30T03:00:00", "P1", "99"),
]


def test_offer_upserts_and_repeats_equal_the_build(spark, scratch):
    feed = landed(spark, "offer_feed", OFFERS)
    ops = spark.createDataFrame(
        [("P1", None, None, None, None, "ACME")],
        "plant_code string, unit_name string, gen_type string, commissioned date, lookup_key string, operator string",
    )
    folder = f"{scratch}/offers"
    for batch in ("o/2024-03/run-00002.json", "o/2024-03/run-00001.json", "o/2024-03/run-00003.json"):
        inc.upsert(spark, inc.OFFERS, folder, feed.where(feed.batch == batch))
    inc.upsert(spark, inc.OFFERS, folder, feed.where(feed.batch == "o/2024-03/run-00001.json"))
    got = rows_of(inc.offers_table(inc.read_state(spark, inc.OFFERS, folder), ops))
    assert got == rows_of(build_offers(feed, ops))


def test_merged_files_are_passed_over_before_their_records_are_summed(spark, scratch):
    summed = []

    def partials(records):
        summed.append(records.count())
        return inc.offer_batch_partials(records)

    feed = inc.Feed("offer_feed", inc.OFFER_STATE, "date", partials)
    for _ in range(2):
        inc.upsert(spark, feed, f"{scratch}/again", landed(spark, "offer_feed", OFFERS))
    assert summed == [len(OFFERS), 0]


def test_file_stream_resumes_and_ignores_relanded_files(spark, scratch):
    feed = landed(spark, "spot_feed", SPOT)
    landing, folder = f"{scratch}/landing", f"{scratch}/state"
    rounds = [
        feed.where(feed.batch >= "spot/2024-04"),
        feed.where(feed.batch < "spot/2024-04"),
        feed.where(feed.batch == "spot/2024-03/run-00001.json"),
    ]
    for rows in rounds:
        rows.coalesce(1).write.mode("append").parquet(landing)
        inc.start_stream(spark, inc.SPOT, landing, folder).awaitTermination()
    got = rows_of(inc.spot_table(inc.read_state(spark, inc.SPOT, folder)))
    assert got == rows_of(build_spot_prices(feed))


def test_streams_and_upserts_share_a_folder(spark, scratch):
    feed = landed(spark, "spot_feed", SPOT)
    landing, folder = f"{scratch}/landing", f"{scratch}/state"
    batches = sorted({r[0] for r in SPOT})
    for way, batch in zip(("stream", "upsert", "stream"), batches):
        rows = feed.where(feed.batch == batch)
        if way == "upsert":
            inc.upsert(spark, inc.SPOT, folder, rows)
        else:
            rows.coalesce(1).write.mode("append").parquet(landing)
            inc.start_stream(spark, inc.SPOT, landing, folder).awaitTermination()
    got = rows_of(inc.spot_table(inc.read_state(spark, inc.SPOT, folder)))
    assert got == rows_of(build_spot_prices(feed))


@pytest.mark.parametrize("stop", ["write_months", "publish"])
def test_a_stop_during_a_merge_loses_nothing(spark, scratch, monkeypatch, stop):
    """The second of three merges stops before or after its table is written, and runs again."""
    feed = landed(spark, "spot_feed", SPOT)
    folder = f"{scratch}/state"
    parts = [feed.where(feed.batch == b) for b in sorted({r[0] for r in SPOT})]
    inc.upsert(spark, inc.SPOT, folder, parts[0])

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(inc.state, stop, stopped)
        inc.upsert(spark, inc.SPOT, folder, parts[1])
    assert latest_version(spark, folder) == 1
    for part in parts[1:]:
        inc.upsert(spark, inc.SPOT, folder, part)
    got = rows_of(inc.spot_table(inc.read_state(spark, inc.SPOT, folder)))
    assert got == rows_of(build_spot_prices(feed))


def test_a_missing_version_is_an_error(spark, scratch):
    inc.state.publish(spark, scratch, 3)
    with pytest.raises(Exception):
        inc.read_state(spark, inc.SPOT, scratch)


def test_a_merge_writes_only_the_months_it_touches(spark, scratch):
    feed = landed(spark, "offer_feed", [
        ("o/2024-03/run-00001.json", 0, "2024-03-01T01:00:00", "P1", "10"),
        ("o/2024-04/run-00001.json", 0, "2024-04-01T01:00:00", "P1", "20"),
        ("o/2024-05/run-00001.json", 0, "2024-05-01T01:00:00", "P1", "30"),
        ("o/2024-05/run-00001.json", 1, "2024-04-30T01:00:00", "P1", "40"),
    ])
    for batch in sorted({r["batch"] for r in feed.collect()}):
        inc.upsert(spark, inc.OFFERS, scratch, feed.where(feed.batch == batch))
    table = f"{scratch}/table"
    assert inc.state.read_manifest(spark, table, 2) == {"2024-03": 1, "2024-04": 2}
    assert inc.state.read_manifest(spark, table, 3) == {"2024-03": 1, "2024-04": 3, "2024-05": 3}
    assert sorted(r["price_sum"] for r in inc.read_state(spark, inc.OFFERS, scratch).collect()) == [10, 20, 30, 40]
    assert inc.state.unused_paths(spark, scratch, "table", keep=1) == [f"{table}/v000002/month=2024-04"]
    assert inc.state.unused_paths(spark, scratch, "table", keep=2) == []
    inc.upsert(spark, inc.OFFERS, scratch, feed)
    assert inc.state.read_manifest(spark, table, 4) == inc.state.read_manifest(spark, table, 3)
