"""Multi-run scenarios against a scratch store seeded from the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tidemark.operators import audit, history, loading, planning
from tidemark.plans import refresh
from tidemark.schemas import AREA_META_SCHEMA, FACT_SCHEMA, PAIR
from tidemark.sources import tables
from tidemark.sources.store import Store

RUN_TS = "2027-01-05 00:00:00"
SCALE = "sf0.01"


def _seeded(spark, root, folder):
    store = Store(spark, root)
    store.define_tables()
    store.append_run("indicator_data", tables.facts(spark, folder), "seed")
    store.append_run("ingestion_errors", tables.errors(spark, folder), "seed")
    return store


def _feeds(spark, folder):
    return dict(
        catalogue_feed=tables.catalogue_feed(spark, folder),
        area_feed=tables.area_types(spark, folder),
        availability=tables.availability(spark, folder),
        attempts=tables.attempts(spark, folder),
        fetched=tables.fetched(spark, folder),
    )


def _counts(df):
    return {(r.indicator_id, r.area_id): (r.fact_rows, r.error_rows) for r in df.collect()}


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    folder = data_dir(SCALE)
    store = _seeded(spark, str(tmp_path_factory.mktemp("store")), folder)
    outcomes = refresh.incremental_refresh(store, run_ts=RUN_TS, **_feeds(spark, folder))
    return store, outcomes.collect()


def test_outcomes_cover_the_planned_work_list(spark, refreshed):
    folder = data_dir(SCALE)
    _, outcomes = refreshed
    manifest = history.materialize(history.load_manifest(tables.facts(spark, folder)))
    work = planning.target_pairs(
        tables.catalogue_feed(spark, folder), tables.area_types(spark, folder),
        tables.availability(spark, folder), manifest, tables.errors(spark, folder),
    )
    assert {(r.indicator_id, r.area_id) for r in outcomes} == {
        (r.indicator_id, r.area_id) for r in work.collect()
    }
    assert {r.status for r in outcomes} <= {"not_fetched", "failed", "unknown_indicator", "empty", "loaded"}


def test_appended_facts_are_the_prepared_rows_of_loaded_pairs(spark, refreshed):
    folder = data_dir(SCALE)
    store, outcomes = refreshed
    loaded = {(r.indicator_id, r.area_id): r.n_rows for r in outcomes if r.status == "loaded"}
    stamped = store.facts().where(F.col("ingested_at") == F.lit(RUN_TS).cast("timestamp_ntz"))
    per_pair = {(r.indicator_id, r.area_id): r["count"] for r in stamped.groupBy(*PAIR).count().collect()}
    assert per_pair == loaded
    prepared = loading.prepared_facts(tables.fetched(spark, folder), tables.catalogue_feed(spark, folder), RUN_TS)
    keys = spark.createDataFrame(list(loaded), "indicator_id bigint, area_id bigint")
    want = prepared.join(keys, PAIR, "left_semi")
    assert stamped.exceptAll(want.select(*stamped.columns)).count() == 0
    assert want.select(*stamped.columns).exceptAll(stamped).count() == 0


def test_failed_pairs_get_one_error_row(refreshed):
    store, outcomes = refreshed
    failed = {(r.indicator_id, r.area_id) for r in outcomes if r.status == "failed"}
    logged = store.errors().where(F.col("logged_at") == F.lit(RUN_TS).cast("timestamp_ntz")).collect()
    assert sorted((r.indicator_id, r.area_id) for r in logged) == sorted(failed)


def test_returning_pairs_are_the_next_work_list(spark, refreshed):
    store, outcomes = refreshed
    feeds = _feeds(spark, data_dir(SCALE))
    rows = refresh.returning_pairs(store, feeds["catalogue_feed"], feeds["availability"], RUN_TS).collect()
    manifest = history.load_manifest(store.facts())
    work = planning.target_pairs(feeds["catalogue_feed"], feeds["area_feed"], feeds["availability"], manifest, store.errors())
    assert sorted((r.indicator_id, r.area_id) for r in rows) == sorted((r.indicator_id, r.area_id) for r in work.collect())
    status = {(r.indicator_id, r.area_id): r.status for r in outcomes}
    assert all(r.last_status == status.get((r.indicator_id, r.area_id)) for r in rows)
    assert all(r.by_update or r.by_mismatch or r.by_error for r in rows)
    assert not any(r.by_error for r in rows if r.last_status == "loaded")


def test_rerun_with_same_time_changes_nothing(spark, refreshed):
    store, outcomes = refreshed
    before = (store.facts().count(), store.errors().count())
    again = refresh.incremental_refresh(store, run_ts=RUN_TS, **_feeds(spark, data_dir(SCALE)))
    assert (store.facts().count(), store.errors().count()) == before
    assert sorted(again.collect()) == sorted(outcomes)


def test_resume_after_stop_matches_uninterrupted_run(spark, refreshed, tmp_path):
    folder = data_dir(SCALE)
    full_store, _ = refreshed
    expected = _counts(refresh.run_written(full_store, RUN_TS))

    store = _seeded(spark, str(tmp_path / "store"), folder)
    feeds = _feeds(spark, folder)
    refresh.refresh_indicator_catalogue(store, feeds["catalogue_feed"], RUN_TS)
    areas = refresh.refresh_area_catalogue(store, feeds["area_feed"], RUN_TS)
    outcomes = refresh.plan_run(store, feeds["catalogue_feed"], areas, feeds["availability"],
                                feeds["attempts"], feeds["fetched"], RUN_TS)
    # Stop after the error rows and the facts of some loaded pairs.
    failed = outcomes.where("status = 'failed'").select(*PAIR)
    store.append_run("ingestion_errors", failed.withColumn("logged_at", F.lit(RUN_TS).cast("timestamp_ntz")), "stop-1")
    some = outcomes.where("status = 'loaded'").select(*PAIR).where(F.col("indicator_id") % 2 == 0)
    prepared = loading.prepare_batch(feeds["fetched"], feeds["catalogue_feed"], RUN_TS)
    partial = prepared.join(some.withColumnRenamed("indicator_id", "req_indicator_id"),
                            ["req_indicator_id", "area_id"], "left_semi")
    store.append_run("indicator_data", partial, "stop-2")

    refresh.incremental_refresh(store, run_ts=RUN_TS, **feeds)
    assert _counts(refresh.run_written(store, RUN_TS)) == expected


def test_failed_catalogue_write_keeps_the_old_version(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    areas = tables.area_types(spark, data_dir(SCALE))
    refresh.refresh_area_catalogue(store, areas, "2027-01-01 00:00:00")
    broken = areas.withColumn("name", F.raise_error(F.lit("feed broke mid-write")).cast("string"))
    with pytest.raises(Exception):
        refresh.refresh_area_catalogue(store, broken, "2027-01-02 00:00:00")
    assert sorted(store.area_meta().collect()) == sorted(areas.collect())


def test_retention_keeps_latest_loads(spark, tmp_path):
    folder = data_dir(SCALE)
    store = _seeded(spark, str(tmp_path / "store"), folder)
    before = history.update_log(history.materialize(history.load_manifest(store.facts())))
    report = refresh.retain_recent_loads(store, 1).collect()
    after = history.update_log(history.materialize(history.load_manifest(store.facts())))
    latest = "is_latest"
    assert sorted(before.where(latest).drop("pos").collect()) == sorted(after.where(latest).drop("pos").collect())
    assert sum(r.kept_rows for r in report) == store.facts().count()
    with pytest.raises(ValueError):
        refresh.retain_recent_loads(store, 0)


def test_dedupe_is_idempotent(spark, tmp_path):
    folder = data_dir(SCALE)
    store = _seeded(spark, str(tmp_path / "store"), folder)
    report = refresh.dedupe_history(store).collect()
    n = store.facts().count()
    assert n == sum(r.rows_after for r in report)
    assert audit.duplicate_rows_in_loads(store.facts()).count() == 0
    refresh.dedupe_history(store)
    assert store.facts().count() == n


# -- small stores with hand-made rows --------------------------------------------

def facts_of(spark, *rows):
    """Facts with only an indicator, an area type and a load time."""
    keys = spark.createDataFrame(list(rows), "indicator_id long, area_id long, ingested_at string")
    return tables.conform(keys, FACT_SCHEMA)


def test_two_appends_of_one_run_both_land(spark, scratch):
    store = Store(spark, scratch)
    store.define_tables()
    for pair in ((1, 2), (1, 3), (1, 2)):
        refresh._append_once(store, "indicator_data", facts_of(spark, (*pair, RUN_TS)), RUN_TS)
    assert sorted((r.area_id, r.n_rows) for r in store.written_pairs("indicator_data", RUN_TS).collect()) == [(2, 1), (3, 1)]


def test_failed_catalogue_write_keeps_the_old_rows(spark, scratch):
    store = Store(spark, scratch)
    area = spark.createDataFrame([(1, "Region")], "area_id long, name string")
    later = "2027-02-01 00:00:00"
    refresh.refresh_area_catalogue(store, tables.conform(area, tables.TABLE_SCHEMAS["area_types"]), later)
    broken = area.withColumn("name", F.raise_error(F.lit("cut off")).cast("string"))
    with pytest.raises(Exception, match="cut off"):
        refresh.refresh_area_catalogue(store, tables.conform(broken, tables.TABLE_SCHEMAS["area_types"]), later)
    assert [r.name for r in store.area_meta().collect()] == ["Region"]
    renamed = area.withColumn("name", F.lit("District"))
    refresh.refresh_area_catalogue(store, tables.conform(renamed, tables.TABLE_SCHEMAS["area_types"]), RUN_TS)
    assert [r.name for r in store.area_meta().collect()] == ["District"]  # the last write counts, not the latest run time


def test_replacing_tables_empties_all(spark, scratch):
    store = Store(spark, scratch)
    store.define_tables()
    store.append_run("ingestion_errors", spark.createDataFrame(
        [(1, 2, "2026-01-01 00:00:00")], "indicator_id long, area_id long, logged_at string"), "x")
    assert store.errors().count() == 1
    store.write_version("area_meta", tables.conform(spark.createDataFrame([(1,)], "area_id long"), AREA_META_SCHEMA), "x")
    assert store.define_tables() == []
    assert store.define_tables(replace=True) == ["indicator_data", "ingestion_error_log", "metadata_indicator", "metadata_area"]
    assert store.area_meta().count() == store.indicator_meta().count() == 0
    assert store.errors().count() == store.facts().count() == 0


def test_missing_area_types_are_filled_where_the_label_tells_them(spark, scratch):
    store = Store(spark, scratch)
    store.define_tables()
    rows = [(1, 7, "Ward"), (1, None, "Ward"), (None, None, "Ward"), (1, None, "Region"), (2, 8, "Zone"), (2, 9, "Zone"), (2, None, "Zone"), (2, None, None)]
    facts = spark.createDataFrame([(*r, RUN_TS) for r in rows], "indicator_id long, area_id long, area_type string, ingested_at string")
    store.append_run("indicator_data", tables.conform(facts, FACT_SCHEMA), "seed")
    areas = tables.conform(spark.createDataFrame([(5, "Region")], "area_id long, short string"), AREA_META_SCHEMA)
    refresh.backfill_area_id(store, areas)
    found = [(r.indicator_id, r.area_id, r.area_type) for r in store.facts().collect()]
    assert sorted(found, key=str) == sorted(
        [(1, 7, "Ward"), (1, 7, "Ward"), (None, 7, "Ward"), (1, 5, "Region"), (2, 8, "Zone"), (2, 9, "Zone"), (2, None, "Zone"), (2, None, None)], key=str)
    assert sum(r.n_rows for r in store.manifest().where("area_id is null").collect()) == 2


def test_retention_keeps_rows_without_a_key(spark, scratch):
    store = Store(spark, scratch)
    store.define_tables()
    days = [f"2026-01-0{d} 00:00:00" for d in (1, 2, 3)]
    store.append_run("indicator_data", facts_of(spark, *[(1, 2, d) for d in days + days], *[(1, None, d) for d in days]), "seed")
    report = refresh.retain_recent_loads(store, 2).collect()
    assert {(r.area_id, r.kept_rows, r.dropped_rows, r.kept_loads) for r in report} == {(2, 4, 2, 2), (None, 3, 0, 3)}
    assert sorted((str(r.area_id), r.ingested_at.day) for r in store.facts().collect()) == sorted(
        [("2", d) for d in (2, 2, 3, 3)] + [("None", d) for d in (1, 2, 3)])
