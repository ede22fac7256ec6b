"""What a store keeps between sessions: definitions, manifest, several tables changed at once, quarantine."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_dir, normalise
from tidemark.operators import audit, history, loading
from tidemark.plans import refresh
from tidemark.schemas import FACT_COLUMNS, FACT_SCHEMA, PAIR
from tidemark.sources import tables
from tidemark.sources.store import Store

RUN_TS = "2027-01-05 00:00:00"


def seeded(spark, root, scale="odd"):
    store = Store(spark, root)
    store.define_tables()
    store.append_run("indicator_data", tables.facts(spark, data_dir(scale)), "seed")
    store.append_run("ingestion_errors", tables.errors(spark, data_dir(scale)), "seed")
    return store


def same(a, b):
    assert normalise(map(tuple, a.collect())) == normalise(map(tuple, b.select(*a.columns).collect()))


def test_a_later_session_finds_all_tables_and_views(spark, scratch):
    folder = data_dir("odd")
    store = seeded(spark, scratch)
    refresh.refresh_indicator_catalogue(store, tables.catalogue_feed(spark, folder), RUN_TS)
    refresh.refresh_area_catalogue(store, tables.area_types(spark, folder), RUN_TS)
    refresh.append_run_facts(store, tables.fetched(spark, folder), tables.catalogue_feed(spark, folder), RUN_TS)

    later = Store(spark.newSession(), scratch)
    found = {r.object: r for r in later.contents().collect()}
    assert {name: (r.kind, r.n_columns) for name, r in found.items()} == {
        "indicator_data": ("table", 30), "ingestion_error_log": ("table", 3), "metadata_indicator": ("table", 32),
        "metadata_area": ("table", 6), "indicator_update_log": ("view", 6), "indicator_area_mismatch_log": ("view", 4)}
    assert all(r.comment for r in found.values())
    prepared = loading.prepared_facts(tables.fetched(spark, folder), tables.catalogue_feed(spark, folder), RUN_TS)
    assert found["indicator_data"].n_rows == tables.facts(spark, folder).count() + prepared.count()
    manifest = history.load_manifest(store.facts())
    same(later.read("indicator_update_log"), history.update_log(manifest))
    same(later.read("indicator_area_mismatch_log"), audit.area_mismatch(manifest, tables.area_types(spark, folder)))
    assert later.define_tables() == []


def test_manifest_follows_appends_and_reads_no_facts(spark, scratch, monkeypatch):
    store = seeded(spark, scratch)
    same(history.load_manifest(store.facts()), store.manifest())
    assert not [f for f in store.manifest().inputFiles() if "/indicator_data/" in f]
    more = store.facts().withColumn("ingested_at", F.lit(RUN_TS).cast("timestamp_ntz"))
    with monkeypatch.context() as stopped:  # the run ends between its facts and their part of the manifest
        stopped.setattr(Store, "_add_to_manifest", lambda *_: None)
        store.append_run("indicator_data", more.limit(7), "more")
    same(history.load_manifest(store.facts()), store.manifest())
    store.rewrite({"indicator_data": store.facts().where("area_id = 15")})
    same(history.load_manifest(store.facts()), store.manifest())


def test_undo_takes_back_one_run_or_nothing(spark, scratch, monkeypatch):
    store = seeded(spark, scratch)
    facts, errors = store.facts().collect(), store.errors().collect()
    start, end = min(r.logged_at for r in errors), sorted({r.ingested_at for r in facts})[-3]
    write = Store._write_generation

    def fail_on_facts(self, table, rows):
        if table == "indicator_data":
            raise OSError("disk is full")
        return write(self, table, rows)

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(Store, "_write_generation", fail_on_facts)
        refresh.undo_run(store, start, end)
    assert normalise(map(tuple, store.facts().collect())) == normalise(map(tuple, facts))
    assert normalise(map(tuple, store.errors().collect())) == normalise(map(tuple, errors))

    want = defaultdict(lambda: [0, 0, None])
    for r in facts:
        pair = want[r.indicator_id, r.area_id]
        if start <= r.ingested_at <= end:
            pair[0] += 1
        else:
            pair[2] = max(filter(None, (pair[2], r.ingested_at)))
    for r in errors:
        want[r.indicator_id, r.area_id][1] += start <= r.logged_at <= end
    report = refresh.undo_run(store, start, end).collect()
    assert {tuple(r)[:2]: list(r)[2:] for r in report} == {k: v for k, v in want.items() if v[0] + v[1]}
    left = [r for r in facts if not start <= r.ingested_at <= end]
    assert normalise(map(tuple, store.facts().collect())) == normalise(map(tuple, left))
    assert store.errors().count() == sum(not start <= r.logged_at <= end for r in errors)
    assert refresh.undo_run(store, start, end).count() == 0
    assert refresh.undo_run(store).where("removed_facts > 0").count() > 0  # by default, the newest run
    empty = Store(spark, scratch + "/empty")
    empty.define_tables()
    assert refresh.undo_run(empty).count() == 0


def test_every_download_is_loaded_or_held_back(spark, scratch):
    folder = data_dir("sf0.001")
    store = seeded(spark, scratch, "sf0.001")
    args = (tables.attempts(spark, folder), tables.fetched(spark, folder), tables.catalogue_feed(spark, folder), RUN_TS)
    report = refresh.hold_back_shrunken_downloads(store, *args, min_share=0.9).collect()
    last, rows = {}, Counter((r.indicator_id, r.area_id, r.ingested_at) for r in tables.facts(spark, folder).collect())
    for (indicator, area, time), n in rows.items():
        last[indicator, area] = max(last.get((indicator, area), (time, n)), (time, n))
    for r in report:
        previous = last.get((r.indicator_id, r.area_id), (None, None))[1]
        assert (r.previous_rows, r.held) == (previous, previous is not None and r.new_rows < 0.9 * previous)
    assert {r.held for r in report} == {True, False}
    stamp = F.col("ingested_at") == F.lit(RUN_TS).cast("timestamp_ntz")
    both = store.facts().where(stamp).union(store.rows("quarantined_data").select(*FACT_COLUMNS))
    same(both, loading.prepared_facts(*args[1:]))
    assert store.rows("quarantined_data").count() == sum(r.new_rows for r in report if r.held)
    again = refresh.hold_back_shrunken_downloads(store, *args, min_share=0.9).collect()
    assert sorted(again) == sorted(report) and both.count() == sum(r.new_rows for r in report)


def test_validity_spans_follow_the_loads(spark):
    rows = [(1, 2, day, value) for day, value in  # made up: 5.0 vanishes and returns, NaN and null stay
            [(1, 5.0), (1, 5.0), (2, 5.0), (3, 6.0), (4, 5.0)] + [(d, v) for d in (1, 2, 3, 4) for v in (float("nan"), None)]]
    rows += [(1, 3, 2, 5.0), (None, 2, 1, 5.0), (1, None, 1, 5.0)]
    facts = tables.conform(spark.createDataFrame(rows, "indicator_id long, area_id long, day int, value double").withColumn(
        "ingested_at", F.make_date(F.lit(2026), F.lit(1), "day").cast("timestamp_ntz")), FACT_SCHEMA)
    got = history.fact_validity(facts).collect()
    assert len(got[0]) == 31
    spans = sorted((r.area_id, str(r.value), r.valid_from.day, r.valid_to and r.valid_to.day, r.n_loads) for r in got)
    assert spans == [(2, "5.0", 1, 3, 2), (2, "5.0", 4, None, 1), (2, "6.0", 3, 4, 1), (2, "None", 1, None, 4), (2, "nan", 1, None, 4),
                     (3, "5.0", 2, None, 1)]


def test_validity_gives_back_what_was_current(spark):
    facts = tables.facts(spark, data_dir("odd")).cache()
    spans = history.fact_validity(facts).cache()
    columns = [c for c in FACT_COLUMNS if c not in ("date_updated_local", "ingested_at")]
    same(spans.where("valid_to is null").select(*columns), history.latest_facts(facts).select(*columns).distinct())
    times = sorted({r.ingested_at for r in facts.select(*PAIR, "ingested_at").collect()})
    for t in (times[len(times) // 3], times[len(times) // 2]):
        at = F.lit(t).cast("timestamp_ntz")
        current = history.latest_facts(facts.where(F.col("ingested_at") <= at)).select(*columns).distinct()
        same(spans.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*columns), current)
