"""Streaming jobs give the batch answers, whatever the batching, and survive a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from tidemark.operators import audit, history, loading
from tidemark.schemas import ATTEMPT_SCHEMA
from tidemark.sources import tables
from tidemark.sources.store import Store
from tidemark.streaming import jobs

RUN_TS = "2027-01-05 00:00:00"
SCALE = "odd"


def _land(df, path, files):
    df.repartition(files, F.rand(3)).write.mode("overwrite").parquet(path)
    return path


def _same(a, b):
    cols = a.columns
    assert a.exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a).count() == 0


def test_prepare_append_equals_batch_and_restart_adds_nothing(spark, tmp_path):
    folder = data_dir(SCALE)
    store = Store(spark, str(tmp_path / "store"))
    landing = _land(tables.fetched(spark, folder), str(tmp_path / "landing"), 5)
    catalogue = tables.catalogue_feed(spark, folder)
    checkpoint = str(tmp_path / "checkpoint")
    appended = jobs.stream_prepare_append(store, landing, catalogue, RUN_TS, checkpoint)
    _same(appended, loading.prepared_facts(tables.fetched(spark, folder), catalogue, RUN_TS))
    n = store.facts().count()
    jobs.stream_prepare_append(store, landing, catalogue, RUN_TS, checkpoint)
    assert store.facts().count() == n


def test_monitoring_streams_equal_batch(spark, tmp_path):
    folder = data_dir(SCALE)
    facts = tables.facts(spark, folder)
    fact_landing = _land(facts, str(tmp_path / "facts"), 6)
    error_landing = _land(tables.errors(spark, folder), str(tmp_path / "errors"), 3)
    manifest = history.materialize(history.load_manifest(facts))

    state = jobs.stream_pair_state(spark, fact_landing, str(tmp_path / "c1"), str(tmp_path / "s1"))
    want = history.last_load_per_pair(manifest).select(
        "indicator_id", "area_id", "ingested_at", "date_updated_local",
        F.col("last_rows").alias("n_rows"), "n_loads",
    )
    _same(state, want)

    unresolved = jobs.stream_unresolved_errors(
        spark, error_landing, fact_landing, str(tmp_path / "c2"), str(tmp_path / "s2")
    )
    _same(unresolved, audit.unresolved_errors(tables.errors(spark, folder), manifest))

    daily = jobs.stream_daily_load_counts(spark, fact_landing, str(tmp_path / "c3"), str(tmp_path / "s3"))
    assert daily.agg(F.sum("n_rows")).first()[0] == facts.count()


@pytest.mark.parametrize("files", [1, 4])
def test_fetch_outcomes_stream_equals_batch(spark, tmp_path, files):
    folder = data_dir(SCALE)
    attempts = _land(tables.attempts(spark, folder), str(tmp_path / "attempts"), files)
    rows = _land(tables.fetched(spark, folder), str(tmp_path / "rows"), files)
    got = jobs.stream_fetch_outcomes(spark, attempts, rows, str(tmp_path / "c"), str(tmp_path / "s"))
    want = loading.fetch_outcomes(tables.attempts(spark, folder), tables.fetched(spark, folder))
    _same(got, want.select(*[F.col(c).cast(t) for c, t in got.dtypes]))


def test_error_log_stream_equals_batch(spark, tmp_path):
    folder = data_dir(SCALE)
    store = Store(spark, str(tmp_path / "store"))
    landing = _land(tables.attempts(spark, folder), str(tmp_path / "attempts"), 4)
    logged = jobs.stream_error_log(store, landing, RUN_TS, str(tmp_path / "c"), str(tmp_path / "s"))
    _same(logged, loading.error_rows(tables.attempts(spark, folder), RUN_TS))


def test_a_restart_repeats_nothing_and_takes_in_late_rows(spark, tmp_path):
    facts = tables.facts(spark, data_dir(SCALE)).cache()
    folders = [str(tmp_path / name) for name in ("landing", "checkpoint", "state")]
    early = facts.where(F.xxhash64("area_code") % 2 == 0)
    _land(early, folders[0], 3)
    args = (spark, folders[0], folders[1], folders[2])
    first = jobs.stream_pair_state(*args).collect()
    batches = sorted(p.name for p in (tmp_path / "state").iterdir())
    assert sorted(jobs.stream_pair_state(*args).collect()) == sorted(first)
    assert sorted(p.name for p in (tmp_path / "state").iterdir()) == batches
    facts.exceptAll(early).limit(5).write.mode("append").parquet(folders[0])
    jobs.stream_pair_state(*args)
    changed = spark.read.parquet(f"{folders[2]}/{max(p.name for p in (tmp_path / 'state').iterdir())}")
    assert 0 < changed.count() <= 5  # only the changed groups are written


def test_error_log_stream_logs_each_pair_once(spark, tmp_path):
    at = "2027-01-04 10:00:00"
    first = [(1, 1, 1, False), (1, 2, 1, False), (1, 3, 2, False), (1, 4, 1, True)]  # made-up attempts
    later = [(1, 1, 2, False), (1, 2, 2, True), (1, 3, 1, False)]
    store, args = Store(spark, str(tmp_path / "store")), [str(tmp_path / n) for n in ("landing", "checkpoint", "state")]
    frame = spark.createDataFrame(first + later, "indicator_id long, area_id long, attempt int, succeeded boolean")
    whole = tables.conform(frame.withColumn("attempted_at", F.lit(at).cast("timestamp_ntz")), ATTEMPT_SCHEMA)
    whole.repartition(3).write.parquet(args[0])
    for _ in range(2):
        logged = jobs.stream_error_log(store, args[0], RUN_TS, args[1], args[2])
        assert sorted(r.area_id for r in logged.collect()) == [1, 3]
