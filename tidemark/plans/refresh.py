"""Jobs that change the store: catalogue refresh, loading a run, logging failures, upkeep.

A run is identified by its load time ``run_ts``.  Every write of a run goes
to that run's own partition (see ``tidemark.sources.store``), and every job
first checks what the run has already written, so running a job again with
the same ``run_ts`` adds nothing, and a stopped run can be finished by
running it again.

Order of a refresh (``incremental_refresh``):

1. define the tables and views if absent;
2. replace the indicator and area catalogues (new versions, then readers move);
3. plan the work list and per-pair outcomes and *stage* them under the run,
   before anything else is written, because appending facts changes what
   the planner would compute;
4. append the error rows of failed pairs;
5. append the prepared facts of loaded pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import catalogue as catalogue_ops
from tidemark.operators import history, loading, planning
from tidemark.operators.audit import dedupe_counts
from tidemark.schemas import FACT_COLUMNS, PAIR
from tidemark.sources.fetch import stage_downloads
from tidemark.sources.store import Store, run_token


def refresh_indicator_catalogue(store: Store, feed: DataFrame, run_ts) -> DataFrame:
    """Replace the stored indicator catalogue with the feed; quarantine impossible dates.

    The quarantine is written first, beside the catalogue; the new catalogue
    version then becomes current when its write commits.  A failed write
    raises and leaves the previous version current.
    """
    token = run_token(run_ts)
    store.write_version("indicator_meta_quarantine", catalogue_ops.quarantined_dates(feed), token)
    store.write_version("indicator_meta", catalogue_ops.typed_catalogue(feed), token)
    return store.indicator_meta()


def refresh_area_catalogue(store: Store, feed: DataFrame, run_ts) -> DataFrame:
    """Replace the stored area-type catalogue with the feed, unchanged, as a new version."""
    store.write_version("area_meta", feed, run_token(run_ts))
    return store.area_meta()


def _append_once(store: Store, table: str, rows: DataFrame, run_ts, pair_cols=PAIR) -> None:
    """Append ``rows`` as this run's rows of ``table``, skipping requested pairs already written."""
    done = store.written_pairs(table, run_ts).select([F.col(c).alias(f"_done_{c}") for c in PAIR])
    cond = [rows[a].eqNullSafe(done[f"_done_{b}"]) for a, b in zip(pair_cols, PAIR)]
    todo = rows.join(done, cond, "left_anti")
    store.append_run(table, todo, store.free_token(table, run_token(run_ts)))


def append_run_facts(store: Store, fetched: DataFrame, catalogue: DataFrame, run_ts) -> DataFrame:
    """Append one run's prepared rows in a single commit and report each requested pair's additions.

    ``total_rows_after`` is the pair's rows from earlier loads plus the rows
    this run added, so running the job again reports the same numbers.
    """
    prepared = loading.prepare_batch(fetched, catalogue, run_ts).persist(StorageLevel.MEMORY_AND_DISK)
    _append_once(store, "indicator_data", prepared.select(*FACT_COLUMNS, "req_indicator_id"), run_ts,
                 pair_cols=["req_indicator_id", "area_id"])
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    added = loading.prepared_pair_counts(prepared)
    earlier = (
        history.keys_present(store.manifest())
        .where(F.col("ingested_at") != stamp)
        .groupBy(*PAIR)
        .agg(F.sum("n_rows").alias("_before"))
    )
    return added.join(earlier, PAIR, "left").select(
        *PAIR, "n_rows", stamp.alias("ingested_at"),
        (F.coalesce("_before", F.lit(0)) + F.col("n_rows")).alias("total_rows_after"),
    )


def log_failed_fetches(store: Store, attempts: DataFrame, run_ts) -> DataFrame:
    """Append one error row per pair whose attempts all failed in this run."""
    _append_once(store, "ingestion_errors", loading.error_rows(attempts, run_ts), run_ts)
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    return store.errors().where(F.col("logged_at") == stamp).dropDuplicates(PAIR)


def staged_work_list(store: Store, catalogue_feed: DataFrame, areas: DataFrame, availability: DataFrame, run_ts,
                     limit: int = 0) -> DataFrame:
    """The run's work list: planned and stored by the first call for ``run_ts``, and read back by later ones."""
    path = store.staged(run_token(run_ts), "work_list")
    if not store.exists(f"{path}/_SUCCESS"):
        work = planning.target_pairs(catalogue_feed, areas, availability, store.manifest(), store.errors())
        if limit:
            work = planning.limit_whole_indicators(work, limit)
        work.write.mode("overwrite").parquet(path)
    return store.spark.read.parquet(path)


def plan_run(
    store: Store, catalogue_feed: DataFrame, areas: DataFrame, availability: DataFrame,
    attempts: DataFrame, fetched: DataFrame, run_ts, limit: int = 0,
) -> DataFrame:
    """The run's work list with each pair's outcome, staged under the run.

    The work list, the prepared rows of its pairs and the outcomes are each
    written once under the run's staging folder before anything else is
    written; a second call returns the staged plan, so a resumed run loads
    exactly what was planned before it stopped.
    """
    token = run_token(run_ts)
    path = store.staged(token, "outcomes")
    if store.exists(f"{path}/_SUCCESS"):
        return store.spark.read.parquet(path)

    spark = store.spark
    work = staged_work_list(store, catalogue_feed, areas, availability, run_ts, limit)
    requested = work.select(F.col("indicator_id").alias("req_indicator_id"), F.col("area_id").alias("req_area_id"))
    wanted = fetched.join(requested, ["req_indicator_id", "req_area_id"], "left_semi")
    loading.prepare_batch(wanted, catalogue_feed, run_ts).write.mode("overwrite").parquet(
        store.staged(token, "prepared")
    )
    prepared = spark.read.parquet(store.staged(token, "prepared"))

    tried = attempts.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("attempts"), F.max("succeeded").alias("_ok")
    )
    known = catalogue_feed.select("indicator_id").distinct().withColumn("_known", F.lit(True))
    counts = loading.prepared_pair_counts(prepared).withColumnRenamed("n_rows", "_prepared")
    joined = (
        work.select(*PAIR)
        .join(tried, PAIR, "left")
        .join(known, "indicator_id", "left")
        .join(counts, PAIR, "left")
    )
    attempts_n = F.coalesce("attempts", F.lit(0)).cast("int")
    status = (
        F.when(attempts_n == 0, F.lit("not_fetched"))
        .when(~F.col("_ok"), F.lit("failed"))
        .when(F.col("_known").isNull(), F.lit("unknown_indicator"))
        .when(F.coalesce("_prepared", F.lit(0)) == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )
    outcomes = joined.select(
        *PAIR, status.alias("status"), attempts_n.alias("attempts"),
        F.when(status == "loaded", F.col("_prepared")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
    )
    outcomes.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def incremental_refresh(
    store: Store, catalogue_feed: DataFrame, area_feed: DataFrame, availability: DataFrame,
    attempts: DataFrame, fetched: DataFrame, run_ts, limit: int = 0,
) -> DataFrame:
    """Run one whole refresh and report each planned pair's outcome.

    Running it again with the same ``run_ts`` finishes a stopped run and
    otherwise changes nothing.
    """
    store.define_tables()
    refresh_indicator_catalogue(store, catalogue_feed, run_ts)
    areas = refresh_area_catalogue(store, area_feed, run_ts)
    return _load_run(store, catalogue_feed, areas, availability, attempts, fetched, run_ts, limit)


def _load_run(
    store: Store, catalogue_feed: DataFrame, areas: DataFrame, availability: DataFrame,
    attempts: DataFrame, fetched: DataFrame, run_ts, limit: int,
) -> DataFrame:
    """Plan the run, log its failed pairs and append the rows of its loaded ones."""
    outcomes = plan_run(store, catalogue_feed, areas, availability, attempts, fetched, run_ts, limit)

    failed = outcomes.where(F.col("status") == "failed").select(*PAIR)
    errors = failed.withColumn("logged_at", F.lit(run_ts).cast("timestamp_ntz"))
    _append_once(store, "ingestion_errors", errors, run_ts)

    loaded = outcomes.where(F.col("status") == "loaded").select(*PAIR)
    prepared = store.spark.read.parquet(store.staged(run_token(run_ts), "prepared"))
    to_load = prepared.join(
        loaded.withColumnRenamed("indicator_id", "req_indicator_id"), ["req_indicator_id", "area_id"], "left_semi"
    ).select(*FACT_COLUMNS, "req_indicator_id")
    _append_once(store, "indicator_data", to_load, run_ts, pair_cols=["req_indicator_id", "area_id"])
    return outcomes


def live_refresh(
    store: Store, catalogue_feed: DataFrame, area_feed: DataFrame, availability: DataFrame,
    fetch: Callable[[int, int], pd.DataFrame], run_ts, limit: int = 0,
    progress: Callable[[int, int], None] | None = None,
) -> DataFrame:
    """Plan, download and load in one call, and report each planned pair's outcome.

    ``fetch`` downloads one pair; whatever it raises is a failed attempt, and a
    pair whose second attempt fails too is logged.  Running it again with the
    same ``run_ts`` finishes a stopped run: it keeps the stored work list and
    downloads only what was not stored yet.  ``progress`` is told of each stored
    part of the download (see ``stage_downloads``).
    """
    store.define_tables()
    refresh_indicator_catalogue(store, catalogue_feed, run_ts)
    areas = refresh_area_catalogue(store, area_feed, run_ts)
    work = staged_work_list(store, catalogue_feed, areas, availability, run_ts, limit)
    attempts, fetched = stage_downloads(store, work, fetch, run_ts, progress=progress)
    return _load_run(store, catalogue_feed, areas, availability, attempts, fetched, run_ts, limit)


def returning_pairs(store: Store, catalogue_feed: DataFrame, availability: DataFrame, run_ts) -> DataFrame:
    """The pairs that the run after ``run_ts`` would download, why, and their status in that run.

    ``last_status`` is null for a pair that was not on the run's work list.
    Pairs that come back although they were loaded point to missing
    publication dates, or to older loads with an outdated label.
    """
    planned = planning.target_pairs_by_reason(
        catalogue_feed, store.area_meta(), availability, store.manifest(), store.errors())
    done = store.spark.read.parquet(store.staged(run_token(run_ts), "outcomes")).select(
        *[F.col(c).alias(f"_done_{c}") for c in PAIR], F.col("status").alias("last_status"))
    return planned.join(done, [planned[c].eqNullSafe(done[f"_done_{c}"]) for c in PAIR], "left").select(
        *PAIR, "by_update", "by_mismatch", "by_error", "last_status")


def run_written(store: Store, run_ts) -> DataFrame:
    """Per requested pair, the fact rows and error rows stamped with ``run_ts``."""
    facts = store.written_pairs("indicator_data", run_ts).withColumnRenamed("n_rows", "fact_rows")
    errors = store.written_pairs("ingestion_errors", run_ts).withColumnRenamed("n_rows", "error_rows")
    both = facts.join(errors, PAIR, "full")
    return both.select(
        *PAIR,
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce("error_rows", F.lit(0)).cast("long").alias("error_rows"),
    ).where((F.col("fact_rows") > 0) | (F.col("error_rows") > 0))


def reload_pairs(
    store: Store, fetched: DataFrame, catalogue_feed: DataFrame, pairs: DataFrame, run_ts
) -> DataFrame:
    """Force a reload of the listed pairs from the staged downloads, whatever their status."""
    listed = pairs.select(*PAIR).distinct()
    prepared = loading.prepare_batch(fetched, catalogue_feed, run_ts)
    chosen = prepared.join(
        listed.withColumnRenamed("indicator_id", "req_indicator_id"), ["req_indicator_id", "area_id"], "left_semi"
    )
    _append_once(store, "indicator_data", chosen.select(*FACT_COLUMNS, "req_indicator_id"), run_ts,
                 pair_cols=["req_indicator_id", "area_id"])
    written = store.written_pairs("indicator_data", run_ts).withColumnRenamed("n_rows", "_n")
    return listed.join(written, PAIR, "left").select(
        *PAIR, F.coalesce("_n", F.lit(0)).cast("long").alias("n_rows"),
        (F.coalesce("_n", F.lit(0)) > 0).alias("loaded"),
    )


def upsert_current_facts(store: Store, fetched: DataFrame, catalogue_feed: DataFrame, run_ts) -> DataFrame:
    """Merge one run's prepared rows into the current-state table, replacing whole pairs.

    The merge is an anti-join of the previous state on the reloaded pairs,
    unioned with the new rows, written as a new version.  Merging the same
    run again gives the same table.
    """
    previous_version = store.current_version("current_facts")
    if previous_version is None:
        before = history.latest_facts(store.facts())
    else:
        before = store.read_version("current_facts", store.facts().schema)
    new = loading.prepared_facts(fetched, catalogue_feed, run_ts)
    new_pairs = new.select(*PAIR).distinct()
    kept = before.join(new_pairs, [before[c].eqNullSafe(new_pairs[c]) for c in PAIR], "left_anti")
    merged = kept.unionByName(new)
    token = run_token(run_ts)
    if previous_version is None or previous_version.partition("-")[2] != token:
        store.write_version("current_facts", merged, token)
    after = store.read_version("current_facts", store.facts().schema)

    # Grouping matches null keys too, which a join would not.
    def marked(df: DataFrame, had: bool, new: bool) -> DataFrame:
        rows = (F.lit(0), F.lit(None).cast("timestamp_ntz")) if had or new else (F.lit(1), F.col("ingested_at"))
        return df.select(*PAIR, rows[0].alias("n"), rows[1].alias("at"), F.lit(had).alias("had"), F.lit(new).alias("new"))

    per_pair = (
        marked(after, False, False).union(marked(before, True, False)).union(marked(new_pairs, False, True))
        .groupBy(*PAIR).agg(F.sum("n").cast("long").alias("n_rows"), F.max("at").alias("ingested_at"),
                            F.max("had").alias("had"), F.max("new").alias("new"))
    )
    action = F.when(~F.col("new"), "kept").when(F.col("had"), "replaced").otherwise("inserted")
    return per_pair.where("n_rows > 0").select(*PAIR, "n_rows", "ingested_at", action.alias("action"))


def retain_recent_loads(store: Store, k: int) -> DataFrame:
    """Rewrite the fact history keeping each pair's ``k`` most recent loads.

    Rows with a null key are all kept.  The report counts kept and dropped
    rows per pair, from the manifest alone; readers move to the rewritten
    history when it commits.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    from pyspark.sql import Window

    manifest = store.manifest()
    newest_first = Window.partitionBy(*PAIR).orderBy(F.col("ingested_at").desc())
    surplus = history.pair_loads(manifest).select(
        *PAIR, "ingested_at", F.row_number().over(newest_first).alias("_rank")
    ).where(F.col("_rank") > k).drop("_rank")
    kept = F.col("_surplus").isNull()
    report = manifest.join(surplus.withColumn("_surplus", F.lit(True)), [*PAIR, "ingested_at"], "left").groupBy(*PAIR).agg(
        F.sum(F.when(kept, F.col("n_rows")).otherwise(0)).alias("kept_rows"),
        F.sum(F.when(kept, 0).otherwise(F.col("n_rows"))).alias("dropped_rows"),
        F.count_distinct(F.when(kept, F.col("ingested_at"))).alias("kept_loads"),
    )
    report_path = store.path("_upkeep", "retain_recent_loads", f"gen={store._next_generation("indicator_data")}")
    report.write.mode("overwrite").parquet(report_path)
    store.rewrite({"indicator_data": store.facts().join(surplus, [*PAIR, "ingested_at"], "left_anti").select(*FACT_COLUMNS)})
    return store.spark.read.parquet(report_path)


def dedupe_history(store: Store) -> DataFrame:
    """Rewrite the fact history without rows repeated exactly within one load."""
    facts = store.facts()
    report_path = store.path("_upkeep", "dedupe_history", f"gen={store._next_generation("indicator_data")}")
    dedupe_counts(facts).write.mode("overwrite").parquet(report_path)
    store.rewrite({"indicator_data": facts.dropDuplicates(FACT_COLUMNS)})
    return store.spark.read.parquet(report_path)


def backfill_area_id(store: Store, areas: DataFrame) -> DataFrame:
    """Rewrite loads stored without an area-type id, inferring it from their label.

    A label's candidates are the catalogue ids whose short label equals it
    and the ids stored with the same label; a group gets an id only when
    there is exactly one candidate.
    """
    facts = store.facts()
    from_catalogue = areas.where(F.col("short").isNotNull() & F.col("area_id").isNotNull()).select(
        F.col("short").alias("area_type"), "area_id"
    )
    from_facts = (
        facts.where(F.col("area_id").isNotNull() & F.col("area_type").isNotNull())
        .select("area_type", "area_id").distinct()
    )
    candidates = (
        from_catalogue.unionByName(from_facts).distinct()
        .groupBy("area_type")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("area_id").alias("_id"))
    )
    groups = (
        facts.where(F.col("area_id").isNull())
        .groupBy("indicator_id", "ingested_at", "area_type")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .join(candidates, "area_type", "left")
        .select(
            "indicator_id", "ingested_at", "area_type", "n_rows",
            F.when(F.col("_n") == 1, F.col("_id")).alias("inferred_area_id"),
            F.coalesce(F.col("_n") > 1, F.lit(False)).alias("ambiguous"),
        )
    )
    report_path = store.path("_upkeep", "backfill_area_id", f"gen={store._next_generation("indicator_data")}")
    groups.write.mode("overwrite").parquet(report_path)
    report = store.spark.read.parquet(report_path)
    fill = report.where(F.col("inferred_area_id").isNotNull()).select(
        "indicator_id", "ingested_at", "area_type", "inferred_area_id"
    )
    keys = ["indicator_id", "ingested_at", "area_type"]
    # Only the rows without an id take part in the join; the others are copied as they are.
    missing = facts.where(F.col("area_id").isNull())
    cond = [missing[c].eqNullSafe(fill[c]) for c in keys]
    filled = missing.join(fill, cond, "left").select(
        *[fill["inferred_area_id"].alias(c) if c == "area_id" else missing[c] for c in FACT_COLUMNS])
    repaired = facts.where(F.col("area_id").isNotNull()).select(*FACT_COLUMNS).unionByName(filled)
    store.rewrite({"indicator_data": repaired})
    return report


def define_store_tables(store: Store, replace: bool = False) -> DataFrame:
    """Define the store's four tables and two monitoring views if absent, and name them in this session.

    The definitions stay with the store (``Store.objects``), so a later session
    finds them without this call; here they become temporary views too.
    Returns one row per table or view with whether this call created it.
    """
    created = store.define_tables(replace)
    for name in store.objects():
        store.read(name).createOrReplaceTempView(name)
    rows = [(name, found["kind"], name in created, found["comment"]) for name, found in store.objects().items()]
    return store.spark.createDataFrame(rows, "name string, kind string, created boolean, comment string")


def undo_run(store: Store, from_ts=None, to_ts=None) -> DataFrame:
    """Take back what was loaded and logged from ``from_ts`` to ``to_ts``, so that each pair's load before it is current again.

    By default this is the newest run (see ``history.load_runs``).  Facts and
    errors are rewritten without the undone rows and change in one commit, so a
    failed undo leaves both as they were.  Returns one row per pair with undone
    rows; undoing the same range again removes nothing.
    """
    manifest = store.manifest()
    if from_ts is None or to_ts is None:
        last = history.load_runs(manifest).orderBy(F.col("run_start").desc()).first()
        if last is None:
            from_ts = to_ts = "1970-01-01 00:00:00"
        else:
            from_ts, to_ts = from_ts or last.run_start, to_ts or last.run_end
    start, end = (F.lit(t).cast("timestamp_ntz") for t in (from_ts, to_ts))

    def undone(time: str):
        return F.coalesce(F.col(time).between(start, end), F.lit(False))

    none = F.lit(0).cast("long")
    rows = manifest.select(*PAIR, F.when(undone("ingested_at"), F.col("n_rows")).otherwise(0).alias("facts"), none.alias("errors"),
                           F.when(~undone("ingested_at"), F.col("ingested_at")).alias("left_at")).union(
        store.errors().where(undone("logged_at")).select(*PAIR, none, none + 1, F.lit(None).cast("timestamp_ntz")))
    report_path = store.path("_upkeep", "undo_run", f"gen={store._next_generation("indicator_data")}")
    rows.groupBy(*PAIR).agg(F.sum("facts").alias("removed_facts"), F.sum("errors").alias("removed_errors"),
                            F.max("left_at").alias("current_at")).where("removed_facts + removed_errors > 0").write.mode("overwrite").parquet(report_path)
    report = store.spark.read.parquet(report_path)
    if not report.isEmpty():
        store.rewrite({"ingestion_errors": store.rows("ingestion_errors").where(~undone("logged_at")),
                       "indicator_data": store.rows("indicator_data").where(~undone("ingested_at"))})
    return report


def hold_back_shrunken_downloads(store: Store, attempts: DataFrame, fetched: DataFrame, catalogue: DataFrame, run_ts,
                                 min_share: float = 0.5) -> DataFrame:
    """Load one run's downloads, except those with fewer than ``min_share`` times the rows of the pair's last load.

    Held pairs keep their last load; their rows go to the store's
    ``quarantined_data``.  The rows are prepared once and routed by pair, so each lands in
    exactly one of the two tables.  One row per successfully downloaded pair;
    running it again with the same ``run_ts`` adds nothing.
    """
    token = run_token(run_ts)
    path = store.staged(token, "checked")
    if not store.exists(f"{path}/_SUCCESS"):
        loading.prepare_batch(fetched, catalogue, run_ts).write.mode("overwrite").parquet(path)
    prepared = store.spark.read.parquet(path)
    before = history.last_load_per_pair(store.manifest().where(F.col("ingested_at") < F.lit(run_ts).cast("timestamp_ntz")))
    new, old = F.coalesce("_new", F.lit(0)), F.col("last_rows")
    report = (
        attempts.where("succeeded").select(*PAIR).distinct()
        .join(loading.prepared_pair_counts(prepared).withColumnRenamed("n_rows", "_new"), PAIR, "left")
        .join(before.select(*PAIR, "last_rows"), PAIR, "left")
        .select(*PAIR, old.alias("previous_rows"), new.cast("long").alias("new_rows"), F.coalesce(new < old * min_share, F.lit(False)).alias("held")))
    routed = prepared.join(report.select(F.col("indicator_id").alias("req_indicator_id"), "area_id", "held"), ["req_indicator_id", "area_id"])
    store.define_quarantine()
    for table, chosen in (("quarantined_data", routed.where("held")), ("indicator_data", routed.where("not held"))):
        _append_once(store, table, chosen.select(*FACT_COLUMNS, "req_indicator_id"), run_ts, pair_cols=["req_indicator_id", "area_id"])
    return report


def pairs_of(df: DataFrame, columns: Iterable[str] = PAIR) -> DataFrame:
    """Distinct pairs of ``df`` under the standard key names."""
    a, b = list(columns)
    return df.select(F.col(a).alias("indicator_id"), F.col(b).alias("area_id")).distinct()
