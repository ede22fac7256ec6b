"""What the fact history holds: loads, the latest load of each pair, current rows.

The fact table is append-only: every load of a pair adds a full copy of its
rows, all stamped with one ``ingested_at``.  Planning never needs the rows
themselves, only the *manifest*: one row per distinct (pair, label,
publication date, load time), with its row count.  It is computed with one
partial (map-side) aggregation over five narrow columns, so a hot indicator
collapses to a handful of rows before anything is shuffled.  Everything else
in this module reads the manifest, or joins the facts to a per-pair table
whose size follows the number of pairs, not the number of loads or rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ordering import with_position, with_running_sum
from tidemark.schemas import FACT_COLUMNS, MANIFEST_KEYS, PAIR

# Load times carry no zone; differences are taken from this wall-clock origin.
EPOCH = "1970-01-01 00:00:00"


def keys_present(df: DataFrame) -> DataFrame:
    """Rows whose indicator and area type are both known."""
    return df.where(F.col("indicator_id").isNotNull() & F.col("area_id").isNotNull())


def load_manifest(facts: DataFrame) -> DataFrame:
    """One row per distinct load and label of the fact history, with its row count.

    Nulls group as values.  Output: the five manifest keys and ``n_rows``.
    """
    return facts.groupBy(*MANIFEST_KEYS).agg(F.count(F.lit(1)).alias("n_rows"))


def materialize(df: DataFrame) -> DataFrame:
    """Persist ``df`` and compute it once.

    Used for the manifest, which every planning step reads.  Once it is
    cached, Catalyst knows its exact size, so joins with tables derived from
    it are broadcast only while they fit ``spark.sql.autoBroadcastJoinThreshold``
    and fall back to a shuffle join beyond it.  Lost cache blocks are
    recomputed from the lineage.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def pair_loads(manifest: DataFrame) -> DataFrame:
    """One row per load of a pair with known keys.

    A load's date is its greatest publication date, its label its greatest
    label, and ``n_rows`` its fact rows.
    """
    return (
        keys_present(manifest)
        .groupBy(*PAIR, "ingested_at")
        .agg(
            F.max("date_updated_local").alias("date_updated_local"),
            F.max("area_type").alias("area_type"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def last_load_per_pair(manifest: DataFrame) -> DataFrame:
    """Each stored pair's newest load time, that load's date and row count, and its number of loads."""
    # Load times are unique within a pair here, so max_by picks one load.
    return (
        pair_loads(manifest)
        .groupBy(*PAIR)
        .agg(
            F.max("ingested_at").alias("ingested_at"),
            F.max_by("date_updated_local", "ingested_at").alias("date_updated_local"),
            F.max_by("n_rows", "ingested_at").alias("last_rows"),
            F.count(F.lit(1)).alias("n_loads"),
        )
    )


def latest_load_keys(manifest: DataFrame) -> DataFrame:
    """(indicator_id, area_id, ingested_at) of every pair's latest load."""
    return last_load_per_pair(manifest).select(*PAIR, "ingested_at")


def latest_facts(facts: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """The fact rows of each pair's latest load, all columns unchanged.

    A semi-join against the per-pair latest load time, which is derived from
    the cached manifest and so is broadcast while it is small: the fact table
    is then streamed once, never shuffled, and a hot pair costs no more than
    its own rows.  Rows with a null key never match.
    """
    manifest = materialize(load_manifest(facts)) if manifest is None else manifest
    keys = latest_load_keys(manifest)
    return facts.join(keys, [*PAIR, "ingested_at"], "left_semi").select(*facts.columns)


def facts_as_of(facts: DataFrame, as_of) -> DataFrame:
    """What the store held as current at ``as_of``: each pair's latest load at or before it."""
    earlier = facts.where(F.col("ingested_at") <= F.lit(as_of).cast("timestamp_ntz"))
    current = latest_facts(earlier)
    return current.select(
        *PAIR, "area_code", "sex", "age", "category", "time_period", "value",
        "date_updated_local", "ingested_at",
    )


def fact_validity(facts: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """One row per fact and unbroken stretch of its pair's loads that hold it, with the time it was current.

    A fact is a row without its publication date and load time; nulls equal
    each other, and so do NaNs.  ``valid_from`` is the stretch's first load,
    ``valid_to`` the pair's next load after it (null while it is current), and
    ``n_loads`` its length.  Rows with a null key are left out.

    Loads are numbered on the manifest.  The facts are then shuffled once, by
    all their columns, so a hot pair spreads over all tasks; copies within a
    load merge before the shuffle, and a group holds one entry per load.
    """
    from pyspark.sql import Window

    manifest = load_manifest(facts) if manifest is None else manifest
    order = Window.partitionBy(*PAIR).orderBy("ingested_at")
    loads = keys_present(manifest).select(*PAIR, "ingested_at").distinct().select(
        *PAIR, "ingested_at", F.row_number().over(order).alias("number"), F.lead("ingested_at").over(order).alias("next"))
    columns = [c for c in FACT_COLUMNS if c not in ("date_updated_local", "ingested_at")]
    held = facts.join(loads, [*PAIR, "ingested_at"]).groupBy(*columns).agg(
        F.array_sort(F.collect_set(F.struct("number", "ingested_at", "next"))).alias("loads"))
    numbered = held.select(*columns, F.posexplode("loads").alias("place", "load"))
    return (numbered.groupBy(*columns, (F.col("load.number") - F.col("place")).alias("stretch"))
            .agg(F.min("load.ingested_at").alias("valid_from"), F.max_by("load.next", "load.number").alias("valid_to"),
                 F.count("*").alias("n_loads"))
            .select(*PAIR, *[c for c in columns if c not in PAIR], "valid_from", "valid_to", "n_loads"))


def _flag_latest(manifest: DataFrame) -> DataFrame:
    """Manifest rows with ``is_latest`` and the load time kept only for latest rows."""
    last = last_load_per_pair(manifest).select(*PAIR, F.col("ingested_at").alias("_last"))
    joined = manifest.join(last, PAIR, "left")
    t = F.when(F.col("ingested_at") == F.col("_last"), F.col("ingested_at"))
    return joined.select(
        "indicator_id", "area_id", "area_type", "date_updated_local",
        t.isNotNull().alias("is_latest"), t.alias("ingested_at"),
    ).distinct()


def update_log(manifest: DataFrame) -> DataFrame:
    """Each pair's loaded versions, with the rows of its latest load flagged.

    Superseded loads lose their load time, so older loads with the same label
    and date merge into one row.  ``pos`` orders latest rows first, newest
    first, then by key.
    """
    rows = _flag_latest(manifest)
    order = [
        F.col("is_latest").desc(),
        F.col("ingested_at").desc_nulls_last(),
        F.col("indicator_id").asc_nulls_first(),
        F.col("area_id").asc_nulls_first(),
        F.col("area_type").asc_nulls_first(),
        F.col("date_updated_local").asc_nulls_first(),
    ]
    return with_position(rows, order)


def latest_versions(manifest: DataFrame) -> DataFrame:
    """Indicator and publication date of every latest update-log row, repeats kept."""
    return _flag_latest(manifest).where("is_latest").select("indicator_id", "date_updated_local")


def publication_lag(manifest: DataFrame) -> DataFrame:
    """Days between each version's publication and its arrival in the store."""
    return (
        manifest.groupBy(*PAIR, "ingested_at", "date_updated_local")
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(
            *PAIR, "ingested_at", "date_updated_local",
            F.datediff(F.to_date("ingested_at"), F.col("date_updated_local")).alias("lag_days"),
            "n_rows",
        )
    )


def redundant_reloads(manifest: DataFrame) -> DataFrame:
    """Per pair: loads that brought neither a new publication date nor a new label.

    The window runs over one pair's loads, never over its fact rows.
    """
    from pyspark.sql import Window

    loads = pair_loads(manifest)
    w = Window.partitionBy(*PAIR).orderBy("ingested_at")
    prev_date = F.lag("date_updated_local").over(w)
    prev_label = F.lag("area_type").over(w)
    has_prev = F.lag("ingested_at").over(w).isNotNull()
    redundant = (
        has_prev
        & F.col("date_updated_local").eqNullSafe(prev_date)
        & F.col("area_type").eqNullSafe(prev_label)
    )
    flagged = loads.withColumn("_redundant", redundant)
    return flagged.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count(F.when(F.col("_redundant"), 1)).alias("n_redundant"),
        F.coalesce(F.sum(F.when(F.col("_redundant"), F.col("n_rows"))), F.lit(0)).cast("long").alias("redundant_rows"),
    )


def _with_run(manifest: DataFrame, gap_hours: float) -> DataFrame:
    """Each pair's loads with the number of their refresh run, ``_run``.

    Runs are separated by gaps of more than ``gap_hours``; rows without a load
    time belong to none.  Load times are bucketed into slots one gap wide.  Two times in one slot
    are less than a gap apart, so only a slot's first time can start a run,
    and it does unless the slot just before it holds a time at most a gap
    earlier (any older slot is more than a gap away).  That test is a join of
    the slots with their predecessors, and a run's number is the running
    count of run starts, so no step orders all slots in one task.
    """
    gap_us = int(gap_hours * 3600 * 1_000_000)
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("ingested_at"))
    loads = manifest.groupBy(*PAIR, "ingested_at").agg(F.sum("n_rows").alias("n_rows"))
    loads = loads.withColumn("_us", micros).withColumn("_slot", F.floor(F.col("_us") / gap_us))
    slots = loads.groupBy("_slot").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    before = slots.select((F.col("_slot") + 1).alias("_slot"), F.col("_last").alias("_prev_last"))
    flagged = slots.join(before, "_slot", "left").select(
        "_slot",
        F.when(F.coalesce(F.col("_first") - F.col("_prev_last") <= gap_us, F.lit(False)), 0)
        .otherwise(1).alias("_start"),
    )
    numbered = with_running_sum(flagged, [F.col("_slot").asc()], "_start", "_runs_before")
    run_of_slot = numbered.select("_slot", (F.col("_runs_before") + F.col("_start")).alias("_run"))
    return loads.join(run_of_slot, "_slot").drop("_slot", "_us")


def load_runs(manifest: DataFrame, gap_hours: float = 6) -> DataFrame:
    """Refresh runs, separated by gaps of more than ``gap_hours``, with their loads, indicators and rows."""
    return (
        _with_run(manifest, gap_hours)
        .groupBy("_run")
        .agg(
            F.min("ingested_at").alias("run_start"),
            F.max("ingested_at").alias("run_end"),
            F.count(F.lit(1)).alias("n_loads"),
            F.count_distinct("indicator_id").alias("n_indicators"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("_run")
    )


def stored_run_summary(manifest: DataFrame, gap_hours: float = 6) -> DataFrame:
    """One line per refresh run: its times, the pairs it loaded, those loaded for the first time, and its rows.

    A pair loaded twice in a run counts once; a missing key is a value like
    any other.  The window runs over a pair's runs, never over its fact rows.
    """
    from pyspark.sql import Window

    pairs = _with_run(manifest, gap_hours).groupBy(*PAIR, "_run").agg(
        F.min("ingested_at").alias("_from"), F.max("ingested_at").alias("_to"), F.sum("n_rows").alias("n_rows"))
    first_run = F.min("_run").over(Window.partitionBy(*PAIR))
    return (
        pairs.withColumn("_first", F.col("_run") == first_run)
        .groupBy("_run")
        .agg(
            F.min("_from").alias("run_start"),
            F.max("_to").alias("run_end"),
            F.count(F.lit(1)).alias("pairs_loaded"),
            F.count_if("_first").alias("pairs_first_loaded"),
            F.sum("n_rows").alias("rows_appended"),
        )
        .drop("_run")
    )


def pair_row_skew(manifest: DataFrame) -> DataFrame:
    """How fact rows spread over indicators: rows, share, pairs, loads and rank.

    ``rank`` is the dense rank by rows, largest first: the position of the
    indicator's row count among the distinct counts, numbered by a range
    shuffle rather than a window over all indicators in one task.
    """
    per_load = manifest.groupBy("indicator_id", "area_id", "ingested_at").agg(F.sum("n_rows").alias("n_rows"))
    per_ind = per_load.groupBy("indicator_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("area_id").alias("n_pairs"),
        F.count(F.lit(1)).alias("n_loads"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    total = per_ind.select(F.sum("n_rows")).scalar()
    ranks = with_position(per_ind.select("n_rows").distinct(), [F.col("n_rows").desc()], "rank")
    return per_ind.join(ranks, "n_rows").select(
        "indicator_id", "n_rows",
        (F.col("n_rows") / total).alias("share"),
        "n_pairs", "n_loads", F.col("rank").cast("int").alias("rank"),
    )


def load_size_drift(manifest: DataFrame, shrink_ratio: float = 0.5) -> DataFrame:
    """Each load of a pair beside the pair's previous load, to catch downloads that shrink.

    ``shrank`` is true when a load holds fewer than ``shrink_ratio`` times the
    previous load's rows; a pair's first load has no previous load.  The
    window runs over one row per load, so a hot pair costs as many rows as it
    has loads, never as many as its facts.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*PAIR).orderBy("ingested_at")
    prev_rows = F.lag("n_rows").over(w)
    loads = pair_loads(manifest).select(
        *PAIR, "ingested_at", "n_rows",
        F.lag("ingested_at").over(w).alias("prev_ingested_at"),
        prev_rows.alias("prev_rows"),
    )
    return loads.select(
        *PAIR, "ingested_at", "n_rows", "prev_ingested_at", "prev_rows",
        (F.col("n_rows") - F.col("prev_rows")).alias("row_change"),
        (F.col("n_rows") / F.col("prev_rows")).alias("row_ratio"),
        F.coalesce(F.col("n_rows") < F.col("prev_rows") * F.lit(shrink_ratio), F.lit(False)).alias("shrank"),
    )
