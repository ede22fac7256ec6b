"""Which pairs need loading: the run's work list.

A pair is queued for three reasons, each with its own switch:

* its indicator was republished after the stored version, or never loaded
  (expanded to every area type the availability feed lists for it);
* its stored rows carry an outdated area-type label;
* it has a download error that no later load has resolved.

The plan is one lazy DataFrame over the manifest and the small catalogues;
nothing is collected to the driver except the per-partition counts used to
number the result.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_dmy
from tidemark.functions.ordering import with_position
from tidemark.operators.audit import area_mismatch, availability_pairs, unresolved_errors
from tidemark.operators.history import keys_present, last_load_per_pair, latest_versions
from tidemark.schemas import PAIR


def catalogue_live_dates(catalogue: DataFrame) -> DataFrame:
    """Each catalogue row's published date, parsed from day/month/year text.

    Unreadable text gives a null date and ``valid`` false; the job never fails.
    """
    live = parse_dmy("date_updated")
    return catalogue.select(
        "indicator_id",
        F.col("date_updated").alias("raw_date"),
        live.alias("live_date"),
        live.isNotNull().alias("valid"),
    )


def publication_dates(catalogue: DataFrame) -> DataFrame:
    """One row per catalogued indicator with the greatest valid published date.

    Indicators listed more than once use their latest date; null when none of
    their dates is valid.
    """
    return catalogue.groupBy("indicator_id").agg(F.max(parse_dmy("date_updated")).alias("date_updated"))


def _filter_ids(df: DataFrame, ids: Iterable[int] | None) -> DataFrame:
    ids = list(ids or [])
    return df.where(F.col("indicator_id").isin(ids)) if ids else df


def live_local_dates(catalogue: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each catalogue date beside the stored latest versions of the same indicator."""
    live = catalogue_live_dates(catalogue).select("indicator_id", "live_date")
    local = (
        latest_versions(manifest)
        .groupBy("indicator_id", F.col("date_updated_local").alias("local_date"))
        .agg(F.count(F.lit(1)).alias("n_pairs"))
    )
    joined = live.join(local, "indicator_id", "left")
    return (
        joined.groupBy("indicator_id", "live_date", "local_date")
        .agg(F.coalesce(F.max("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"))
        .withColumn(
            "newer",
            F.coalesce(F.col("live_date") > F.col("local_date"), F.lit(False)) | F.col("local_date").isNull(),
        )
    )


def stale_indicators(catalogue: DataFrame, manifest: DataFrame, ids: Iterable[int] | None = None) -> DataFrame:
    """Indicators republished after their latest stored version, or with no stored version.

    A catalogue row is stale when the indicator has no latest stored date, or
    its live date is later than one of them.  Same-day republication is not
    stale.  ``ids`` limits the check to some indicators; empty means all.
    """
    live = _filter_ids(catalogue, ids).select("indicator_id", parse_dmy("date_updated").alias("live_date"))
    local = (
        latest_versions(manifest)
        .where(F.col("date_updated_local").isNotNull())
        .groupBy("indicator_id")
        .agg(F.min("date_updated_local").alias("_oldest_local"))
    )
    joined = live.join(local, "indicator_id", "left")
    stale = F.col("_oldest_local").isNull() | (F.col("live_date") > F.col("_oldest_local"))
    return joined.where(stale).select("indicator_id").distinct()


def expand_stale_pairs(catalogue: DataFrame, manifest: DataFrame, availability: DataFrame,
                       ids: Iterable[int] | None = None) -> DataFrame:
    """Every (stale indicator, listed area type) pair.

    Stale indicators missing from the availability feed give no pair.
    """
    stale = stale_indicators(catalogue, manifest, ids)
    return availability_pairs(availability).select(*PAIR).join(stale, "indicator_id", "left_semi")


def target_pair_sets(
    catalogue: DataFrame, areas: DataFrame, availability: DataFrame, manifest: DataFrame,
    errors: DataFrame, flag_updates: bool = True, flag_mismatch: bool = True,
    flag_errors: bool = True, ids: Iterable[int] | None = None, latest_only: bool = False,
    include_never_loaded: bool = False,
) -> dict[str, DataFrame]:
    """The enabled criteria as separate pair sets, keyed by reason."""
    sets = {}
    if flag_updates:
        sets["update"] = expand_stale_pairs(catalogue, manifest, availability, ids)
    if flag_mismatch:
        sets["mismatch"] = area_mismatch(manifest, areas, latest_only=latest_only).select(*PAIR)
    if flag_errors:
        sets["error"] = unresolved_errors(errors, manifest, include_never_loaded).select(*PAIR)
    return sets


def target_pairs(
    catalogue: DataFrame, areas: DataFrame, availability: DataFrame, manifest: DataFrame,
    errors: DataFrame, flag_updates: bool = True, flag_mismatch: bool = True,
    flag_errors: bool = True, **options,
) -> DataFrame:
    """The run's work list: distinct pairs of the enabled criteria, numbered by key.

    All criteria off gives an empty list.  Switching a criterion on never
    removes a pair.
    """
    sets = list(
        target_pair_sets(catalogue, areas, availability, manifest, errors,
                         flag_updates, flag_mismatch, flag_errors, **options).values()
    )
    if not sets:
        empty = manifest.sparkSession.createDataFrame([], "indicator_id bigint, area_id bigint")
        return empty.withColumn("pos", F.lit(None).cast("long"))
    pairs = sets[0]
    for s in sets[1:]:
        pairs = pairs.unionByName(s)
    pairs = pairs.distinct()
    return with_position(pairs, [F.col("indicator_id").asc_nulls_last(), F.col("area_id").asc_nulls_last()])


def limit_whole_indicators(work: DataFrame, n: int) -> DataFrame:
    """Cap an ordered work list at about ``n`` pairs without splitting an indicator.

    The indicator of the first pair past the cut is completed, so a cut that
    falls exactly between two indicators admits one more whole indicator.
    Zero means no limit; negative values are rejected.
    """
    if n < 0:
        raise ValueError(f"limit must be a non-negative integer, got {n}")
    if n == 0:
        return work
    total = work.select(F.max("pos")).scalar()
    cut = work.where(F.col("pos") == n + 1).select("indicator_id").scalar()
    within = F.col("indicator_id") <= cut
    # Pairs without an indicator sort last; a cut among them keeps every known indicator.
    past_known = cut.isNull() & F.col("indicator_id").isNotNull()
    return work.where(F.coalesce(total <= n, F.lit(True)) | within | past_known)


def target_pairs_by_reason(
    catalogue: DataFrame, areas: DataFrame, availability: DataFrame, manifest: DataFrame,
    errors: DataFrame,
) -> DataFrame:
    """The work list with the criteria that queued each pair and its last load's row count."""
    sets = target_pair_sets(catalogue, areas, availability, manifest, errors)
    tagged = None
    for reason, pairs in sets.items():
        flags = [F.lit(reason == r).alias(f"by_{r}") for r in ("update", "mismatch", "error")]
        part = pairs.select(*PAIR, *flags)
        tagged = part if tagged is None else tagged.unionByName(part)
    merged = tagged.groupBy(*PAIR).agg(
        F.max("by_update").alias("by_update"),
        F.max("by_mismatch").alias("by_mismatch"),
        F.max("by_error").alias("by_error"),
    )
    last = last_load_per_pair(manifest).select(*PAIR, F.col("last_rows").alias("expected_rows"))
    return merged.join(last, PAIR, "left")


def catalogue_vs_store_dates(catalogue: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per catalogued indicator: published date, newest stored version and days behind."""
    live = publication_dates(catalogue).withColumnRenamed("date_updated", "live_date")
    stored = (
        last_load_per_pair(manifest)
        .groupBy("indicator_id")
        .agg(F.max("date_updated_local").alias("stored_date"))
    )
    loaded = manifest.where(F.col("indicator_id").isNotNull()).select("indicator_id").distinct().withColumn("_any", F.lit(True))
    return (
        live.where(F.col("indicator_id").isNotNull())
        .join(stored, "indicator_id", "left")
        .join(loaded, "indicator_id", "left")
        .select(
            "indicator_id", "live_date", "stored_date",
            F.datediff("live_date", "stored_date").alias("days_behind"),
            F.col("_any").isNull().alias("never_loaded"),
        )
    )


def pair_status_board(
    catalogue: DataFrame, areas: DataFrame, availability: DataFrame, manifest: DataFrame,
    errors: DataFrame,
) -> DataFrame:
    """One status line per known pair: listed, last load, last failure, and the three flags.

    Stored and failed pairs count as known if their area type is; a missing
    indicator id is a value like any other.
    """
    known_area = F.col("area_id").isNotNull()
    yes = F.lit(True)
    found = [
        availability_pairs(availability).select(*PAIR, yes.alias("listed")),
        manifest.where(known_area).select(*PAIR).distinct(),
        last_load_per_pair(manifest).select(
            *PAIR, F.col("ingested_at").alias("last_load_at"), F.col("date_updated_local").alias("last_date")),
        errors.where(known_area).select(*PAIR, F.col("logged_at").alias("last_error_at")),
        area_mismatch(manifest, areas).select(*PAIR, yes.alias("mismatched")),
        unresolved_errors(errors, manifest).select(*PAIR, yes.alias("unresolved")),
    ]
    columns = ("listed", "last_load_at", "last_date", "last_error_at", "mismatched", "unresolved")
    board = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), found).groupBy(*PAIR).agg(
        *[F.max(c).alias(c) for c in columns])
    stale = stale_indicators(catalogue, manifest).select("indicator_id", yes.alias("stale"))

    def flag(c):
        return F.coalesce(F.col(c), F.lit(False)).alias(c)

    return board.join(stale, "indicator_id", "left").select(
        *PAIR, flag("listed"), "last_load_at", "last_date", "last_error_at",
        flag("stale"), flag("mismatched"), flag("unresolved"),
    )
