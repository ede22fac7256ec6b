"""Read-only planning and audit jobs over a folder of the loader's tables.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing runs until the caller acts on it.  These are the queries a
scheduled refresh and its monitoring dashboards run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import audit, history, planning
from tidemark.sources import tables


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return history.materialize(history.load_manifest(tables.facts(spark, folder)))


def load_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per load and label of the fact history, with its row count."""
    return history.load_manifest(tables.facts(spark, folder))


def last_load_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored pair's newest load time, that load's publication date and its number of loads."""
    return history.last_load_per_pair(_manifest(spark, folder)).drop("last_rows")


def latest_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows of every pair's latest load: the store's current data."""
    return history.latest_facts(tables.facts(spark, folder))


def fact_validity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored fact with the time spans in which it was current."""
    return history.fact_validity(tables.facts(spark, folder))


def facts_as_of(spark: SparkSession, folder: str, as_of: str = "2026-06-30 00:00:00") -> DataFrame:
    """What the store held as current at ``as_of``."""
    return history.facts_as_of(tables.facts(spark, folder), as_of)


def update_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair's loaded versions, latest load flagged, ordered by ``pos``."""
    return history.update_log(_manifest(spark, folder))


def latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator and publication date of each pair's latest load."""
    return history.latest_versions(_manifest(spark, folder))


def area_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose stored rows, in any load, carry an outdated area-type label."""
    return audit.area_mismatch(_manifest(spark, folder), tables.area_types(spark, folder))


def area_mismatch_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose latest load carries an outdated area-type label."""
    return audit.area_mismatch(_manifest(spark, folder), tables.area_types(spark, folder), latest_only=True)


def unresolved_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with a download error logged at or after their last load."""
    return audit.unresolved_errors(tables.errors(spark, folder), _manifest(spark, folder))


def unresolved_errors_with_never_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolved error pairs, including pairs that failed and were never loaded."""
    return audit.unresolved_errors(tables.errors(spark, folder), _manifest(spark, folder), include_never_loaded=True)


def catalogue_live_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalogue row's published date, parsed from its day/month/year text."""
    return planning.catalogue_live_dates(tables.catalogue_feed(spark, folder))


def live_local_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue dates beside the stored latest versions of each indicator."""
    return planning.live_local_dates(tables.catalogue_feed(spark, folder), _manifest(spark, folder))


def stale_indicators(spark: SparkSession, folder: str, ids=None) -> DataFrame:
    """Indicators republished since their stored version, or never loaded."""
    return planning.stale_indicators(tables.catalogue_feed(spark, folder), _manifest(spark, folder), ids)


def expand_stale_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Stale indicators expanded to every area type they are published for."""
    return planning.expand_stale_pairs(
        tables.catalogue_feed(spark, folder), _manifest(spark, folder), tables.availability(spark, folder)
    )


def availability_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The availability feed as distinct pairs, with how often each is listed."""
    return audit.availability_pairs(tables.availability(spark, folder))


def _planning_inputs(spark: SparkSession, folder: str):
    return (
        tables.catalogue_feed(spark, folder),
        tables.area_types(spark, folder),
        tables.availability(spark, folder),
        _manifest(spark, folder),
        tables.errors(spark, folder),
    )


def target_pairs(spark: SparkSession, folder: str, flag_updates: bool = True,
                 flag_mismatch: bool = True, flag_errors: bool = True) -> DataFrame:
    """The run's work list from the three criteria, numbered by ``pos``."""
    return planning.target_pairs(
        *_planning_inputs(spark, folder), flag_updates=flag_updates,
        flag_mismatch=flag_mismatch, flag_errors=flag_errors,
    )


def limited_refresh(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The work list capped at about ``n`` pairs without splitting an indicator."""
    return planning.limit_whole_indicators(planning.target_pairs(*_planning_inputs(spark, folder)), n)


def target_pairs_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """The work list with the criteria behind each pair and its last load's size."""
    return planning.target_pairs_by_reason(*_planning_inputs(spark, folder))


def pair_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """One status line per known pair."""
    return planning.pair_status_board(*_planning_inputs(spark, folder))


def catalogue_vs_store_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogued indicator: published date, stored version and days behind."""
    return planning.catalogue_vs_store_dates(tables.catalogue_feed(spark, folder), _manifest(spark, folder))


def publication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each version's publication to its load."""
    return history.publication_lag(_manifest(spark, folder))


def redundant_reloads(spark: SparkSession, folder: str) -> DataFrame:
    """Reloads that brought no new publication and no new label, per pair."""
    return history.redundant_reloads(_manifest(spark, folder))


def load_runs(spark: SparkSession, folder: str, gap_hours: float = 6) -> DataFrame:
    """Stored loads grouped into refresh runs by gaps in load time."""
    return history.load_runs(_manifest(spark, folder), gap_hours)


def stored_run_summary(spark: SparkSession, folder: str, gap_hours: float = 6) -> DataFrame:
    """Every stored refresh run in one line: when it ran, the pairs it loaded and the rows it appended."""
    return history.stored_run_summary(_manifest(spark, folder), gap_hours)


def pair_load_size_drift(spark: SparkSession, folder: str, shrink_ratio: float = 0.5) -> DataFrame:
    """Each pair's loads beside the previous load's row count, flagging loads that shrank."""
    return history.load_size_drift(_manifest(spark, folder), shrink_ratio)


def pair_row_skew(spark: SparkSession, folder: str) -> DataFrame:
    """How fact rows spread over indicators."""
    return history.pair_row_skew(_manifest(spark, folder))


def boundary_version_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each area type's labels over time and whether each is current."""
    return audit.boundary_version_timeline(_manifest(spark, folder), tables.area_types(spark, folder))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored labels that differ from the catalogue's only by case or outer spaces."""
    return audit.label_variants(_manifest(spark, folder), tables.area_types(spark, folder))


def national_code_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-national loads that still hold national comparator rows."""
    return audit.national_code_leaks(tables.facts(spark, folder))


def duplicate_rows_in_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows stored more than once within one load."""
    return audit.duplicate_rows_in_loads(tables.facts(spark, folder))


def conflicting_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Places reporting different values for one breakdown and period in one load."""
    return audit.conflicting_fact_rows(tables.facts(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers in facts, errors or availability that the catalogues do not know."""
    return audit.orphan_references(
        _manifest(spark, folder), tables.errors(spark, folder), tables.availability(spark, folder),
        tables.catalogue_feed(spark, folder), tables.area_types(spark, folder),
    )


def error_log_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per day and area type, with the still-unresolved pairs."""
    return audit.error_log_trends(tables.errors(spark, folder), _manifest(spark, folder))


def availability_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Published pairs never loaded, and stored pairs no longer published."""
    return audit.availability_gaps(tables.availability(spark, folder), _manifest(spark, folder))


def area_type_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Per area type: indicators published, indicators stored, rows and last load."""
    return audit.area_type_usage(
        tables.area_types(spark, folder), tables.availability(spark, folder), _manifest(spark, folder)
    )


def null_profile_by_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of missing values per indicator in its latest loads."""
    return audit.null_profile_by_indicator(history.latest_facts(tables.facts(spark, folder)))
