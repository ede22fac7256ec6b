"""Read-only reports on the store's current data and its version history.

Each job takes a session and the folder holding the tables.  Current data is
the rows of each pair's latest load, found with a broadcast semi-join against
the materialised load manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import history, reporting
from tidemark.plans.planning_jobs import _manifest
from tidemark.sources import tables


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return history.latest_facts(tables.facts(spark, folder), _manifest(spark, folder))


def england_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-national current values beside the national value."""
    return reporting.england_comparison(_current(spark, folder))


def indicator_trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per-place time series of current values with period-on-period change."""
    return reporting.indicator_trend_series(_current(spark, folder))


def area_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Places ranked by current value within each breakdown and period."""
    return reporting.area_rankings(_current(spark, folder))


def category_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """The highest and lowest population group of each place, indicator and period."""
    return reporting.category_inequality(_current(spark, folder))


def comparison_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows by comparison-with-England category at three levels."""
    return reporting.comparison_rollup(_current(spark, folder))


def parent_pooled_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and denominators pooled up to parent areas."""
    return reporting.parent_pooled_rates(_current(spark, folder))


def confidence_interval_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows whose value and confidence limits are out of order."""
    return reporting.confidence_interval_checks(_current(spark, folder))


def value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of current values."""
    return reporting.value_quantiles(_current(spark, folder))


def distinct_places_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct places per indicator over the whole history."""
    return reporting.distinct_places_estimate(tables.facts(spark, folder))


def latest_period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Periods covered by each pair's current data."""
    return reporting.latest_period_coverage(_current(spark, folder))


def enriched_latest_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows with catalogue metadata and the area-type name."""
    return reporting.enriched_latest_facts(
        _current(spark, folder), tables.catalogue_feed(spark, folder), tables.area_types(spark, folder)
    )


def version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows added, removed and unchanged between each pair's two latest loads."""
    return reporting.version_changes(tables.facts(spark, folder), _manifest(spark, folder))


def revised_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values the latest load revised compared with the load before it."""
    return reporting.revised_values(tables.facts(spark, folder), _manifest(spark, folder))


def publication_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Median gap between versions and the next expected publication."""
    return reporting.publication_cadence(_manifest(spark, folder))


def next_publication_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of each indicator's next publication date."""
    return reporting.next_publication_forecast(_manifest(spark, folder))


def place_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Directory of places from current rows."""
    return reporting.place_directory(_current(spark, folder))


def place_hierarchy_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's depth and root in the area hierarchy."""
    return reporting.place_hierarchy_depth(tables.facts(spark, folder))
