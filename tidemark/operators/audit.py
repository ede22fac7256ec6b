"""Monitoring views over the store: outdated boundary labels, unresolved errors, data checks.

The boundary and error checks read the load manifest and the small
catalogues, never the fact rows.  Checks that must look at rows (duplicates,
conflicting values, national rows left in sub-national loads) aggregate with
keys that include the place, so a hot indicator spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.history import (
    keys_present,
    last_load_per_pair,
    latest_load_keys,
)
from tidemark.schemas import FACT_COLUMNS, NATIONAL_AREA_CODE, NATIONAL_AREA_ID, PAIR


def _current_labels(areas: DataFrame) -> DataFrame:
    return areas.where(F.col("short").isNotNull() & F.col("area_id").isNotNull()).select(
        "area_id", F.col("short").alias("area_type_meta")
    )


def area_mismatch(manifest: DataFrame, areas: DataFrame, latest_only: bool = False) -> DataFrame:
    """Pairs whose stored rows carry a label other than the catalogue's current short label.

    Labels compare exactly.  By default every load counts, so a pair stays
    reported after a reload with the new label; ``latest_only`` looks only at
    each pair's latest load, so reloaded pairs clear.
    """
    loads = manifest.where(F.col("area_id").isNotNull() & F.col("area_type").isNotNull())
    if latest_only:
        loads = loads.join(latest_load_keys(manifest), [*PAIR, "ingested_at"], "left_semi")
    return (
        loads.join(_current_labels(areas), "area_id")
        .where(F.col("area_type") != F.col("area_type_meta"))
        .select(
            "indicator_id", "area_id",
            F.col("area_type").alias("area_type_data"), "area_type_meta",
        )
        .distinct()
    )


def unresolved_errors(
    errors: DataFrame, manifest: DataFrame, include_never_loaded: bool = False
) -> DataFrame:
    """Pairs with a download error logged at or after their last load.

    An error at the same instant as the load counts as unresolved.  Pairs that
    failed and were never loaded are left out unless ``include_never_loaded``,
    which adds them with ``never_loaded`` true.
    """
    last = last_load_per_pair(manifest).select(*PAIR, F.col("ingested_at").alias("_last"))
    logged = keys_present(errors).select(*PAIR, "logged_at")
    joined = logged.join(last, PAIR, "left")
    after_load = F.col("logged_at") >= F.col("_last")
    if not include_never_loaded:
        return joined.where(after_load).select(*PAIR).distinct()
    never = F.col("_last").isNull()
    return (
        joined.where(after_load | never)
        .select(*PAIR, never.alias("never_loaded"))
        .distinct()
    )


def boundary_version_timeline(manifest: DataFrame, areas: DataFrame) -> DataFrame:
    """Each area type's labels: first and last load, pairs using it, and whether it is current."""
    labels = (
        manifest.where(F.col("area_id").isNotNull() & F.col("area_type").isNotNull())
        .groupBy("area_id", "area_type")
        .agg(
            F.min("ingested_at").alias("first_loaded"),
            F.max("ingested_at").alias("last_loaded"),
            F.count_distinct("indicator_id").alias("n_pairs"),
        )
    )
    current = _current_labels(areas)
    return (
        labels.join(current, "area_id", "left")
        .select(
            "area_id", "area_type", "first_loaded", "last_loaded", "n_pairs",
            F.coalesce(F.col("area_type") == F.col("area_type_meta"), F.lit(False)).alias("is_current"),
        )
    )


def label_variants(manifest: DataFrame, areas: DataFrame) -> DataFrame:
    """Stored labels that differ from the catalogue's only by case or surrounding white space."""
    def canon(c):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    labels = (
        manifest.where(F.col("area_id").isNotNull() & F.col("area_type").isNotNull())
        .groupBy("area_id", "area_type")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return (
        labels.join(_current_labels(areas), "area_id")
        .where(
            (F.col("area_type") != F.col("area_type_meta"))
            & (canon(F.col("area_type")) == canon(F.col("area_type_meta")))
        )
        .select("area_id", "area_type", F.col("area_type_meta").alias("short"), "n_rows")
    )


def national_code_leaks(facts: DataFrame, national_code: str = NATIONAL_AREA_CODE,
                        national_area_id: int = NATIONAL_AREA_ID) -> DataFrame:
    """Loads of sub-national area types that still hold national comparator rows."""
    return (
        facts.where(
            (F.col("area_code") == national_code)
            & F.col("area_id").isNotNull()
            & (F.col("area_id") != national_area_id)
        )
        .groupBy(*PAIR, "ingested_at")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _row_identity(facts: DataFrame) -> list:
    # NaN equals NaN when grouping in Spark, and nulls group together.
    return [c for c in FACT_COLUMNS if c in facts.columns]


def duplicate_rows_in_loads(facts: DataFrame) -> DataFrame:
    """Fact rows stored more than once within the same load.

    The grouping key is the whole row, so copies of one hot indicator hash to
    many partitions; partial aggregation collapses them before the shuffle.
    """
    return (
        facts.groupBy(*_row_identity(facts))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*PAIR, "ingested_at", "area_code", "time_period", "copies")
    )


def dedupe_counts(facts: DataFrame) -> DataFrame:
    """Rows before and after removing exact copies, per load (null area as a value)."""
    distinct_rows = facts.groupBy(*_row_identity(facts)).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct_rows.groupBy(*PAIR, "ingested_at").agg(
        F.sum("_copies").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    )


CELL = ["area_code", "sex", "age", "category_type", "category", "time_period"]


def conflicting_fact_rows(facts: DataFrame) -> DataFrame:
    """Places in one load that report different values for the same breakdown and period.

    Null and NaN each count as a value of their own.
    """
    group = [*PAIR, "ingested_at", *CELL]
    tagged = facts.select(
        *group,
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.isnan("value"), F.lit("nan"))
        .otherwise(F.lit("num")).alias("_kind"),
        "value",
    )
    per_value = tagged.groupBy(*group, "_kind", "value").agg(F.count(F.lit(1)).alias("_n"))
    ordinary = F.when(F.col("_kind") == "num", F.col("value"))
    return (
        per_value.groupBy(*group)
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_values"),
            F.min(ordinary).alias("min_value"),
            F.max(ordinary).alias("max_value"),
        )
        .where(F.col("n_values") > 1)
    )


def orphan_references(
    manifest: DataFrame, errors: DataFrame, availability: DataFrame,
    catalogue: DataFrame, areas: DataFrame,
) -> DataFrame:
    """Identifiers used by facts, errors or availability that the catalogues do not know."""
    known_ind = catalogue.select("indicator_id").where(F.col("indicator_id").isNotNull()).distinct()
    known_area = areas.select("area_id").where(F.col("area_id").isNotNull()).distinct()

    fact_ind = manifest.groupBy("indicator_id").agg(F.sum("n_rows").alias("n_rows"))
    fact_area = manifest.groupBy(F.col("area_id").alias("indicator_id")).agg(F.sum("n_rows").alias("n_rows"))
    err_ind = errors.groupBy("indicator_id").agg(F.count(F.lit(1)).alias("n_rows"))
    err_area = errors.groupBy(F.col("area_id").alias("indicator_id")).agg(F.count(F.lit(1)).alias("n_rows"))
    listed = availability.select(
        "indicator_id", F.explode(F.array_distinct("area_ids")).alias("area_id")
    )
    av_ind = availability.groupBy("indicator_id").agg(F.count(F.lit(1)).alias("n_rows"))
    av_area = listed.groupBy(F.col("area_id").alias("indicator_id")).agg(F.count(F.lit(1)).alias("n_rows"))

    def unknown(df, known, known_col, source, kind):
        k = known.withColumnRenamed(known_col, "indicator_id")
        return (
            df.where(F.col("indicator_id").isNotNull())
            .join(k, "indicator_id", "left_anti")
            .select(F.lit(source).alias("source"), F.lit(kind).alias("kind"),
                    F.col("indicator_id").alias("id"), F.col("n_rows").cast("long"))
        )

    parts = [
        unknown(fact_ind, known_ind, "indicator_id", "facts", "indicator"),
        unknown(fact_area, known_area, "area_id", "facts", "area_type"),
        unknown(err_ind, known_ind, "indicator_id", "errors", "indicator"),
        unknown(err_area, known_area, "area_id", "errors", "area_type"),
        unknown(av_ind, known_ind, "indicator_id", "availability", "indicator"),
        unknown(av_area, known_area, "area_id", "availability", "area_type"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def error_log_trends(errors: DataFrame, manifest: DataFrame) -> DataFrame:
    """Failures per day and area type, with how many of their pairs are still unresolved."""
    open_pairs = unresolved_errors(errors, manifest).withColumn("_open", F.lit(True))
    daily = errors.select(F.to_date("logged_at").alias("day"), *PAIR)
    per_pair = daily.groupBy("day", *PAIR).agg(F.count(F.lit(1)).alias("_n"))
    flagged = per_pair.join(open_pairs, PAIR, "left")
    return flagged.groupBy("day", "area_id").agg(
        F.sum("_n").alias("n_errors"),
        F.count_distinct("indicator_id").alias("n_pairs"),
        F.count_distinct(F.when(F.col("_open") & F.col("area_id").isNotNull(), F.col("indicator_id"))).alias("n_unresolved"),
    )


def availability_pairs(availability: DataFrame) -> DataFrame:
    """Distinct (indicator, area type) pairs of the availability feed, with repeat counts."""
    return (
        availability.select("indicator_id", F.explode("area_ids").alias("area_id"))
        .where(F.col("area_id").isNotNull())
        .groupBy("indicator_id", "area_id")
        .agg(F.count(F.lit(1)).cast("int").alias("times_listed"))
    )


def availability_gaps(availability: DataFrame, manifest: DataFrame) -> DataFrame:
    """Pairs published but never loaded, and stored pairs no longer published."""
    published = availability_pairs(availability).select(*PAIR).withColumn("_pub", F.lit(True))
    stored = keys_present(manifest).select(*PAIR).distinct().withColumn("_stored", F.lit(True))
    both = published.join(stored, PAIR, "full")
    return both.where(F.col("_pub").isNull() | F.col("_stored").isNull()).select(
        *PAIR,
        F.when(F.col("_stored").isNull(), F.lit("never_loaded")).otherwise(F.lit("not_published")).alias("gap"),
    )


def area_type_usage(areas: DataFrame, availability: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per catalogued area type: indicators published for it, indicators stored, rows and last load."""
    published = (
        availability_pairs(availability).groupBy("area_id")
        .agg(F.count_distinct("indicator_id").alias("published"))
    )
    stored = (
        manifest.where(F.col("area_id").isNotNull())
        .groupBy("area_id")
        .agg(
            F.count_distinct("indicator_id").alias("stored"),
            F.sum("n_rows").alias("stored_rows"),
            F.max("ingested_at").alias("last_load_at"),
        )
    )
    return (
        areas.select("area_id", "short")
        .join(published, "area_id", "left")
        .join(stored, "area_id", "left")
        .select(
            "area_id", "short",
            F.coalesce("published", F.lit(0)).cast("long").alias("published"),
            F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
            F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
            "last_load_at",
        )
    )


def null_profile_by_indicator(current: DataFrame) -> DataFrame:
    """Share of missing values per indicator over its latest loads."""
    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    return current.groupBy("indicator_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        share(F.col("value").isNull()).alias("null_value"),
        share(F.col("lower_ci_95_0_limit").isNull() | F.col("upper_ci_95_0_limit").isNull()).alias("null_ci95"),
        share(F.col("count").isNull()).alias("null_count"),
        share(F.col("area_code").isNull()).alias("null_area_code"),
    )
