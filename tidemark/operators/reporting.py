"""Reports on the store's current data and on how versions change.

"Current rows" are the rows of each pair's latest load (``latest_facts``),
so sums never count a reload twice.  Every grouping or window here is keyed
by something finer than the indicator (a place, a breakdown, a period), so a
hot indicator spreads across tasks; the few per-indicator windows run over
one row per published version, not over fact rows.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.catalogue import enrichment_attributes
from tidemark.operators.history import keys_present, pair_loads
from tidemark.schemas import FACT_COLUMNS, NATIONAL_AREA_CODE, NATIONAL_AREA_ID, PAIR

BREAKDOWN = ["sex", "age", "category_type", "category"]
CELL = ["area_code", *BREAKDOWN, "time_period"]


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating nulls as equal values; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def england_comparison(current: DataFrame, national_code: str = NATIONAL_AREA_CODE,
                       national_area_id: int = NATIONAL_AREA_ID) -> DataFrame:
    """Each sub-national current value beside the national value for the same breakdown and period."""
    keys = ["indicator_id", *BREAKDOWN, "time_period"]
    national = (
        current.where((F.col("area_id") == national_area_id) & (F.col("area_code") == national_code))
        .groupBy(*keys)
        .agg(F.count_distinct("value").alias("_n"), F.max("value").alias("_v"))
        .select(*keys, F.when(F.col("_n") == 1, F.col("_v")).alias("england_value"))
    )
    local = current.where(F.col("area_id") != national_area_id).select(
        "indicator_id", "area_id", "area_code", *BREAKDOWN, "time_period", "value"
    )
    joined = _null_safe_join(local, national, keys)
    return joined.select(
        "indicator_id", "area_id", "area_code", *BREAKDOWN, "time_period", "value", "england_value",
        (F.col("value") - F.col("england_value")).alias("difference"),
        F.when(F.col("england_value") != 0, F.col("value") / F.col("england_value")).alias("ratio"),
    )


def indicator_trend_series(current: DataFrame) -> DataFrame:
    """Per-place series of current values with the change from the previous period."""
    series = ["indicator_id", "area_id", "area_code", *BREAKDOWN]
    # One shuffle by series serves both the per-period aggregate and the window.
    points = (
        current.where(F.col("area_code").isNotNull() & F.col("time_period_sortable").isNotNull())
        .repartition(*series)
        .groupBy(*series, "time_period_sortable")
        .agg(
            F.min("time_period").alias("time_period"),
            F.count_distinct("value").alias("n_values"),
            F.max("value").alias("_v"),
        )
        .withColumn("value", F.when(F.col("n_values") == 1, F.col("_v")))
    )
    w = Window.partitionBy(*series).orderBy("time_period_sortable")
    return points.select(
        *series, "time_period_sortable", "time_period", "n_values", "value",
        F.lag("time_period_sortable").over(w).alias("previous_sortable"),
        F.lag("value").over(w).alias("previous_value"),
    ).withColumn("change", F.col("value") - F.col("previous_value"))


def area_rankings(current: DataFrame, national_code: str = NATIONAL_AREA_CODE) -> DataFrame:
    """Places ranked by current value within indicator, area type, breakdown and period."""
    group = ["indicator_id", "area_id", *BREAKDOWN, "time_period"]
    # One shuffle by group serves both the per-place aggregate and the ranking window.
    places = (
        current.where(
            F.col("value").isNotNull() & F.col("area_code").isNotNull() & (F.col("area_code") != national_code)
        )
        .repartition(*group)
        .groupBy(*group, "area_code")
        .agg(F.max("value").alias("value"))
    )
    w = Window.partitionBy(*group)
    return places.select(
        *group, "area_code", "value",
        F.rank().over(w.orderBy(F.col("value").desc())).cast("long").alias("rank"),
        F.count(F.lit(1)).over(w).alias("n_places"),
    )


def category_inequality(current: DataFrame) -> DataFrame:
    """How far apart a place's population groups are on each indicator, such as the most and least deprived.

    Compares the categories of one category type.  One with several distinct
    values is left out, and a row needs two categories that remain.  Of
    categories with the same value, the first in code-point order is named.
    """
    group = ["indicator_id", "area_id", "area_code", "sex", "age", "category_type", "time_period"]
    # One shuffle by group serves both the per-category aggregate and the comparison.
    categories = (
        current.where(F.col("category_type").isNotNull() & F.col("category").isNotNull()
                      & F.col("value").isNotNull() & ~F.isnan("value"))
        .repartition(*group)
        .groupBy(*group, "category")
        .agg(F.min("value").alias("value"), F.max("value").alias("_other"))
        .where(F.col("value") == F.col("_other"))
    )
    high, low = F.col("_high"), F.col("_low")
    return (
        categories.groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("n_categories"),
            F.min(F.struct((-F.col("value")).alias("minus"), "category")).alias("_high"),
            F.min(F.struct("value", "category")).alias("_low"),
        )
        .where(F.col("n_categories") >= 2)
        .select(
            *group, "n_categories",
            high["category"].alias("highest_category"), (-high["minus"]).alias("highest_value"),
            low["category"].alias("lowest_category"), low["value"].alias("lowest_value"),
            (-high["minus"] - low["value"]).alias("difference"),
            F.when(low["value"] != 0, -high["minus"] / low["value"]).alias("ratio"),
        )
    )


def comparison_rollup(current: DataFrame) -> DataFrame:
    """Current rows counted by comparison-with-England category at three levels."""
    rows = current.select("indicator_id", "area_id",
                          F.col("compared_to_england_value_or_percentiles").alias("comparison"))
    sets = [["indicator_id", "area_id", "comparison"], ["indicator_id", "comparison"], ["comparison"]]
    counted = rows.groupingSets(sets, "indicator_id", "area_id", "comparison").agg(
        F.count(F.lit(1)).alias("n_rows"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "pair").when(F.col("_gid") == 2, "indicator").otherwise("all")
    labelled = counted.withColumn("level", level)
    total = F.sum("n_rows").over(Window.partitionBy("level", "indicator_id", "area_id"))
    return labelled.select(
        "level", "indicator_id", "area_id", "comparison", "n_rows",
        (F.col("n_rows") / total).alias("share"),
    )


def parent_pooled_rates(current: DataFrame) -> DataFrame:
    """Counts and denominators of places pooled up to their parent area."""
    group = ["indicator_id", "area_id", "parent_code", *BREAKDOWN, "time_period"]
    rows = current.where(F.col("parent_code").isNotNull() & F.col("area_code").isNotNull()).dropDuplicates(
        [c for c in FACT_COLUMNS if c in current.columns]
    )
    pooled = F.col("count").isNotNull() & F.col("denominator").isNotNull() & (F.col("denominator") > 0)
    out = rows.groupBy(*group).agg(
        F.count_distinct("area_code").alias("n_places"),
        F.count(F.when(pooled, 1)).alias("n_pooled"),
        F.sum(F.when(pooled, F.col("count"))).cast("decimal(38,0)").alias("sum_count"),
        F.sum(F.when(pooled, F.col("denominator"))).cast("decimal(38,0)").alias("sum_denominator"),
    )
    return out.withColumn(
        "pooled_rate",
        F.when(F.col("n_pooled") > 0, F.col("sum_count").cast("double") / F.col("sum_denominator").cast("double")),
    )


def confidence_interval_checks(current: DataFrame) -> DataFrame:
    """Current rows whose value and confidence limits are out of order, one row per broken rule."""
    lo95, up95 = F.col("lower_ci_95_0_limit"), F.col("upper_ci_95_0_limit")
    lo998, up998 = F.col("lower_ci_99_8_limit"), F.col("upper_ci_99_8_limit")
    value = F.col("value")
    rules: list[tuple[str, Column]] = [
        ("low95_above_value", lo95 > value),
        ("value_above_up95", value > up95),
        ("low998_above_low95", lo998 > lo95),
        ("up95_above_up998", up95 > up998),
        ("low95_above_up95", lo95 > up95),
    ]
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (
        current.select("indicator_id", "area_id", "area_code", "sex", "age", "category", "time_period",
                       "value", F.explode(broken).alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def value_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of current values per indicator, area type and period.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregation runs before the shuffle; its rank error is at most
    ``n / accuracy``.
    """
    values = current.where(F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return values.groupBy("indicator_id", "area_id", "time_period").agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("_q")
    ).select(
        "indicator_id", "area_id", "time_period", "n_values",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
    )


def distinct_places_estimate(facts: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct places each indicator has reported across all loads.

    A mergeable HLL sketch per indicator: exact while the count is small and
    within a few percent beyond, with constant memory per group however many
    loads repeat the same places.
    """
    return facts.groupBy("indicator_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("area_code", lg_k)).alias("places_estimate"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def latest_period_coverage(current: DataFrame) -> DataFrame:
    """Per stored pair: periods covered by current data and places reporting the newest."""
    per_period = (
        current.where(F.col("time_period_sortable").isNotNull())
        .groupBy(*PAIR, "time_period_sortable")
        .agg(F.min("time_period").alias("_label"), F.count_distinct("area_code").alias("_places"))
    )
    return per_period.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.min("time_period_sortable").alias("first_sortable"),
        F.min_by("_label", "time_period_sortable").alias("first_period"),
        F.max("time_period_sortable").alias("last_sortable"),
        F.max_by("_label", "time_period_sortable").alias("last_period"),
        F.max_by("_places", "time_period_sortable").alias("places_last"),
    ).select(*PAIR, "n_periods", "first_sortable", "first_period", "last_sortable", "last_period", "places_last")


def enriched_latest_facts(current: DataFrame, catalogue: DataFrame, areas: DataFrame) -> DataFrame:
    """Current rows with indicator metadata and the area-type name attached."""
    attrs = enrichment_attributes(catalogue, ["unit", "value_type", "polarity", "simple_name"])
    names = areas.groupBy("area_id").agg(F.max("name").alias("area_type_name"))
    return (
        current.select("indicator_id", "area_id", "area_code", "time_period", "value")
        .join(attrs, "indicator_id", "left")
        .join(names, "area_id", "left")
        .select("indicator_id", "area_id", "area_code", "time_period", "value",
                "unit", "value_type", "polarity", "simple_name", "area_type_name")
    )


def _last_two_loads(manifest: DataFrame) -> DataFrame:
    """The latest (rank 1) and previous (rank 2) load of every pair with two or more loads."""
    w = Window.partitionBy(*PAIR).orderBy(F.col("ingested_at").desc())
    ranked = pair_loads(manifest).select(
        *PAIR, "ingested_at", "date_updated_local", F.row_number().over(w).alias("_rank"),
        F.count(F.lit(1)).over(Window.partitionBy(*PAIR)).alias("_loads"),
    )
    return ranked.where((F.col("_rank") <= 2) & (F.col("_loads") >= 2))


def version_changes(facts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows added, removed and unchanged between each pair's two most recent loads.

    Rows are compared as multisets on every column but the load time and the
    publication date.  The comparison groups by the whole row, so the work
    spreads evenly whatever the pair.
    """
    loads = _last_two_loads(manifest)
    keys = loads.select(*PAIR, "ingested_at", "_rank")
    rows = keys_present(facts).join(keys, [*PAIR, "ingested_at"])
    compared = [c for c in FACT_COLUMNS if c not in ("ingested_at", "date_updated_local")]
    counts = rows.groupBy(*compared).agg(
        F.count(F.when(F.col("_rank") == 1, 1)).alias("_in_l"),
        F.count(F.when(F.col("_rank") == 2, 1)).alias("_in_p"),
    )
    same = F.least("_in_l", "_in_p")
    per_pair = counts.groupBy(*PAIR).agg(
        F.sum(F.col("_in_l") - same).alias("rows_added"),
        F.sum(F.col("_in_p") - same).alias("rows_removed"),
        F.sum(same).alias("rows_same"),
    )
    summary = loads.groupBy(*PAIR).agg(
        F.max(F.when(F.col("_rank") == 2, F.col("ingested_at"))).alias("previous_at"),
        F.max(F.when(F.col("_rank") == 1, F.col("ingested_at"))).alias("latest_at"),
        F.max(F.when(F.col("_rank") == 1, F.col("date_updated_local"))).alias("_dl"),
        F.max(F.when(F.col("_rank") == 2, F.col("date_updated_local"))).alias("_dp"),
    )
    return summary.join(per_pair, PAIR, "left").select(
        *PAIR, "previous_at", "latest_at",
        F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
        F.coalesce("rows_removed", F.lit(0)).cast("long").alias("rows_removed"),
        F.coalesce("rows_same", F.lit(0)).cast("long").alias("rows_same"),
        (~F.col("_dl").eqNullSafe(F.col("_dp"))).alias("date_changed"),
    )


def revised_values(facts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Cells whose single value the latest load changed compared with the load before."""
    loads = _last_two_loads(manifest)
    keys = loads.select(*PAIR, "ingested_at", "_rank")
    rows = keys_present(facts).join(keys, [*PAIR, "ingested_at"])
    per_load = rows.groupBy(*PAIR, *CELL, "_rank", "ingested_at").agg(
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("_distinct"),
        F.max("value").alias("_v"),
    ).where(F.col("_distinct") == 1)
    both = per_load.groupBy(*PAIR, *CELL).agg(
        F.count(F.lit(1)).alias("_loads"),
        F.max(F.when(F.col("_rank") == 2, F.col("_v"))).alias("old_value"),
        F.max(F.when(F.col("_rank") == 1, F.col("_v"))).alias("new_value"),
        F.max(F.when(F.col("_rank") == 2, F.col("ingested_at"))).alias("previous_at"),
        F.max(F.when(F.col("_rank") == 1, F.col("ingested_at"))).alias("latest_at"),
    )
    return both.where((F.col("_loads") == 2) & ~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        *PAIR, *CELL, "old_value", "new_value", "previous_at", "latest_at"
    )


def _versions(manifest: DataFrame) -> DataFrame:
    """Distinct non-null publication dates per indicator, with the gap to the previous one."""
    versions = (
        manifest.where(F.col("date_updated_local").isNotNull())
        .select("indicator_id", F.col("date_updated_local").alias("d")).distinct()
    )
    w = Window.partitionBy("indicator_id").orderBy("d")
    return versions.withColumn("_gap", F.datediff("d", F.lag("d").over(w)))


def publication_cadence(manifest: DataFrame) -> DataFrame:
    """Median gap between each indicator's versions and the date of the next expected one."""
    return (
        _versions(manifest).groupBy("indicator_id").agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.max("d").alias("last_date"),
            F.median("_gap").cast("double").alias("median_gap_days"),
        )
        .withColumn(
            "next_expected",
            F.when(F.col("median_gap_days").isNotNull(),
                   F.date_add("last_date", F.floor("median_gap_days").cast("int"))),
        )
    )


def next_publication_forecast(manifest: DataFrame) -> DataFrame:
    """Forecast of each indicator's next publication date, strictly after its last.

    The indicator's own median gap between versions, or, with a single
    version, the median gap of all indicators (the catalogue's typical
    cadence); never less than one day.
    """
    cadence = publication_cadence(manifest)
    overall = _versions(manifest).select(F.median("_gap")).scalar()
    gap = F.coalesce(F.col("median_gap_days"), overall.cast("double"), F.lit(365.0))
    step = F.greatest(F.round(gap).cast("int"), F.lit(1))
    return cadence.select(
        "indicator_id", "n_versions", F.col("last_date").alias("last_published"),
        F.date_add("last_date", step).alias("next_published"),
    )


def place_directory(current: DataFrame) -> DataFrame:
    """One row per place: its usual name, area types and parents from current rows."""
    rows = current.where(F.col("area_code").isNotNull())
    names = rows.where(F.col("area_name").isNotNull()).groupBy("area_code", "area_name").agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("area_code").orderBy(F.col("_n").desc(), F.col("area_name").asc())
    usual = names.withColumn("_r", F.row_number().over(w)).groupBy("area_code").agg(
        F.max(F.when(F.col("_r") == 1, F.col("area_name"))).alias("area_name"),
        F.count(F.lit(1)).alias("n_names"),
    )
    per_place = rows.groupBy("area_code").agg(
        F.array_sort(F.collect_set("area_id")).alias("area_ids"),
        F.array_sort(F.collect_set("parent_code")).alias("parent_codes"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return per_place.join(usual, "area_code", "left").select(
        "area_code", "area_name", F.coalesce("n_names", F.lit(0)).cast("long").alias("n_names"),
        "area_ids", "parent_codes", "n_rows",
    )


def place_hierarchy_depth(facts: DataFrame) -> DataFrame:
    """Each place's distance up its parent chain to a root, and that root.

    A breadth-first walk down from the roots, one join per level.  Each
    level's result is checkpointed to the session's checkpoint folder, which
    cuts the lineage so that a lost executor recomputes one level, not the
    whole walk.  Codes on a cycle with no way to a root get nulls.
    """
    edges = (
        facts.where(F.col("area_code").isNotNull() & F.col("parent_code").isNotNull()
                    & (F.col("area_code") != F.col("parent_code")))
        .select(F.col("area_code").alias("child"), F.col("parent_code").alias("parent"))
        .distinct()
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    codes = edges.select(F.col("child").alias("code")).union(edges.select(F.col("parent").alias("code"))).distinct()
    has_parent = edges.select(F.col("child").alias("code")).distinct()
    reached = (
        codes.join(has_parent, "code", "left_anti")
        .select("code", F.lit(0).cast("long").alias("depth"), F.col("code").alias("root_code"))
        .checkpoint()
    )
    frontier = reached
    for level in count(1):
        step = (
            frontier.join(edges, frontier["code"] == edges["parent"])
            .groupBy(F.col("child").alias("code"))
            .agg(F.min("root_code").alias("root_code"))
            .join(reached.select("code"), "code", "left_anti")
            .select("code", F.lit(level).cast("long").alias("depth"), "root_code")
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.union(step)
        frontier = step
    return codes.join(reached, "code", "left").select(
        F.col("code").alias("area_code"), "depth", "root_code"
    )
