"""From downloaded feed text to typed fact rows, and what each download delivered.

Downloads are staged as text rows tagged with the requested pair and the
attempt.  Loading them is one plan for all pairs: missing-value tokens become
nulls, national comparator rows are dropped from sub-national downloads,
identical rows within a requested pair collapse, and the text is cast to the
fact table's types, failing the job on a number that does not parse.  The
deduplication shuffles on the whole row, so a pair holding a large share of
the rows still spreads over every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cleaning import null_if_token, strict_cast
from tidemark.operators.planning import publication_dates
from tidemark.schemas import (
    FACT_COLUMNS,
    FEED_COLUMNS,
    FEED_TYPES,
    MAX_ATTEMPTS,
    NATIONAL_AREA_CODE,
    NATIONAL_AREA_ID,
    PAIR,
)

REQUEST = ["req_indicator_id", "req_area_id"]
STAGING = ["req_indicator_id", "req_area_id", "attempt", "fetched_at"]


def check_feed_columns(fetched: DataFrame) -> None:
    """Fail when the staged download has columns other than the declared feed columns."""
    unknown = [c for c in fetched.columns if c not in FEED_COLUMNS and c not in STAGING]
    if unknown:
        raise ValueError(f"unknown feed columns: {unknown}")


def normalize_feed(fetched: DataFrame) -> DataFrame:
    """Staging columns plus the 27 feed columns with missing-value tokens made null.

    Columns absent from the download are added as nulls.
    """
    check_feed_columns(fetched)
    present = set(fetched.columns)
    feed = [
        (null_if_token(F.col(c)) if c in present else F.lit(None).cast("string")).alias(c)
        for c in FEED_COLUMNS
    ]
    staging = [F.col(c) for c in STAGING if c in present]
    return fetched.select(*staging, *feed)


def type_feed(normalized: DataFrame) -> DataFrame:
    """Cast the normalized feed text to the stored types.

    Counts and denominators round half away from zero; text that does not
    parse as its column's type fails the job.
    """
    typed = [
        (strict_cast(F.col(c), t, c) if t.simpleString() != "string" else F.col(c)).alias(c)
        for c, t in FEED_TYPES
    ]
    rest = [F.col(c) for c in normalized.columns if c not in FEED_COLUMNS]
    return normalized.select(*rest, *typed)


def conform_fetched_rows(fetched: DataFrame) -> DataFrame:
    """Every staged row in the fact table's declared types, before any filtering."""
    return type_feed(normalize_feed(fetched))


def national_filter(
    normalized: DataFrame, national_code: str = NATIONAL_AREA_CODE,
    national_area_id: int = NATIONAL_AREA_ID,
) -> DataFrame:
    """Drop national comparator rows unless the nation's own area type was requested.

    A null area code is kept.
    """
    is_national = F.coalesce(F.col("area_code") == national_code, F.lit(False))
    return normalized.where((F.col("req_area_id") == national_area_id) | ~is_national)


def prepare_batch(fetched: DataFrame, catalogue: DataFrame, run_ts) -> DataFrame:
    """Clean, filter, deduplicate and stamp staged downloads into fact rows.

    Pairs of indicators missing from the catalogue are dropped.  Each row gets
    the requested area type, the indicator's greatest valid publication date
    and the run's load time ``run_ts``.
    """
    dates = publication_dates(catalogue).withColumnRenamed("indicator_id", "req_indicator_id")
    known = fetched.join(dates.select("req_indicator_id"), "req_indicator_id", "left_semi")
    cleaned = national_filter(normalize_feed(known)).dropDuplicates([*REQUEST, *FEED_COLUMNS])
    typed = type_feed(cleaned.select(*REQUEST, *FEED_COLUMNS))
    stamped = typed.join(dates, "req_indicator_id").select(
        *[
            F.col("req_area_id").alias("area_id") if c == "area_id"
            else F.col("date_updated").alias("date_updated_local") if c == "date_updated_local"
            else F.lit(run_ts).cast("timestamp_ntz").alias("ingested_at") if c == "ingested_at"
            else F.col(c)
            for c in FACT_COLUMNS
        ],
        F.col("req_indicator_id"),
    )
    return stamped


def prepared_facts(fetched: DataFrame, catalogue: DataFrame, run_ts) -> DataFrame:
    """``prepare_batch`` in the fact table's 30 columns."""
    return prepare_batch(fetched, catalogue, run_ts).select(*FACT_COLUMNS)


def prepared_pair_counts(prepared: DataFrame) -> DataFrame:
    """Rows prepared per requested pair (named indicator_id, area_id)."""
    return prepared.groupBy(F.col("req_indicator_id").alias("indicator_id"), "area_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def national_row_filter_report(fetched: DataFrame) -> DataFrame:
    """Per requested pair: rows in, national rows dropped, duplicates collapsed, rows out."""
    normalized = normalize_feed(fetched)
    is_national = F.coalesce(F.col("area_code") == NATIONAL_AREA_CODE, F.lit(False)) & (
        F.col("req_area_id") != NATIONAL_AREA_ID
    )
    per_row = normalized.groupBy(*REQUEST, *FEED_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"), F.max(is_national).alias("_national")
    )
    return per_row.groupBy(
        F.col("req_indicator_id").alias("indicator_id"), F.col("req_area_id").alias("area_id")
    ).agg(
        F.sum("_copies").alias("rows_in"),
        F.coalesce(F.sum(F.when(F.col("_national"), F.col("_copies"))), F.lit(0)).cast("long").alias("national_dropped"),
        F.coalesce(F.sum(F.when(~F.col("_national"), F.col("_copies") - 1)), F.lit(0)).cast("long").alias("duplicates_dropped"),
        F.count(F.when(~F.col("_national"), 1)).alias("rows_out"),
    )


def received_counts(fetched: DataFrame) -> DataFrame:
    """Staged rows per requested pair and attempt."""
    return fetched.groupBy(
        F.col("req_indicator_id").alias("indicator_id"),
        F.col("req_area_id").alias("area_id"),
        "attempt",
    ).agg(F.count(F.lit(1)).alias("n"))


def fetch_outcomes(attempts: DataFrame, fetched: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Each requested pair's attempts, whether and when one succeeded, and rows delivered.

    A pair with more than ``max_attempts`` attempts fails the job; a failed
    pair never does.
    """
    return outcomes_from_counts(attempts, received_counts(fetched), max_attempts)


def outcomes_from_counts(attempts: DataFrame, received: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """``fetch_outcomes`` from attempt rows and staged row counts per (pair, attempt)."""
    per_pair = attempts.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("succeeded").alias("succeeded"),
        F.min(F.when(F.col("succeeded"), F.struct("attempt", "rows_returned"))).alias("_ok"),
    )
    got = received.select(*PAIR, F.col("attempt").alias("_ok_attempt"), F.col("n").alias("_received"))
    too_many = F.raise_error(
        F.concat(F.lit(f"more than {max_attempts} download attempts for pair "),
                 F.col("indicator_id").cast("string"), F.lit("/"), F.col("area_id").cast("string"))
    )
    joined = per_pair.withColumn("_ok_attempt", F.col("_ok.attempt")).join(got, [*PAIR, "_ok_attempt"], "left")
    rows_received = F.when(F.col("_ok").isNotNull(), F.coalesce(F.col("_received"), F.lit(0)))
    rows_reported = F.col("_ok.rows_returned")
    return joined.select(
        *PAIR,
        F.when(F.col("_n") > max_attempts, too_many).otherwise(F.col("_n")).cast("int").alias("attempts"),
        "succeeded",
        F.col("_ok.attempt").alias("accepted_attempt"),
        rows_received.cast("long").alias("rows_received"),
        rows_reported.alias("rows_reported"),
        F.coalesce(rows_received != rows_reported, F.lit(False)).alias("mismatch"),
    )


def failed_pairs(attempts: DataFrame) -> DataFrame:
    """Pairs with at least one attempt and no successful one."""
    return (
        attempts.groupBy(*PAIR)
        .agg(F.max(F.coalesce("succeeded", F.lit(False))).alias("_any_ok"))
        .where(~F.col("_any_ok"))
        .select(*PAIR)
    )


def error_rows(attempts: DataFrame, run_ts) -> DataFrame:
    """The error-log rows of this run: one per failed pair, logged at ``run_ts``."""
    return failed_pairs(attempts).withColumn("logged_at", F.lit(run_ts).cast("timestamp_ntz"))


def retry_effectiveness(attempts: DataFrame) -> DataFrame:
    """How often a second attempt rescued a pair, by the first attempt's response status."""
    first = attempts.where((F.col("attempt") == 1) & ~F.col("succeeded")).select(*PAIR, "http_status").distinct()
    second = attempts.where(F.col("attempt") == 2).groupBy(*PAIR).agg(F.max("succeeded").alias("_ok2"))
    joined = first.join(second, PAIR, "left")
    return joined.groupBy("http_status").agg(
        F.count(F.lit(1)).alias("n_failed"),
        F.count(F.col("_ok2")).alias("n_retried"),
        F.count(F.when(F.col("_ok2"), 1)).alias("n_recovered"),
    ).withColumn("recovery_rate", F.col("n_recovered") / F.col("n_failed"))


def empty_downloads(attempts: DataFrame, fetched: DataFrame, catalogue: DataFrame, run_ts=None) -> DataFrame:
    """Successful downloads that will write nothing, and why."""
    outcomes = fetch_outcomes(attempts, fetched).where("succeeded")
    prepared = prepare_batch(fetched, catalogue, run_ts or "1970-01-01 00:00:00")
    loaded = prepared.select(F.col("req_indicator_id").alias("indicator_id"), "area_id").distinct()
    staged = normalize_feed(fetched).groupBy(
        F.col("req_indicator_id").alias("indicator_id"), F.col("req_area_id").alias("area_id")
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("area_code") == NATIONAL_AREA_CODE, 1)).alias("_national"),
    )
    empty = outcomes.join(loaded, PAIR, "left_anti").join(staged, PAIR, "left")
    only_national = (F.col("_national") == F.col("_rows")) & (F.col("area_id") != NATIONAL_AREA_ID)
    reason = (
        F.when(F.col("rows_received") == 0, F.lit("no_rows"))
        .when(only_national, F.lit("only_national"))
        .otherwise(F.lit("uncatalogued"))
    )
    return empty.select(*PAIR, "rows_received", reason.alias("reason"))


def staged_vs_work_list(work: DataFrame, attempts: DataFrame, fetched: DataFrame) -> DataFrame:
    """Whether the staged downloads cover the work list and hold nothing else.

    The three sides are tagged and unioned, then grouped once by pair, so the
    check costs one shuffle with map-side combining however large the staged
    rows are, and a pair with a missing id still matches itself on every side.
    """
    zero, one = F.lit(0), F.lit(1)
    tagged = (
        work.select(*PAIR, one.alias("p"), zero.alias("a"), zero.alias("n"))
        .unionByName(attempts.select(*PAIR, zero.alias("p"), one.alias("a"), zero.alias("n")))
        .unionByName(fetched.select(
            F.col("req_indicator_id").alias("indicator_id"), F.col("req_area_id").alias("area_id"),
            zero.alias("p"), zero.alias("a"), one.alias("n"),
        ))
    )
    board = tagged.groupBy(*PAIR).agg(F.max("p").alias("p"), F.max("a").alias("a"), F.sum("n").alias("n"))
    p = F.col("p") == 1
    a = F.col("a") == 1
    return board.select(
        *PAIR, p.alias("planned"), a.alias("attempted"),
        F.col("n").cast("long").alias("staged_rows"),
        F.when(p & a, F.lit("ok")).when(p, F.lit("missing")).otherwise(F.lit("extra")).alias("status"),
    )


def run_summary(work: DataFrame, attempts: DataFrame, fetched: DataFrame, prepared: DataFrame) -> DataFrame:
    """One line for the staged run: pairs planned, tried, loaded, empty and failed, and rows.

    The four inputs are tagged and unioned, grouped once by pair (map-side
    combining collapses a hot pair's rows before the shuffle), then folded
    into a single global aggregate.  ``pairs_loaded`` counts pairs with at
    least one prepared row, ``pairs_empty`` successful downloads that prepare
    nothing, ``pairs_failed`` tried pairs with no successful attempt, and
    ``pairs_unplanned`` tried pairs that are not on the work list.
    ``rows_received`` counts staged rows, ``rows_appended`` the prepared rows.
    """
    zero, one = F.lit(0), F.lit(1)
    no_ok = F.lit(None).cast("boolean")
    no_ts = F.lit(None).cast("timestamp_ntz")

    def tag(df, p, a, ok, r, w, t):
        return df.select(*PAIR, p.alias("p"), a.alias("a"), ok.alias("ok"), r.alias("r"), w.alias("w"), t.alias("t"))

    requested = [F.col("req_indicator_id").alias("indicator_id")]
    tagged = (
        tag(work.select(*PAIR), one, zero, no_ok, zero, zero, no_ts)
        .unionByName(tag(attempts, zero, one, F.coalesce("succeeded", F.lit(False)), zero, zero, F.col("attempted_at")))
        .unionByName(tag(fetched.select(*requested, F.col("req_area_id").alias("area_id")), zero, zero, no_ok, one, zero, no_ts))
        .unionByName(tag(prepared.select(*requested, "area_id"), zero, zero, no_ok, zero, one, no_ts))
    )
    per_pair = tagged.groupBy(*PAIR).agg(
        (F.max("p") == 1).alias("planned"),
        (F.max("a") == 1).alias("tried"),
        F.coalesce(F.max("ok"), F.lit(False)).alias("ok"),
        F.sum("r").alias("received"),
        F.sum("w").alias("appended"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
    )
    planned, tried, ok, appended = F.col("planned"), F.col("tried"), F.col("ok"), F.col("appended")
    return per_pair.agg(
        F.min("first_t").alias("run_start"),
        F.max("last_t").alias("run_end"),
        F.count(F.when(planned, 1)).alias("pairs_planned"),
        F.count(F.when(tried, 1)).alias("pairs_tried"),
        F.count(F.when(planned & ~tried, 1)).alias("pairs_not_tried"),
        F.count(F.when(tried & ~planned, 1)).alias("pairs_unplanned"),
        F.count(F.when(appended > 0, 1)).alias("pairs_loaded"),
        F.count(F.when(ok & (appended == 0), 1)).alias("pairs_empty"),
        F.count(F.when(tried & ~ok, 1)).alias("pairs_failed"),
        F.coalesce(F.sum("received"), F.lit(0)).cast("long").alias("rows_received"),
        F.coalesce(F.sum("appended"), F.lit(0)).cast("long").alias("rows_appended"),
    )
