"""Structured Streaming versions of loading and monitoring.

Sources are folders where Parquet files land (downloads, attempts, facts,
errors), read with ``readStream`` in any order and in batches of any size.

Two patterns are used:

* ``stream_prepare_append`` is a plain streaming plan: clean and filter each
  row, then ``dropDuplicates`` on the requested pair and the feed columns,
  whose state makes a row repeated across batches appear once.  Each micro-
  batch is appended as its own run partition, named by the batch id, so a
  batch replayed after a restart replaces itself instead of adding copies.
* The monitoring jobs are streaming aggregations, whose state Spark keeps.
  Each micro-batch writes the groups that it changed, named by the batch id, and
  a group's newest row counts.  Sums, maxima and minima don't depend on arrival
  order, however late a row is, and a replayed batch replaces its own rows.

Progress is saved in each query's checkpoint location; restarting a query
with the same location continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import history, loading
from tidemark.operators.planning import publication_dates
from tidemark.schemas import ATTEMPT_SCHEMA, ERROR_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, FETCHED_SCHEMA, PAIR
from tidemark.sources.store import Store, run_token


def read_landing(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files landing in ``folder``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_to_end(df: DataFrame, sink: Callable, checkpoint: str) -> None:
    """Process everything available now through ``sink`` (a foreachBatch function), then stop.

    An aggregation passes on the groups that changed in a batch.
    """
    query = (
        df.writeStream.outputMode("update").foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class ResultTable:
    """The newest row of each group of a streaming aggregation, kept as the changes of each micro-batch."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType):
        self.spark, self.path, self.keys, self.schema = spark, path.rstrip("/"), keys, schema

    def update(self, changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id:012d}")

    def current(self) -> DataFrame:
        if not Store(self.spark, self.path).exists(self.path):
            return self.spark.createDataFrame([], self.schema)
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        rows = self.spark.read.schema(T.StructType([*self.schema, T.StructField("batch", T.LongType())])).parquet(self.path)
        return (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
                .select(*self.keys, "newest.*"))


def keep_groups(rows: DataFrame, keys: list[str], aggregates: list, path: str, checkpoint: str) -> DataFrame:
    """Aggregate a stream by ``keys`` to its end; return the newest row of each group."""
    groups = rows.groupBy(*keys).agg(*aggregates)
    results = ResultTable(rows.sparkSession, path, keys, groups.schema)
    run_to_end(groups, results.update, checkpoint)
    return results.current()


# -- loading -----------------------------------------------------------------

def stream_prepare_append(
    store: Store, landing: str, catalogue: DataFrame, run_ts, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Load downloaded feed rows as they land and append them to the fact history.

    The final appended rows equal ``prepare_batch`` for ``run_ts``: rows
    repeated within a requested pair appear once even when their copies
    land in different batches.
    """
    spark = store.spark
    store.define_tables()
    dates = publication_dates(catalogue).withColumnRenamed("indicator_id", "req_indicator_id")
    rows = read_landing(spark, landing, FETCHED_SCHEMA, files_per_batch)
    known = rows.join(dates.select("req_indicator_id"), "req_indicator_id", "left_semi")
    cleaned = loading.national_filter(loading.normalize_feed(known))
    unique = cleaned.select(*loading.REQUEST, *loading.FEED_COLUMNS).dropDuplicates(
        [*loading.REQUEST, *loading.FEED_COLUMNS]
    )
    token = run_token(run_ts)

    def append(batch: DataFrame, batch_id: int) -> None:
        typed = loading.type_feed(batch).join(dates, "req_indicator_id")
        facts = typed.select(
            *[
                F.col("req_area_id").alias("area_id") if c == "area_id"
                else F.col("date_updated").alias("date_updated_local") if c == "date_updated_local"
                else F.lit(run_ts).cast("timestamp_ntz").alias("ingested_at") if c == "ingested_at"
                else F.col(c)
                for c in FACT_COLUMNS
            ]
        )
        store.append_run("indicator_data", facts, f"{token}-b{batch_id:09d}")

    run_to_end(unique, append, checkpoint)
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    return store.facts().where(F.col("ingested_at") == stamp)


def stream_error_log(store: Store, landing: str, run_ts, checkpoint: str, state_path: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Log failed pairs from the stream of download attempts.

    A pair is logged as soon as its second attempt has failed, and otherwise
    when the stream ends with failed attempts and no success.  A pair whose
    attempt succeeds is never logged; each pair is logged once.
    """
    spark = store.spark
    store.define_tables()
    pairs = read_landing(spark, landing, ATTEMPT_SCHEMA, files_per_batch).groupBy(*PAIR).agg(
        F.max("succeeded").alias("ok"), F.max((F.col("attempt") >= 2) & ~F.col("succeeded")).alias("final_failed"))
    state = ResultTable(spark, state_path, PAIR, pairs.schema)
    token = run_token(run_ts)
    stamp = F.lit(run_ts).cast("timestamp_ntz")

    def log(pairs: DataFrame, suffix: str) -> None:
        logged = store.errors().where(F.col("logged_at") == stamp).select(*PAIR)
        todo = pairs.join(logged, PAIR, "left_anti").withColumn("logged_at", stamp)
        store.append_run("ingestion_errors", todo, f"{token}-{suffix}")

    def step(changed: DataFrame, batch_id: int) -> None:
        state.update(changed, batch_id)
        log(changed.where("final_failed and not ok").select(*PAIR), f"b{batch_id:09d}")

    run_to_end(pairs, step, checkpoint)
    log(state.current().where("not ok").select(*PAIR),
        store.free_token("ingestion_errors", f"{token}-end").removeprefix(f"{token}-"))
    return store.errors().where(F.col("logged_at") == stamp)


# -- monitoring ----------------------------------------------------------------

def stream_daily_load_counts(spark: SparkSession, landing: str, checkpoint: str, state_path: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Loads, pairs and rows per day of load time, updated as late rows land."""
    loads = keep_groups(read_landing(spark, landing, FACT_SCHEMA, files_per_batch), [*PAIR, "ingested_at"],
                        [F.count(F.lit(1)).alias("n_rows")], state_path, checkpoint)
    return loads.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count_distinct(F.when(F.col("area_id").isNotNull(), F.struct(*PAIR))).alias("n_pairs"),
        F.sum("n_rows").alias("n_rows"),
    )


def stream_pair_state(spark: SparkSession, landing: str, checkpoint: str, state_path: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Each pair's latest load, its date and rows, and its number of loads, as facts land."""
    rows = history.keys_present(read_landing(spark, landing, FACT_SCHEMA, files_per_batch))
    loads = keep_groups(rows, [*PAIR, "ingested_at"],
                        [F.count(F.lit(1)).alias("n_rows"), F.max("date_updated_local").alias("date_updated_local")],
                        state_path, checkpoint)
    return loads.groupBy(*PAIR).agg(
        F.max("ingested_at").alias("ingested_at"),
        F.max_by("date_updated_local", "ingested_at").alias("date_updated_local"),
        F.max_by("n_rows", "ingested_at").alias("n_rows"),
        F.count(F.lit(1)).alias("n_loads"),
    )


def stream_unresolved_errors(spark: SparkSession, error_landing: str, fact_landing: str,
                             checkpoint: str, state_path: str, files_per_batch: int = 1) -> DataFrame:
    """Pairs whose newest error is at or after their newest load, kept current as both land."""
    def newest(landing: str, schema: T.StructType, time: str, name: str) -> DataFrame:
        rows = history.keys_present(read_landing(spark, landing, schema, files_per_batch))
        return keep_groups(rows, PAIR, [F.max(time).alias(name)], f"{state_path}/{name}", f"{checkpoint}/{name}")

    errors = newest(error_landing, ERROR_SCHEMA, "logged_at", "last_error")
    loads = newest(fact_landing, FACT_SCHEMA, "ingested_at", "last_load")
    return errors.join(loads, PAIR).where(F.col("last_error") >= F.col("last_load")).select(*PAIR)


def stream_fetch_outcomes(spark: SparkSession, attempt_landing: str, row_landing: str,
                          checkpoint: str, state_path: str, files_per_batch: int = 1) -> DataFrame:
    """Each pair's download outcome, kept current as attempts and rows land in any order."""
    attempts = keep_groups(
        read_landing(spark, attempt_landing, ATTEMPT_SCHEMA, files_per_batch), [*PAIR, "attempt"],
        [F.max("succeeded").alias("succeeded"), F.max("rows_returned").alias("rows_returned")],
        f"{state_path}/attempts", f"{checkpoint}/attempts")
    received = read_landing(spark, row_landing, FETCHED_SCHEMA, files_per_batch).withColumnsRenamed(
        {"indicator_id": "feed_id", "req_indicator_id": "indicator_id", "req_area_id": "area_id"})
    counts = keep_groups(received, [*PAIR, "attempt"], [F.count(F.lit(1)).alias("n")], f"{state_path}/rows", f"{checkpoint}/rows")
    return loading.outcomes_from_counts(attempts, counts).select(
        *PAIR, F.col("attempts").cast("long"), "succeeded", F.col("accepted_attempt").cast("long"),
        "rows_received", "rows_reported", "mismatch",
    )
