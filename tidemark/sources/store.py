"""The loader's own store: a folder of Parquet tables with run-atomic writes.

Layout under ``root``::

    indicator_data/gen=G/load_run=R/   fact history; one partition per append
    ingestion_errors/gen=G/load_run=R/ error log; one partition per append
    indicator_meta/version=V/          indicator catalogue versions
    indicator_meta_quarantine/version=V/  catalogue rows with impossible dates
    area_meta/version=V/               area-type catalogue versions
    current_facts/version=V/           current-state fact table versions
    quarantined_data/gen=G/load_run=R/ downloads that were held back
    load_manifest/gen=G/load_run=R/    one row per load and label of the fact history
    _runs/R/                           a run's staged work list and outcomes
    _commits/N.json                    which generation of each table counts, and the store's definitions

Only Spark's own commit protocol is relied on:

* Appended rows go into a ``load_run`` partition of their own, written with
  dynamic partition overwrite.  The partition appears when the job commits, so
  a failed append leaves nothing visible.  Each row remembers the requested
  indicator, so a run that is repeated can skip the pairs it has written.
* Catalogues and the current-state table are new folders; readers take the
  newest one whose ``_SUCCESS`` marker exists, so they see the old version or
  the new one, never a partial one.
* Rewritten histories are new generations.  The newest file in ``_commits``
  names the generation of every table, so several tables change at once.
* The manifest follows from the facts.  Each append adds its own part; a part
  that a stopped run left out is added when the manifest is next read.

There is one writer at a time.  A transactional table format would also allow
concurrent writers; this layout is what plain
Parquet on any Hadoop-compatible file system allows.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import uuid
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import (
    AREA_META_SCHEMA,
    ERROR_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    INDICATOR_META_SCHEMA,
    MANIFEST_KEYS,
)
from tidemark.sources.definitions import OBJECTS
from tidemark.sources.tables import conform

RUN_COLUMN = "load_run"
#: The indicator that was asked for; the feed's own id can be missing.
REQUESTED = "requested_id"


def run_token(run_ts) -> str:
    """A sortable folder-safe name for a run, from its load time."""
    if isinstance(run_ts, str):
        run_ts = _dt.datetime.fromisoformat(run_ts)
    return "run-" + run_ts.strftime("%Y%m%dT%H%M%S%f")


def _with_run(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(REQUESTED, T.LongType()), T.StructField(RUN_COLUMN, T.StringType())])


SCHEMAS = {"indicator_data": FACT_SCHEMA, "ingestion_errors": ERROR_SCHEMA, "quarantined_data": FACT_SCHEMA}
LOAD_TIMES = {"indicator_data": "ingested_at", "ingestion_errors": "logged_at", "quarantined_data": "ingested_at"}
MANIFEST_SCHEMA = T.StructType([*(FACT_SCHEMA[c] for c in MANIFEST_KEYS), T.StructField("n_rows", T.LongType()),
                                T.StructField(RUN_COLUMN, T.StringType())])


class Store:
    """The tables one refresh reads and writes, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file-system helpers -------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _children(self, path: str, prefix: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return sorted(n[len(prefix):] for n in names if n.startswith(prefix))

    def _committed(self, path: str, prefix: str) -> list[str]:
        return [v for v in self._children(path, prefix) if self.exists(f"{path}/{prefix}{v}/_SUCCESS")]

    # -- commits and definitions ---------------------------------------------
    def _state(self) -> dict:
        """What the last commit says: ``generations`` by table, and ``objects`` by name."""
        fs, folder = self._fs(self.path("_commits"))
        names = sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []
        names = [name for name in names if name.endswith(".json")]
        if not names:
            return {"number": -1, "generations": {}, "objects": {}}
        stream = fs.open(self._Path(self.path("_commits", names[-1])))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def commit(self, generations: dict[str, str], objects: dict | None = None) -> None:
        """Make the given generations of their tables current, all at once."""
        state = self._state()
        state = {"number": state["number"] + 1, "generations": state["generations"] | generations,
                 "objects": state["objects"] if objects is None else objects}
        name = f"{state['number']:09d}"
        fs, written = self._fs(self.path("_commits", f"{name}.{uuid.uuid4().hex}.part"))
        stream = fs.create(written)
        try:
            stream.write(bytearray(json.dumps(state).encode()))
        finally:
            stream.close()
        if not fs.rename(written, self._Path(self.path("_commits", f"{name}.json"))):
            raise OSError(f"commit {name} of {self.root} could not be written")

    def define_tables(self, replace: bool = False) -> list[str]:
        """Define the four tables and two views if absent, or ``replace`` the tables by empty ones.

        Replacing starts new, empty generations and versions; history is not
        deleted.  Returns the names of the tables and views created.
        """
        known = self._state()["objects"]
        generations, created = {}, []
        for name, found in OBJECTS.items():
            table = found.get("stored_as")
            if found["kind"] == "view":
                if name not in known:
                    created.append(name)
            elif table in SCHEMAS:
                if replace or self.generation(table) is None:
                    generations[table] = self._write_generation(table, self.spark.createDataFrame([], _with_run(SCHEMAS[table])))
                    created.append(name)
            elif replace or self.current_version(table) is None:
                self.write_version(table, self.spark.createDataFrame([], T.StructType.fromJson(found["schema"])), "empty")
                created.append(name)
        if generations or known != OBJECTS:
            self.commit(generations, OBJECTS)
        return created

    def objects(self) -> dict[str, dict]:
        """The stored definitions of the store's tables and views, by name."""
        return self._state()["objects"]

    def read(self, name: str) -> DataFrame:
        """A table or view of the store, as its stored definition says."""
        if name == "load_manifest":
            return self.manifest()
        found = self.objects()[name]
        if found["kind"] == "view":
            return self.spark.sql(found["query"], **{t: self.read(t) for t in set(re.findall(r"{(\w+)}", found["query"]))})
        schema = T.StructType.fromJson(found["schema"])
        if found["stored_as"] in SCHEMAS:
            return self._rows(found["stored_as"]).select(*schema.fieldNames())
        return self.read_version(found["stored_as"], schema)

    def contents(self) -> DataFrame:
        """Every table and view with its size, and its stored comment."""
        def size(name: str, found: dict) -> DataFrame:
            rows = self.read(name)
            return rows.agg(F.count("*").alias("n_rows")).select(
                F.lit(name).alias("object"), F.lit(found["kind"]).alias("kind"), F.lit(len(rows.columns)).alias("n_columns"),
                "n_rows", F.lit(found["comment"]).alias("comment"))

        return reduce(DataFrame.union, [size(*item) for item in self.objects().items()])

    # -- fact history ---------------------------------------------------------
    def generation(self, table: str) -> str | None:
        """The generation that the last commit names, or the newest complete one if none does."""
        if (named := self._state()["generations"].get(table)) is not None:
            return named
        gens = self._committed(self.path(table), "gen=")
        return gens[-1] if gens else None

    def _next_generation(self, table: str) -> str:
        gens = self._children(self.path(table), "gen=")
        return f"{(int(gens[-1]) + 1) if gens else 0:06d}"

    def _rows_path(self, table: str) -> str:
        gen = self.generation(table)
        if gen is None:
            raise FileNotFoundError(f"no table {table} under {self.root}; define the tables first")
        return self.path(table, f"gen={gen}")

    def _rows(self, table: str) -> DataFrame:
        return self.spark.read.schema(_with_run(SCHEMAS[table])).parquet(self._rows_path(table))

    def rows(self, table: str) -> DataFrame:
        """All rows of a history, with the indicator that each was requested for."""
        return self._rows(table).drop(RUN_COLUMN)

    def define_quarantine(self) -> None:
        """Create the table of held-back downloads if it is absent."""
        if self.generation("quarantined_data") is None:
            self.rewrite({"quarantined_data": self.spark.createDataFrame([], FACT_SCHEMA)})

    def facts(self) -> DataFrame:
        """The fact history, all committed runs."""
        return self._rows("indicator_data").select(*FACT_COLUMNS)

    def errors(self) -> DataFrame:
        """The error log, all committed runs."""
        return self._rows("ingestion_errors").select(*ERROR_SCHEMA.fieldNames())

    def written_pairs(self, table: str, run_ts) -> DataFrame:
        """Rows per requested pair that carry the run's time."""
        return (self._rows(table).where(F.col(LOAD_TIMES[table]) == F.lit(run_ts).cast("timestamp_ntz"))
                .groupBy(F.coalesce(REQUESTED, "indicator_id").alias("indicator_id"), "area_id")
                .agg(F.count(F.lit(1)).alias("n_rows")))

    def has_run(self, table: str, token: str) -> bool:
        return self.exists(f"{self._rows_path(table)}/{RUN_COLUMN}={token}")

    def free_token(self, table: str, token: str) -> str:
        """``token`` with the first number that no append has taken."""
        return next(t for t in (f"{token}-{i:04d}" for i in count()) if not self.has_run(table, t))

    def append_run(self, table: str, df: DataFrame, token: str) -> bool:
        """Append ``df`` as run ``token`` of ``table`` in one commit.

        A column ``req_indicator_id`` names the requested indicator, if it is there.
        Returns False, writing nothing, when the run is already committed.
        """
        if self.has_run(table, token):
            return False
        df = df.withColumn(REQUESTED, F.col("req_indicator_id" if "req_indicator_id" in df.columns else "indicator_id"))
        rows = conform(df, _with_run(SCHEMAS[table])).withColumn(RUN_COLUMN, F.lit(token))
        (
            rows.sortWithinPartitions(*[c for c in ("indicator_id", "area_id") if c in rows.columns])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(RUN_COLUMN)
            .parquet(self._rows_path(table))
        )
        if table == "indicator_data" and self.has_run(table, token):
            self._add_to_manifest(self.generation(table), [token])
        return True

    def _write_generation(self, table: str, rows: DataFrame) -> str:
        """Write ``rows`` as a generation of ``table`` that readers don't see before it is committed.

        Each load day has a partition of its own, in several files if it is large.
        """
        gen = self._next_generation(table)
        day = F.coalesce(F.date_format(LOAD_TIMES[table], "yyyyMMdd"), F.lit("undated"))
        rows = conform(rows, _with_run(SCHEMAS[table])).withColumn(RUN_COLUMN, F.concat(F.lit("rewrite-"), day))
        rows.hint("rebalance", RUN_COLUMN).write.mode("errorifexists").partitionBy(RUN_COLUMN).parquet(self.path(table, f"gen={gen}"))
        return gen

    def rewrite(self, tables: dict[str, DataFrame]) -> None:
        """Replace the rows of one or more tables; readers see all of them change at once, or none."""
        self.commit({table: self._write_generation(table, rows) for table, rows in tables.items()})

    # -- manifest ---------------------------------------------------------------
    def manifest(self) -> DataFrame:
        """One row per distinct load and label of the fact history, with its row count, read from the kept manifest."""
        gen = self.generation("indicator_data")
        path = self.path("load_manifest", f"gen={gen}")
        runs = self._children(self._rows_path("indicator_data"), f"{RUN_COLUMN}=")
        kept = self._children(path, f"{RUN_COLUMN}=")
        if missing := sorted(set(runs) - set(kept)):
            self._add_to_manifest(gen, missing if kept else None)
        elif not kept:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA).drop(RUN_COLUMN)
        return (self.spark.read.schema(MANIFEST_SCHEMA).parquet(path)
                .groupBy(*MANIFEST_KEYS).agg(F.sum("n_rows").alias("n_rows")))

    def _add_to_manifest(self, gen: str, runs: list[str] | None) -> None:
        """Count the loads in the given runs' partitions (all if None), each into a partition of its own."""
        rows = self._rows("indicator_data")
        rows = rows if runs is None else rows.where(F.col(RUN_COLUMN).isin(runs))
        (rows.groupBy(*MANIFEST_KEYS, RUN_COLUMN).agg(F.count("*").alias("n_rows")).repartition(RUN_COLUMN)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN_COLUMN)
         .parquet(self.path("load_manifest", f"gen={gen}")))

    # -- versioned tables -----------------------------------------------------
    def write_version(self, table: str, df: DataFrame, token: str) -> str:
        """Write ``df`` as a new version of ``table``.  Readers move to it once committed.

        Every attempt has a folder of its own, numbered in order, so a failed
        one leaves the version before it as it was.
        """
        taken = self._children(self.path(table), "version=")
        number = int(taken[-1].partition("-")[0]) + 1 if taken else 0
        path = self.path(table, f"version={number:08d}-{token}")
        df.write.parquet(path)
        return path

    def current_version(self, table: str) -> str | None:
        """The number and token of the version committed last."""
        versions = self._committed(self.path(table), "version=")
        return versions[-1] if versions else None

    def read_version(self, table: str, schema: T.StructType) -> DataFrame:
        """The newest committed version of ``table``."""
        version = self.current_version(table)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table, f"version={version}"))

    def indicator_meta(self) -> DataFrame:
        return self.read_version("indicator_meta", INDICATOR_META_SCHEMA)

    def area_meta(self) -> DataFrame:
        return self.read_version("area_meta", AREA_META_SCHEMA)

    # -- staged runs ----------------------------------------------------------
    def staged(self, token: str, name: str) -> str:
        return self.path("_runs", token, name)
