"""Intermediate tables on shared storage, and tables read by name from a folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import lru_cache
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

Table = TypeVar("Table")


@lru_cache(maxsize=1)
def worker_table(make: Callable[..., Table], *args) -> Table:
    """``make(*args)``, once for all tasks that a Python worker runs in a row.

    A worker holds one such table at a time: a step that asks for another one
    drops the table of the step before it.
    """
    return make(*args)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share: the session's checkpoint folder."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, survives lost executors, computes ``df`` once for
    several readers, and gives the planner the table's true size, so a join
    with it is a broadcast only while it is small.  The files go with the
    checkpoint folder, whose clean-up is the cluster's.
    """
    path = f"{shared_folder(df.sparkSession)}/staged-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
