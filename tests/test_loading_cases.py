"""Loading downloaded rows: row-level cases and a brute-force check on the test tables.

The small rows are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd
import pytest

from compare import data_dir
from tidemark.operators import loading
from tidemark.schemas import FEED_COLUMNS, FETCHED_SCHEMA
from tidemark.sources import tables

RUN_TS = "2027-01-05 00:00:00"


def _feed_rows(spark, rows):
    """Staged rows from dicts of the columns that matter; other feed columns are null."""
    full = []
    for r in rows:
        row = {c: None for c in FETCHED_SCHEMA.fieldNames()}
        row.update({"attempt": 1, "fetched_at": dt.datetime(2027, 1, 4)})
        row.update(r)
        full.append(tuple(row[c] for c in FETCHED_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, FETCHED_SCHEMA)


@pytest.fixture(scope="module")
def catalogue(spark):
    return spark.createDataFrame(
        [(2, "1/2/2025"), (2, "31/02/2025"), (3, "01/03/2025"), (6, "")],
        "indicator_id bigint, date_updated string",
    )


def test_national_rows_and_duplicates(spark, catalogue):
    rows = [
        {"req_indicator_id": 2, "req_area_id": 12, "indicator_id": "2", "area_code": "A1"},
        {"req_indicator_id": 2, "req_area_id": 12, "indicator_id": "2", "area_code": "A1"},
        {"req_indicator_id": 2, "req_area_id": 12, "indicator_id": "2", "area_code": "E92000001"},
        {"req_indicator_id": 2, "req_area_id": 12, "indicator_id": "2", "area_code": None},
        {"req_indicator_id": 2, "req_area_id": 15, "indicator_id": "2", "area_code": "E92000001"},
        {"req_indicator_id": 2, "req_area_id": 15, "indicator_id": "2", "area_code": "E92000001"},
    ]
    out = loading.prepared_facts(_feed_rows(spark, rows), catalogue, RUN_TS).collect()
    got = sorted((r.area_id, r.area_code or "") for r in out)
    assert got == [(12, ""), (12, "A1"), (15, "E92000001")]
    assert {r.date_updated_local for r in out} == {dt.date(2025, 2, 1)}
    assert {r.ingested_at for r in out} == {dt.datetime(2027, 1, 5)}


def test_same_row_of_two_pairs_is_kept_twice(spark):
    cat = spark.createDataFrame([(6, "1/1/2025")], "indicator_id bigint, date_updated string")
    rows = [
        {"req_indicator_id": 6, "req_area_id": 11, "indicator_id": "6", "area_code": "X"},
        {"req_indicator_id": 6, "req_area_id": 12, "indicator_id": "6", "area_code": "X"},
    ]
    assert loading.prepared_facts(_feed_rows(spark, rows), cat, RUN_TS).count() == 2


def test_missing_value_tokens_and_rounding(spark, catalogue):
    rows = [
        {"req_indicator_id": 3, "req_area_id": 12, "indicator_id": "3", "area_code": "B", "value": "NaN",
         "count": "12.5", "denominator": "-12.5"},
        {"req_indicator_id": 3, "req_area_id": 12, "indicator_id": "3", "area_code": "B", "value": None,
         "count": "12.5", "denominator": "-12.5"},
        {"req_indicator_id": 3, "req_area_id": 12, "indicator_id": "3", "area_code": "C", "value": "NA",
         "count": "", "denominator": "7"},
    ]
    out = sorted(loading.prepared_facts(_feed_rows(spark, rows), catalogue, RUN_TS).collect(),
                 key=lambda r: r.area_code)
    assert len(out) == 2
    assert out[0].value is None and out[0]["count"] == decimal.Decimal(13) and out[0].denominator == decimal.Decimal(-13)
    assert out[1]["count"] is None and out[1].denominator == decimal.Decimal(7)


def test_uncatalogued_indicators_are_dropped(spark, catalogue):
    rows = [{"req_indicator_id": 99, "req_area_id": 12, "indicator_id": "99", "area_code": "A"}]
    assert loading.prepared_facts(_feed_rows(spark, rows), catalogue, RUN_TS).count() == 0


def test_unreadable_number_fails_the_job(spark, catalogue):
    rows = [{"req_indicator_id": 3, "req_area_id": 12, "indicator_id": "3", "value": "twelve"}]
    with pytest.raises(Exception, match="cannot read value"):
        loading.prepared_facts(_feed_rows(spark, rows), catalogue, RUN_TS).collect()


def test_unknown_feed_column_is_rejected(spark):
    df = _feed_rows(spark, [{"req_indicator_id": 3, "req_area_id": 12}]).withColumn("surprise", loading.F.lit("x"))
    with pytest.raises(ValueError, match="unknown feed columns"):
        loading.conform_fetched_rows(df)


def _brute_force_prepare(fetched: pd.DataFrame, catalogue: pd.DataFrame) -> int:
    """Row count of prepared facts, computed with pandas on the whole table."""
    known = set(catalogue["indicator_id"].dropna())
    df = fetched[fetched["req_indicator_id"].isin(known)].copy()
    for c in FEED_COLUMNS:
        df[c] = df[c].where(~df[c].isin(["", "NaN", "NA"]), None)
    national = (df["area_code"] == "E92000001") & (df["req_area_id"] != 15)
    df = df[~national.fillna(False)]
    keys = ["req_indicator_id", "req_area_id", *FEED_COLUMNS]
    return len(df[keys].astype(object).where(df[keys].notna(), "\0null").drop_duplicates())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_prepare_batch_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    fetched = tables.fetched(spark, folder)
    catalogue = tables.catalogue_feed(spark, folder)
    want = _brute_force_prepare(
        pd.read_parquet(f"{folder}/fetched_rows.parquet"), pd.read_parquet(f"{folder}/indicator_catalogue.parquet")
    )
    assert loading.prepared_facts(fetched, catalogue, RUN_TS).count() == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fetch_outcomes_match_brute_force(spark, scale):
    folder = data_dir(scale)
    attempts = pd.read_parquet(f"{folder}/fetch_attempts.parquet")
    fetched = pd.read_parquet(f"{folder}/fetched_rows.parquet")
    got = {
        (r.indicator_id, r.area_id): r
        for r in loading.fetch_outcomes(tables.attempts(spark, folder), tables.fetched(spark, folder)).collect()
    }
    for (ind, area), g in attempts.groupby(["indicator_id", "area_id"], dropna=False):
        r = got[(ind, area)]
        ok = g[g["succeeded"]]
        assert r.attempts == len(g)
        assert r.succeeded == (len(ok) > 0)
        if len(ok):
            first = ok.sort_values("attempt").iloc[0]
            received = ((fetched["req_indicator_id"] == ind) & (fetched["req_area_id"] == area)
                        & (fetched["attempt"] == first["attempt"])).sum()
            assert r.accepted_attempt == first["attempt"]
            assert r.rows_received == received
            reported = first["rows_returned"]
            assert r.mismatch == (not (isinstance(reported, float) and math.isnan(reported)) and received != reported)
        else:
            assert r.accepted_attempt is None and r.rows_received is None
