"""Downloading a work list: odd answers, failures of every kind, and runs that break off."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pandas as pd
import pytest

from tidemark.plans import refresh
from tidemark.schemas import AREA_META_SCHEMA, AVAILABILITY_SCHEMA, CATALOGUE_FEED_SCHEMA, FEED_COLUMNS
from tidemark.sources.store import Store
from tidemark.sources.tables import conform

RUN_TS = "2027-01-05 00:00:00"


def feeds_of(spark, areas):
    """One made-up indicator, published on 1 December for the given area types."""
    return (conform(spark.createDataFrame([(1, "1/12/2026")], "indicator_id long, date_updated string"), CATALOGUE_FEED_SCHEMA),
            conform(spark.createDataFrame([(a, f"Type {a}") for a in areas], "area_id long, short string"), AREA_META_SCHEMA),
            spark.createDataFrame([(1, list(areas))], AVAILABILITY_SCHEMA))


def publisher(folder):
    """Answers by area type; leaves a file for every request."""
    columns = list(FEED_COLUMNS)

    def fetch(indicator_id, area_id):
        open(f"{folder}/{area_id}-{uuid.uuid4().hex}", "w").close()
        if area_id == 3:
            raise RuntimeError("the answer was cut off")
        rows = pd.DataFrame({"indicator_id": [1, 1], "area_code": ["E1", "E2"], "value": [1.5, None], "time_period_sortable": [20260000, None]})
        if area_id == 2:  # nullable columns, as pandas gives them for data with gaps
            rows = rows.convert_dtypes()
            assert rows["value"][1] is pd.NA
        return rows if area_id != 4 else pd.DataFrame(columns=columns)

    return fetch


def requests(folder):
    return Counter(int(name.partition("-")[0]) for name in os.listdir(folder))


def test_missing_values_load_and_cut_off_answers_are_logged(spark, tmp_path):
    asked = tmp_path / "asked"
    asked.mkdir()
    store = Store(spark, str(tmp_path / "store"))
    feeds = feeds_of(spark, [1, 2, 3, 4])
    outcomes = refresh.live_refresh(store, *feeds, publisher(str(asked)), RUN_TS).collect()
    assert sorted((r.area_id, r.status, r.attempts, r.n_rows) for r in outcomes) == [
        (1, "loaded", 1, 2), (2, "loaded", 1, 2), (3, "failed", 2, 0), (4, "empty", 1, 0)]
    assert [tuple(r)[:2] for r in store.errors().collect()] == [(1, 3)]
    assert sorted((r.area_id, r.value, r.time_period_sortable) for r in store.facts().where("area_code = 'E1'").collect()) == [
        (1, 1.5, 20260000), (2, 1.5, 20260000)]
    assert store.facts().where("area_code = 'E2' and value is null and time_period_sortable is null").count() == 2
    assert requests(asked) == {1: 1, 2: 1, 3: 2, 4: 1}
    assert sorted(store.objects()) == sorted(r.object for r in store.contents().collect()) and len(store.objects()) == 6
