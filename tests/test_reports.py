"""Reports on small made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from tidemark.operators import history, reporting
from tidemark.schemas import CATALOGUE_FEED_SCHEMA, FACT_SCHEMA
from tidemark.sources.tables import conform

NAN = float("nan")


def facts_of(spark, columns, *rows):
    return conform(spark.createDataFrame(list(rows), columns), FACT_SCHEMA)


def catalogue_of(spark, *rows):
    columns = "indicator_id long, indicator string, definition string, simple_name string"
    return conform(spark.createDataFrame(list(rows), columns), CATALOGUE_FEED_SCHEMA)


def test_quartiles_leave_out_missing_values(spark):
    values = [4.0, 1.0, 3.0, 2.0, 5.0, None, NAN]
    facts = facts_of(spark, "indicator_id long, area_id long, time_period string, value double",
                     *[(1, 7, "2025", v) for v in values], (1, 7, None, 9.0), (1, 7, None, 9.0), (2, 7, "2025", None))
    rows = {r.time_period: tuple(r)[3:] for r in reporting.value_quantiles(facts).collect()}
    assert rows == {"2025": (5, 2.0, 3.0, 4.0), None: (2, 9.0, 9.0, 9.0)}


def test_places_count_once_however_often_they_are_loaded(spark):
    facts = facts_of(spark, "indicator_id long, area_code string",
                     *[(1, f"E{i}") for i in range(3000)] * 2, (2, "E1"), (2, "E1"), (2, None), (3, None), (None, "E1"))
    rows = {r.indicator_id: (r.places_estimate, r.n_rows) for r in reporting.distinct_places_estimate(facts).collect()}
    assert rows[1] == (pytest.approx(3000, rel=0.05), 6000)
    assert (rows[2], rows[3], rows[None]) == ((1, 3), (0, 1), (1, 1))


def test_forecast_uses_own_gaps_or_those_of_all(spark):
    def day(text):
        return datetime.date.fromisoformat(text)

    dates = {1: ["2026-01-01", "2026-01-11", "2026-01-31", "2026-01-31"], 2: ["2026-03-01"], 3: [None], 4: ["2026-01-01", "2026-01-31"]}
    facts = facts_of(spark, "indicator_id long, date_updated_local date",
                     *[(i, day(d) if d else None) for i, ds in dates.items() for d in ds])
    rows = {r.indicator_id: (r.n_versions, r.last_published, r.next_published)
            for r in reporting.next_publication_forecast(history.load_manifest(facts)).collect()}
    assert rows == {  # gaps: 10 and 20 days, and 30 days; their median is 20
        1: (3, day("2026-01-31"), day("2026-02-15")),
        2: (1, day("2026-03-01"), day("2026-03-21")),
        4: (2, day("2026-01-31"), day("2026-03-02")),
    }


def test_categories_with_two_values_are_not_compared(spark):
    columns = "indicator_id long, area_code string, category_type string, category string, value double"
    rows = [(1, "E1", "Deprivation", c, v) for c, v in [
        ("most", 9.0), ("most", 9.0), ("least", 3.0), ("also least", 3.0), ("unclear", 1.0), ("unclear", 99.0), ("none", None), (None, 200.0)]]
    rows += [(2, None, "Deprivation", "a", 0.0), (2, None, "Deprivation", "b", -2.0), (2, None, "Deprivation", "c", NAN),
             (3, "E1", "Deprivation", "a", 1.0), (4, "E1", "Deprivation", "a", 0.0), (4, "E1", "Deprivation", "b", 5.0)]
    found = {r.indicator_id: tuple(r)[7:] for r in reporting.category_inequality(facts_of(spark, columns, *rows)).collect()}
    assert found == {1: (3, "most", 9.0, "also least", 3.0, 6.0, 3.0), 2: (2, "a", 0.0, "b", -2.0, 2.0, 0.0),
                     4: (2, "b", 5.0, "a", 0.0, 5.0, None)}
