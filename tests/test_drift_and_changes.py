"""Load-size drift, load-run grouping, catalogue version changes and the staged run's summary line."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from tidemark.operators import history
from tidemark.schemas import CATALOGUE_TEXT_COLUMNS

RUN_TS = "2027-01-05 00:00:00"

MANIFEST_DDL = (
    "indicator_id bigint, area_id bigint, area_type string, date_updated_local date, "
    "ingested_at timestamp_ntz, n_rows bigint"
)


def _t(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, 6, 0, 0)


def test_load_size_drift_flags_shrinking_loads(spark):
    d = dt.date(2026, 1, 1)
    rows = [
        (1, 6, "A", d, _t(1), 10),
        (1, 6, "A", d, _t(4), 4),
        # Two labels in one load count as one load of 4 + 0 rows.
        (1, 6, "A", d, _t(7), 3),
        (1, 6, "B", d, _t(7), 1),
        (1, 6, "A", d, _t(10), 20),
        (2, 7, "C", d, _t(1), 5),
        # A load with an unknown area type is not a pair's load.
        (1, None, "A", d, _t(2), 1),
    ]
    manifest = spark.createDataFrame(rows, MANIFEST_DDL)
    got = {
        (r.indicator_id, r.area_id, r.ingested_at): r
        for r in history.load_size_drift(manifest).collect()
    }
    assert len(got) == 5
    first = got[(1, 6, _t(1))]
    assert first.prev_rows is None and first.row_change is None and not first.shrank
    second = got[(1, 6, _t(4))]
    assert (second.prev_rows, second.row_change, second.shrank) == (10, -6, True)
    assert second.prev_ingested_at == _t(1)
    third = got[(1, 6, _t(7))]
    assert (third.n_rows, third.prev_rows, third.row_ratio, third.shrank) == (4, 4, 1.0, False)
    last = got[(1, 6, _t(10))]
    assert (last.row_change, last.shrank) == (16, False)
    assert not got[(2, 7, _t(1))].shrank
    strict = {(r.ingested_at): r.shrank for r in history.load_size_drift(manifest, 0.9).collect() if r.indicator_id == 1}
    assert strict[_t(4)] and not strict[_t(7)]


def _catalogue_row(indicator_id, date_text, **texts):
    values = {c: "same" for c in CATALOGUE_TEXT_COLUMNS}
    values.update(texts)
    return (indicator_id, *[values[c] for c in CATALOGUE_TEXT_COLUMNS], date_text)


def _key(ind, area):
    return (None if pd.isna(ind) else int(ind), None if pd.isna(area) else int(area))


def test_running_sum_crosses_partitions(spark):
    import random

    from pyspark.sql import functions as F

    from tidemark.functions.ordering import with_running_sum

    rng = random.Random(7)
    keys = rng.sample(range(10_000), 300)
    rows = [(k, rng.randint(0, 9)) for k in keys]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = {r.k: r.before for r in with_running_sum(df, [F.col("k").asc()], "v", "before", partitions=5).collect()}
    running, want = 0, {}
    for k, v in sorted(rows):
        want[k] = running
        running += v
    assert got == want


def test_load_runs_split_on_gaps_longer_than_the_limit(spark):
    base = dt.datetime(2026, 3, 1)
    h = dt.timedelta(hours=1)
    times = [
        base, base + 5 * h + dt.timedelta(minutes=59),
        # Exactly one gap after the previous load: same run.
        base + 11 * h + dt.timedelta(minutes=59),
        # A slot left empty in between: new run.
        base + 18 * h,
        base + 48 * h,
        # One second more than a gap after the previous load, in the next slot: new run.
        base + 54 * h + dt.timedelta(seconds=1),
    ]
    d = dt.date(2026, 3, 1)
    manifest = spark.createDataFrame(
        [(i + 1, 6, "A", d, t, 2) for i, t in enumerate(times)], MANIFEST_DDL
    )
    got = sorted((r.run_start, r.run_end, r.n_loads, r.n_rows) for r in history.load_runs(manifest, 6).collect())
    assert got == [
        (times[0], times[2], 3, 6),
        (times[3], times[3], 1, 2),
        (times[4], times[4], 1, 2),
        (times[5], times[5], 1, 2),
    ]
