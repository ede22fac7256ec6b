"""Refresh planning on a small hand-made history whose answers are worked out by hand.

All rows below are invented for the test.  Hours are offsets from
2025-04-01 00:00.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import audit, history, planning

T0 = dt.datetime(2025, 4, 1)


def _t(h):
    return T0 + dt.timedelta(hours=h)


@pytest.fixture(scope="module")
def inputs(spark):
    catalogue = spark.createDataFrame(
        [
            (1, "1/2/2025"),    # current, although area 15 was never loaded
            (2, "01/03/2025"),  # one of two areas is behind
            (3, "1/1/2025"),    # never loaded
            (4, "1/1/2025"),    # boundary changed, already reloaded
            (5, "1/1/2025"),    # boundary changed, not reloaded, also has an error
            (6, "1/1/2025"),    # errors before, at, after and without a load
            (7, None),          # no live date
            (8, "1/1/2025"),    # never loaded and missing from availability
        ],
        "indicator_id bigint, date_updated string",
    )
    areas = spark.createDataFrame(
        [(11, "Zones v2"), (12, "Districts"), (13, "Wards"), (14, None), (15, "England")],
        "area_id bigint, short string",
    )
    availability = spark.createDataFrame(
        [(1, [12, 15]), (2, [12, 15]), (3, [12, 15]), (4, [11]), (5, [11]),
         (6, [11, 12, 13, 15]), (7, [14])],
        "indicator_id bigint, area_ids array<bigint>",
    )
    d = dt.date
    facts = spark.createDataFrame(
        [
            (1, 12, "Districts", d(2025, 1, 1), _t(1)), (1, 12, "Districts", d(2025, 1, 1), _t(2)),
            (1, 12, "Districts", d(2025, 2, 1), _t(3)), (2, 12, "Districts", d(2025, 2, 1), _t(3)),
            (2, 15, "England", d(2025, 3, 1), _t(4)), (4, 11, "Zones v1", d(2025, 1, 1), _t(1)),
            (4, 11, "Zones v2", d(2025, 1, 1), _t(3)), (5, 11, "Zones v1", d(2025, 1, 1), _t(1)),
            (6, 11, "Zones v2", d(2025, 1, 1), _t(3)), (6, 12, "Districts", d(2025, 1, 1), _t(3)),
            (6, 15, "England", d(2025, 1, 1), _t(3)), (7, 14, "Anything", d(2025, 1, 1), _t(1)),
        ],
        "indicator_id bigint, area_id bigint, area_type string, date_updated_local date, ingested_at timestamp_ntz",
    )
    errors = spark.createDataFrame(
        [(5, 11, _t(2)), (6, 11, _t(2)), (6, 12, _t(3)), (6, 13, _t(4)), (6, 15, _t(4)), (6, 15, _t(5))],
        "indicator_id bigint, area_id bigint, logged_at timestamp_ntz",
    )
    manifest = history.materialize(history.load_manifest(facts))
    return catalogue, areas, availability, manifest, errors


def _pairs(df):
    return sorted((r.indicator_id, r.area_id) for r in df.select("indicator_id", "area_id").collect())


def test_update_log_merges_superseded_loads(inputs):
    log = history.update_log(inputs[3]).collect()
    assert len(log) == 11
    assert sum(r.is_latest for r in log) == 9
    old = [r for r in log if (r.indicator_id, r.area_id) == (1, 12) and not r.is_latest]
    assert len(old) == 1 and old[0].ingested_at is None
    assert sorted(r.pos for r in log) == list(range(1, 12))
    assert all(r.is_latest for r in sorted(log, key=lambda r: r.pos)[:9])


def test_area_mismatch_all_history_and_latest_only(inputs):
    _, areas, _, manifest, _ = inputs
    assert _pairs(audit.area_mismatch(manifest, areas)) == [(4, 11), (5, 11)]
    assert _pairs(audit.area_mismatch(manifest, areas, latest_only=True)) == [(5, 11)]


def test_unresolved_errors(inputs):
    manifest, errors = inputs[3], inputs[4]
    assert _pairs(audit.unresolved_errors(errors, manifest)) == [(5, 11), (6, 12), (6, 15)]
    with_never = audit.unresolved_errors(errors, manifest, include_never_loaded=True).collect()
    assert sorted((r.indicator_id, r.area_id, r.never_loaded) for r in with_never) == [
        (5, 11, False), (6, 12, False), (6, 13, True), (6, 15, False)
    ]


def test_stale_indicators(inputs):
    catalogue, _, _, manifest, _ = inputs
    stale = sorted(r.indicator_id for r in planning.stale_indicators(catalogue, manifest).collect())
    assert stale == [2, 3, 8]
    assert [r.indicator_id for r in planning.stale_indicators(catalogue, manifest, ids=[2, 4]).collect()] == [2]


def test_work_list(inputs):
    work = planning.target_pairs(*inputs)
    rows = sorted(work.collect(), key=lambda r: r.pos)
    assert [(r.indicator_id, r.area_id) for r in rows] == [
        (2, 12), (2, 15), (3, 12), (3, 15), (4, 11), (5, 11), (6, 12), (6, 15)
    ]
    assert [r.pos for r in rows] == list(range(1, 9))


def test_switching_a_criterion_on_never_removes_a_pair(inputs):
    flags = [(u, m, e) for u in (False, True) for m in (False, True) for e in (False, True)]
    results = {f: set(_pairs(planning.target_pairs(*inputs, *f))) for f in flags}
    assert results[(False, False, False)] == set()
    for f in flags:
        for i in range(3):
            on = tuple(True if j == i else v for j, v in enumerate(f))
            assert results[f] <= results[on]


@pytest.mark.parametrize(
    "limit, kept", [(0, 8), (1, 2), (2, 4), (3, 4), (4, 5), (5, 6), (6, 8), (7, 8), (8, 8)]
)
def test_limit_keeps_whole_indicators(inputs, limit, kept):
    work = planning.target_pairs(*inputs)
    assert planning.limit_whole_indicators(work, limit).count() == kept


def test_negative_limit_is_rejected(inputs):
    with pytest.raises(ValueError):
        planning.limit_whole_indicators(planning.target_pairs(*inputs), -1)


def test_work_list_does_not_depend_on_partitioning(spark, inputs):
    catalogue, areas, availability, manifest, errors = inputs
    base = _pairs(planning.target_pairs(*inputs))
    spread = [df.repartition(5) for df in (catalogue, areas, availability, manifest, errors)]
    assert _pairs(planning.target_pairs(*spread)) == base
