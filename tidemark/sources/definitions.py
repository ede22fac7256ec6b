"""What a store consists of: four tables and two monitoring views, each with a comment.

A store keeps these definitions beside its data, so that any later session
finds the same objects.  A view is kept as its query, in which ``{name}``
stands for a table of the store; ``{load_manifest}`` has one row per load and
label of the fact history, so that the views read no facts.
"""

from __future__ import annotations

from tidemark.schemas import AREA_META_SCHEMA, ERROR_SCHEMA, FACT_SCHEMA, INDICATOR_META_SCHEMA

UPDATE_LOG = """
SELECT DISTINCT m.indicator_id, m.area_id, m.area_type, m.date_updated_local,
       coalesce(m.ingested_at = l.last_load, false) AS is_latest,
       CASE WHEN m.ingested_at = l.last_load THEN m.ingested_at END AS ingested_at
FROM {load_manifest} m
LEFT JOIN (SELECT indicator_id, area_id, max(ingested_at) AS last_load FROM {load_manifest} GROUP BY indicator_id, area_id) l
  ON m.indicator_id = l.indicator_id AND m.area_id = l.area_id
"""
AREA_MISMATCH_LOG = """
SELECT DISTINCT m.indicator_id, m.area_id, m.area_type AS area_type_data, a.short AS area_type_meta
FROM {load_manifest} m JOIN {metadata_area} a ON m.area_id = a.area_id
WHERE m.area_type != a.short
"""


def _table(stored_as: str, schema, comment: str) -> dict:
    return {"kind": "table", "stored_as": stored_as, "schema": schema.jsonValue(), "comment": comment}


OBJECTS = {
    "indicator_data": _table("indicator_data", FACT_SCHEMA,
                             "Fact history: one full copy of a pair's rows per load, stamped with its load time"),
    "ingestion_error_log": _table("ingestion_errors", ERROR_SCHEMA,
                                  "Pairs whose downloads failed twice, with the run's load time"),
    "metadata_indicator": _table("indicator_meta", INDICATOR_META_SCHEMA, "Indicator catalogue, replaced by each refresh"),
    "metadata_area": _table("area_meta", AREA_META_SCHEMA, "Area-type catalogue, replaced by each refresh"),
    "indicator_update_log": {"kind": "view", "query": UPDATE_LOG, "comment": "Loaded versions of each pair, latest load flagged"},
    "indicator_area_mismatch_log": {"kind": "view", "query": AREA_MISMATCH_LOG,
                                    "comment": "Pairs stored under an outdated area-type label; should be empty"},
}
