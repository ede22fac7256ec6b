"""Declared schemas, column lists and constants of the indicator store.

Every stored table has a fixed, all-nullable schema.  Feeds arrive as text and
are landed in these types by ``tidemark.operators.loading``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A pair identifies one download: an indicator published for one area *type*.
PAIR = ["indicator_id", "area_id"]

# What tells one load's rows from another's: the columns of the load manifest.
MANIFEST_KEYS = ["indicator_id", "area_id", "area_type", "date_updated_local", "ingested_at"]

# The nation-level area type and the nation's area code.  Downloads of every
# area type carry the national comparator rows; only the nation's own area
# type keeps them.
NATIONAL_AREA_ID = 15
NATIONAL_AREA_CODE = "E92000001"

# Feed text that means "no value".  Null is treated the same way.
NULL_TOKENS = ("", "NaN", "NA")

# Download attempts allowed per pair and run.
MAX_ATTEMPTS = 2

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_C = T.DecimalType(38, 0)

# The 27 columns of an observation download, in feed order, with the type
# each is stored as.
FEED_TYPES: list[tuple[str, T.DataType]] = [
    ("indicator_id", _L),
    ("indicator_name", _S),
    ("parent_code", _S),
    ("parent_name", _S),
    ("area_code", _S),
    ("area_name", _S),
    ("area_type", _S),
    ("sex", _S),
    ("age", _S),
    ("category_type", _S),
    ("category", _S),
    ("time_period", _S),
    ("value", _D),
    ("lower_ci_95_0_limit", _D),
    ("upper_ci_95_0_limit", _D),
    ("lower_ci_99_8_limit", _D),
    ("upper_ci_99_8_limit", _D),
    ("count", _C),
    ("denominator", _C),
    ("value_note", _S),
    ("recent_trend", _S),
    ("compared_to_england_value_or_percentiles", _S),
    ("compared_to_percentiles", _S),
    ("time_period_sortable", _L),
    ("new_data", _S),
    ("compared_to_goal", _S),
    ("time_period_range", _S),
]
FEED_COLUMNS = [name for name, _ in FEED_TYPES]

# The stored fact table: the feed columns with the requested area type
# inserted after the label, then the publication date and the load time.
FACT_TYPES: list[tuple[str, T.DataType]] = (
    FEED_TYPES[:7]
    + [("area_id", _L)]
    + FEED_TYPES[7:]
    + [("date_updated_local", T.DateType()), ("ingested_at", T.TimestampNTZType())]
)
FACT_COLUMNS = [name for name, _ in FACT_TYPES]
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FACT_TYPES])

# Text columns of the indicator catalogue feed, in feed order.
CATALOGUE_TEXT_COLUMNS = [
    "indicator",
    "indicator_number",
    "rationale",
    "specific_rationale",
    "definition",
    "data_source",
    "indicator_source",
    "definition_of_numerator",
    "source_of_numerator",
    "definition_of_denominator",
    "source_of_denominator",
    "methodology",
    "standard_population_values",
    "frequency",
    "confidence_interval_details",
    "disclosure_control",
    "rounding",
    "caveats",
    "notes",
    "impact_of_covid_19",
    "copyright",
    "data_re_use",
    "links",
    "indicator_content",
    "simple_name",
    "simple_definition",
    "unit",
    "value_type",
    "year_type",
    "polarity",
]
CATALOGUE_FEED_SCHEMA = T.StructType(
    [T.StructField("indicator_id", _L, True)]
    + [T.StructField(c, _S, True) for c in CATALOGUE_TEXT_COLUMNS]
    + [T.StructField("date_updated", _S, True)]
)
# The stored catalogue keeps the feed's text and parses the date.
INDICATOR_META_SCHEMA = T.StructType(
    [T.StructField("indicator_id", _L, True)]
    + [T.StructField(c, _S, True) for c in CATALOGUE_TEXT_COLUMNS]
    + [T.StructField("date_updated", T.DateType(), True)]
)

AREA_META_SCHEMA = T.StructType(
    [
        T.StructField("area_id", _L, True),
        T.StructField("name", _S, True),
        T.StructField("short", _S, True),
        T.StructField("class", _S, True),
        T.StructField("sequence", _L, True),
        T.StructField("can_be_displayed_on_map", T.BooleanType(), True),
    ]
)

AVAILABILITY_SCHEMA = T.StructType(
    [
        T.StructField("indicator_id", _L, True),
        T.StructField("area_ids", T.ArrayType(_L, True), True),
    ]
)

ERROR_SCHEMA = T.StructType(
    [
        T.StructField("indicator_id", _L, True),
        T.StructField("area_id", _L, True),
        T.StructField("logged_at", T.TimestampNTZType(), True),
    ]
)

ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("indicator_id", _L, True),
        T.StructField("area_id", _L, True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("succeeded", T.BooleanType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("rows_returned", _L, True),
        T.StructField("attempted_at", T.TimestampNTZType(), True),
    ]
)

# Staged download rows: the requested pair and attempt, then the raw feed text.
FETCHED_SCHEMA = T.StructType(
    [
        T.StructField("req_indicator_id", _L, True),
        T.StructField("req_area_id", _L, True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
    ]
    + [T.StructField(c, _S, True) for c in FEED_COLUMNS]
)

# Names of the input tables, as stored side by side in one folder.
TABLE_SCHEMAS = {
    "area_types": AREA_META_SCHEMA,
    "indicator_catalogue": CATALOGUE_FEED_SCHEMA,
    "area_availability": AVAILABILITY_SCHEMA,
    "indicator_data": FACT_SCHEMA,
    "ingestion_errors": ERROR_SCHEMA,
    "fetch_attempts": ATTEMPT_SCHEMA,
    "fetched_rows": FETCHED_SCHEMA,
}
