"""Schema definitions for the feed and the bronze and silver tables."""

from collections.abc import Collection, Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sluicebox.sources.tables import TableSpec

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE, TIME = DateType(), TimestampType()

EVENT_ID = "_event_id"
PRODUCER = "_producer_instance"
LATENCY = "_ingestion_latency_seconds"
LOADED_AT = "_bronze_loaded_at"


def build_schema(
    *parts: Iterable[StructField], required: Collection[str] = (), **columns: DataType
) -> StructType:
    """Build a schema from the fields in ``parts``, followed by ``columns``.

    Entries of ``columns`` that are listed in ``required`` are NOT NULL.
    """
    new_fields = [
        StructField(name, data_type, name not in required)
        for name, data_type in columns.items()
    ]
    return StructType([field for part in parts for field in part] + new_fields)


# Raw events as delivered by producers. `dt` and `hour` are partition directories in the landing zone.
LANDING = build_schema(
    id=LONG,
    type=TEXT,
    title=TEXT,
    user=TEXT,
    bot=FLAG,
    wiki=TEXT,
    timestamp=LONG,
    server_url=TEXT,
    meta=build_schema(
        uri=TEXT,
        request_id=TEXT,
        id=TEXT,
        dt=TEXT,
        domain=TEXT,
        stream=TEXT,
        topic=TEXT,
        partition=LONG,
        offset=LONG,
    ),
    length=build_schema(old=LONG, new=LONG),
    _event_id=TEXT,
    _ingested_at=TEXT,
    _producer_instance=TEXT,
    _extra_fields=TEXT,
    _schema_version=TEXT,
    dt=DATE,
    hour=INT,
)

CORRECTION_LOG = build_schema(
    build_schema(change_seq=LONG, change_op=TEXT, committed_at=TIME), LANDING
)

WIKI_SNAPSHOT = build_schema(
    wiki_code=TEXT,
    language_name=TEXT,
    project_type=TEXT,
    is_closed=FLAG,
    _snapshot_fetched_at=TIME,
    required={"wiki_code"},
)

SILVER_EVENT = build_schema(
    id=LONG,
    type=TEXT,
    title=TEXT,
    user=TEXT,
    bot=FLAG,
    wiki=TEXT,
    timestamp=TIME,
    server_url=TEXT,
    _event_id=TEXT,
    _ingested_at=TIME,
    _producer_instance=TEXT,
    _extra_fields=TEXT,
    _schema_version=TEXT,
    meta_uri=TEXT,
    meta_request_id=TEXT,
    meta_id=TEXT,
    meta_dt=TIME,
    meta_domain=TEXT,
    meta_stream=TEXT,
    meta_topic=TEXT,
    meta_partition=LONG,
    meta_offset=LONG,
    length_old=LONG,
    length_new=LONG,
    _ingestion_latency_seconds=LONG,
    _is_late_arrival=FLAG,
    _silver_loaded_at=TIME,
    dt=DATE,
    hour=INT,
    required={"meta_dt", "_is_late_arrival", "_silver_loaded_at"},
)

# `meta_dt` is nullable here because a missing value is one of the rejection reasons.
VALIDATED_EVENT = build_schema(
    **{field.name: field.dataType for field in SILVER_EVENT},
    _dq_failure_reasons=ArrayType(TEXT),
    required={"_is_late_arrival", "_silver_loaded_at", "_dq_failure_reasons"},
)

# Columns with a distinct value for nearly every event.
_HIGH_CARDINALITY = ("id", EVENT_ID, "_ingested_at", "_extra_fields")
_HIGH_CARDINALITY_META = ("request_id", "id", "dt", "offset")
_HIGH_CARDINALITY_LANDED = (
    *_HIGH_CARDINALITY,
    *(f"meta.{name}" for name in _HIGH_CARDINALITY_META),
)
_HIGH_CARDINALITY_FLAT = (
    *_HIGH_CARDINALITY,
    *(f"meta_{name}" for name in _HIGH_CARDINALITY_META),
)

BRONZE_CHANGES = TableSpec(
    "bronze_changes",
    "bronze",
    "Every delivery of a change event as it landed, repeats included.",
    build_schema(
        LANDING, _rescued_data=TEXT, _bronze_loaded_at=TIME, required={LOADED_AT}
    ),
    keys=(EVENT_ID,),
    date_column="dt",
    tags={"source_format": "parquet"},
    from_files=True,
    seldom_repeated=_HIGH_CARDINALITY_LANDED,
)

BRONZE_CORRECTIONS = TableSpec(
    "bronze_corrections",
    "bronze",
    "The source's log of corrections to landed events, as it was received.",
    CORRECTION_LOG,
    tags={"source_format": "parquet"},
)

BRONZE_REFERENCE = TableSpec(
    "bronze_reference",
    "bronze",
    "The list of wikis, one row per wiki and snapshot.",
    build_schema(WIKI_SNAPSHOT, _bronze_loaded_at=TIME, required={LOADED_AT}),
    keys=("wiki_code",),
    tags={"source_format": "json", "inferred_schema": "false"},
)

SILVER_VALID = TableSpec(
    "silver_valid",
    "silver",
    "Change events that pass every quality dimension: flat, typed and deduplicated.",
    SILVER_EVENT,
    keys=(EVENT_ID,),
    date_column="dt",
    sort_by=("wiki",),
    seldom_repeated=_HIGH_CARDINALITY_FLAT,
)

SILVER_REJECTED = TableSpec(
    "silver_rejected",
    "silver",
    "Deliveries that fail a quality dimension, with their reasons, repeats included.",
    VALIDATED_EVENT,
    keys=(EVENT_ID,),
    date_column="dt",
    sort_by=("wiki",),
    tags={"subtype": "rejected"},
    seldom_repeated=_HIGH_CARDINALITY_FLAT,
)

VALID_CHANGES = TableSpec(
    "silver_valid_changes",
    "silver",
    "The rows that corrections and repairs put into the valid table (insert) or took out (delete).",
    build_schema(SILVER_EVENT, change_op=TEXT, changed_at=TIME),
)

CORE_TABLES = (BRONZE_CHANGES, BRONZE_REFERENCE, SILVER_VALID, SILVER_REJECTED)
