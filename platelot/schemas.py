"""Explicit schemas for all stored tables. This package never infers a schema from text."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BYTES = BinaryType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``, in order."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# One response from a paginated feed. A pull is one run of the fetcher, starting at offset 0.
RESPONSE_SCHEMA = build_schema(
    fetch_id=LONG, pull_id=LONG, page_offset=LONG, fetched_at=TIMESTAMP, body=TEXT
)

# One topic message.
MESSAGE_SCHEMA = build_schema(
    msg_offset=LONG, msg_time=TIMESTAMP, msg_key=BYTES, msg_value=BYTES
)

# A rejected message, with its raw bytes preserved so that it can be repaired and replayed.
QUARANTINE_SCHEMA = build_schema(MESSAGE_SCHEMA, reason=TEXT, bad_field=TEXT)

# One violation cited at a visit. camis is the restaurant id, dba its trade name and bbl the
# borough-block-lot number of its building. A lower score is better.
INSPECTION_SCHEMA = build_schema(
    camis=TEXT,
    dba=TEXT,
    boro=TEXT,
    zipcode=TEXT,
    cuisine_description=TEXT,
    inspection_date=DATE,
    critical_flag=TEXT,
    score=INT,
    grade=TEXT,
    grade_date=DATE,
    violation_code=TEXT,
    violation_description=TEXT,
    inspection_type=TEXT,
    bbl=LONG,
)

# One raw tax lot record; assesstot is its assessed value. Cleaning preserves this schema.
LOT_SCHEMA = build_schema(
    address=TEXT,
    zipcode=TEXT,
    borough=TEXT,
    assesstot=DOUBLE,
    yearbuilt=INT,
    sanitboro=INT,
    policeprct=INT,
    comarea=DOUBLE,
    retailarea=DOUBLE,
    unitstotal=INT,
    bbl=LONG,
)

# A cleaned inspection row enriched with building attributes.
ANALYSIS_SCHEMA = build_schema(
    camis=TEXT,
    restaurant_name=TEXT,
    borough=TEXT,
    zipcode=TEXT,
    cuisine_description=TEXT,
    property_value=DOUBLE,
    year_built=INT,
    retailarea=DOUBLE,
    policeprct=INT,
    inspection_date=DATE,
    is_critical=INT,
    score=INT,
    grade=TEXT,
    grade_date=DATE,
    inspection_type=TEXT,
    inspection_year=LONG,
    inspection_month=LONG,
    violation_description=TEXT,
    score_category=TEXT,
    building_age_at_inspection=DOUBLE,
)

CUISINE_REPORT_SCHEMA = build_schema(
    cuisine=TEXT,
    num_restaurants=LONG,
    total_inspections=LONG,
    avg_score=DOUBLE,
    critical_violation_rate=DOUBLE,
    grade_a_rate=DOUBLE,
    grade_b_rate=DOUBLE,
    grade_c_rate=DOUBLE,
    score_std_dev=DOUBLE,
)

BOROUGH_REPORT_SCHEMA = build_schema(
    borough=TEXT,
    num_restaurants=LONG,
    total_inspections=LONG,
    avg_score=DOUBLE,
    median_score=DOUBLE,
    critical_violation_rate=DOUBLE,
    grade_a_pct=DOUBLE,
    grade_b_pct=DOUBLE,
    grade_c_pct=DOUBLE,
    restaurants_with_critical_violations=LONG,
)

MONTHLY_REPORT_SCHEMA = build_schema(
    inspection_year=LONG,
    inspection_month=LONG,
    num_inspections=LONG,
    avg_score=DOUBLE,
    critical_rate=DOUBLE,
    num_restaurants_inspected=LONG,
)

PROFILE_SCHEMA = build_schema(
    camis=TEXT,
    restaurant_name=TEXT,
    borough=TEXT,
    cuisine_description=TEXT,
    num_inspections=LONG,
    avg_score=DOUBLE,
    score_std_dev=DOUBLE,
    score_range=INT,
    critical_rate=DOUBLE,
    first_inspection=DATE,
    last_inspection=DATE,
    anomaly_type=TEXT,
)

VALUE_BAND_REPORT_SCHEMA = build_schema(
    property_value_range=TEXT,
    num_restaurants=LONG,
    total_inspections=LONG,
    avg_score=DOUBLE,
    critical_rate=DOUBLE,
    grade_a_rate=DOUBLE,
    score_volatility=DOUBLE,
)

VIOLATION_REPORT_SCHEMA = build_schema(
    violation_category=TEXT,
    frequency=LONG,
    restaurants_affected=LONG,
    is_critical_rate=DOUBLE,
)


@dataclass(frozen=True)
class Feed:
    """A source of JSON records, with its target schema and optional message key field."""

    name: str
    schema: StructType
    key_field: str | None = None


INSPECTION_FEED = Feed("inspections", INSPECTION_SCHEMA, key_field="camis")
LOT_FEED = Feed("lots", LOT_SCHEMA)
FEEDS = (INSPECTION_FEED, LOT_FEED)
