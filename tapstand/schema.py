"""Schemas, status classes and common column groups for the water point tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "id"
LABEL = "status_group"

FUNCTIONAL = "functional"
NEEDS_REPAIR = "functional needs repair"
FAILED = "non functional"

# The three status classes in code point order, keyed by the short names used in column names.
CLASSES = {
    "functional": FUNCTIONAL,
    "needs_repair": NEEDS_REPAIR,
    "non_functional": FAILED,
}
STATUSES = list(CLASSES.values())

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_YES_NO = BooleanType()

# Data types of the water point survey fields, in CSV column order.
_FEATURE_TYPES = {
    "amount_tsh": _REAL,
    "date_recorded": _TEXT,
    "funder": _TEXT,
    "gps_height": _WHOLE,
    "installer": _TEXT,
    "longitude": _REAL,
    "latitude": _REAL,
    "wpt_name": _TEXT,
    "num_private": _WHOLE,
    "basin": _TEXT,
    "subvillage": _TEXT,
    "region": _TEXT,
    "region_code": _WHOLE,
    "district_code": _WHOLE,
    "lga": _TEXT,
    "ward": _TEXT,
    "population": _WHOLE,
    "public_meeting": _YES_NO,
    "recorded_by": _TEXT,
    "scheme_management": _TEXT,
    "scheme_name": _TEXT,
    "permit": _YES_NO,
    "construction_year": _WHOLE,
    "extraction_type": _TEXT,
    "extraction_type_group": _TEXT,
    "extraction_type_class": _TEXT,
    "management": _TEXT,
    "management_group": _TEXT,
    "payment": _TEXT,
    "payment_type": _TEXT,
    "water_quality": _TEXT,
    "quality_group": _TEXT,
    "quantity": _TEXT,
    "quantity_group": _TEXT,
    "source": _TEXT,
    "source_type": _TEXT,
    "source_class": _TEXT,
    "waterpoint_type": _TEXT,
    "waterpoint_type_group": _TEXT,
}

FEATURES = list(_FEATURE_TYPES)
NUMERIC_FEATURES = [
    name for name, dtype in _FEATURE_TYPES.items() if dtype in (_WHOLE, _REAL)
]
CATEGORICAL_FEATURES = [name for name in FEATURES if name not in NUMERIC_FEATURES]

# Numeric features that are quantities rather than codes.
MEASURES = [name for name in NUMERIC_FEATURES if not name.endswith("_code")]

# Measures that use 0 as a sentinel for a missing value.
ZERO_SENTINEL_COLUMNS = ["construction_year", "population", "gps_height", "longitude"]

COORDINATE_COLUMNS = ("longitude", "latitude")

# Administrative areas from coarse to fine: region, district and ward.
GEO_LEVELS = ["region", "lga", "ward"]


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


VALUES_SCHEMA = _build_schema({KEY: _WHOLE, **_FEATURE_TYPES})
LABELS_SCHEMA = _build_schema({KEY: _WHOLE, LABEL: _TEXT})

# Schemas of the three CSV datasets in a delivery.
DATASET_SCHEMAS = {
    "train_values": VALUES_SCHEMA,
    "train_labels": LABELS_SCHEMA,
    "test_values": VALUES_SCHEMA,
}

TABLE_SCHEMAS = {
    **DATASET_SCHEMAS,
    "csv_lines": _build_schema(
        {
            "line_id": _WHOLE,
            "file_name": _TEXT,
            "dataset": _TEXT,
            "line_no": _WHOLE,
            "line": _TEXT,
        }
    ),
    "resurveys": _build_schema(
        {
            "visit_id": _WHOLE,
            "saved_at": TimestampType(),
            KEY: _WHOLE,
            **_FEATURE_TYPES,
            LABEL: _TEXT,
        }
    ),
}
