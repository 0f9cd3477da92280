"""Transaction column names and schemas for CSV extracts and the raw and staging layers."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COMPONENTS = tuple(f"v{number}" for number in range(1, 29))
FEATURES = (*COMPONENTS, "amount")

# The anonymised PCA components most predictive of fraud; the fact table keeps only these.
KEY_COMPONENTS = ("v1", "v2", "v3", "v4", "v5", "v14", "v17")
KEY_FEATURES = (*KEY_COMPONENTS, "amount")

# The 31 source columns of a transaction. The source has no primary key.
VALUE_COLUMNS = ("time_s", *FEATURES, "class_label")

# Maps raw column names to CSV header names. Missing columns are reported in this order.
CSV_NAMES = {
    "time_s": "Time",
    "amount": "Amount",
    "class_label": "Class",
    **{name: name.upper() for name in COMPONENTS},
}

# Maps raw column names to their silver and gold layer names, in staging view column order.
STAGED_NAMES = {
    "time_s": "transaction_time_seconds",
    "amount": "transaction_amount",
    "class_label": "is_fraud",
    **{name: f"pca_feature_{int(name[1:]):02d}" for name in COMPONENTS},
    "ingested_at": "ingested_at",
}


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_VALUE_TYPES = dict.fromkeys(VALUE_COLUMNS, DoubleType()) | {"class_label": ShortType()}

RAW_SCHEMA = _struct(**_VALUE_TYPES, ingested_at=TimestampNTZType())

TABLE_SCHEMAS = {
    "raw_transactions": RAW_SCHEMA,
    "transaction_feed": _struct(
        message_id=LongType(), sent_at=TimestampNTZType(), **_VALUE_TYPES
    ),
    "label_reviews": _struct(
        review_id=LongType(),
        message_id=LongType(),
        reviewed_at=TimestampNTZType(),
        verdict=ShortType(),
        remark=StringType(),
    ),
    "landing_files": _struct(
        file_id=LongType(),
        file_name=StringType(),
        run_at=TimestampNTZType(),
        header_text=StringType(),
    ),
    "landing_lines": _struct(
        line_id=LongType(), file_id=LongType(), line_text=StringType()
    ),
    "check_rules": _struct(
        check_id=LongType(),
        check_name=StringType(),
        target_column=StringType(),
        min_value=DoubleType(),
        max_value=DoubleType(),
        accepted=ArrayType(DoubleType()),
    ),
    "risk_rules": _struct(
        rule_id=LongType(),
        high_velocity=LongType(),
        high_amount=DoubleType(),
        medium_velocity=LongType(),
        medium_amount=DoubleType(),
    ),
}
