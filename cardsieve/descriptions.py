"""Catalog descriptions for the relations and columns of the daily refresh."""

from cardsieve.relations import FACTS, FEATURE_TABLE, RAW, REPORT, STAGING
from cardsieve.schema import COMPONENTS, STAGED_NAMES

RELATION_DESCRIPTIONS = {
    RAW: "The latest load as delivered, one row per transaction; it has no key and is unchecked.",
    STAGING: "The raw table under readable column names, always showing the latest load.",
    FEATURE_TABLE: "Every transaction with its elapsed hour, spend tier and velocity.",
    FACTS: "Every transaction with its key components and risk level, for investigators.",
    REPORT: "Traffic, fraud, money and risk levels, one row per elapsed hour with transactions.",
}

_RAW_COLUMNS = {
    "time_s": "When the transaction happened, in seconds since the origin.",
    "amount": "The amount charged, in euros.",
    "class_label": "The label: 1 is fraud, 0 is legitimate.",
    "ingested_at": "When the row was loaded, in UTC.",
    **{
        name: f"Anonymised principal component {name[1:]}, without a unit."
        for name in COMPONENTS
    },
}

COLUMN_DESCRIPTIONS = {
    **_RAW_COLUMNS,
    **{STAGED_NAMES[name]: description for name, description in _RAW_COLUMNS.items()},
    "transaction_hour": "Whole hours since the origin, not the hour of the day; null if untimed.",
    "amount_bucket": "Spend tier: micro below 10 euros, small 100, medium 1,000, otherwise large.",
    "velocity_1h": "The position of the transaction in its hour, from 1, over all cards.",
    "risk_score": (
        "HIGH for a velocity over 10 and over 500 euros, MEDIUM for a velocity over 5 or over"
        " 200 euros, otherwise LOW."
    ),
    "total_transactions": "The number of transactions in the hour.",
    "total_fraud_transactions": "The sum of the labels in the hour, where 1 is fraud.",
    "fraud_rate_pct": "The mean label in the hour, in percent, to four places.",
    "avg_transaction_amount": "The mean amount in the hour, in euros.",
    "total_transaction_volume": "The sum of the amounts in the hour, in euros.",
    "total_fraud_volume": "The sum of the amounts labelled 1 (fraud) in the hour, in euros.",
    "high_risk_count": "The number of HIGH-risk transactions in the hour.",
    "medium_risk_count": "The number of MEDIUM-risk transactions in the hour.",
    "low_risk_count": "The number of LOW-risk transactions in the hour.",
}

# Defaults for columns omitted from an insert, keyed by (relation, column). ingested_at defaults
# to the current UTC timestamp, regardless of the session time zone.
COLUMN_DEFAULTS = {
    (RAW, "ingested_at"): (
        "timestampadd(MICROSECOND, unix_micros(current_timestamp()), TIMESTAMP_NTZ '1970-01-01')"
    )
}
