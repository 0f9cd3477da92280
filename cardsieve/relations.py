"""Table and view names for the daily refresh, in dependency order."""

RAW = "raw.transactions"
STAGING = "silver.stg_transactions"
FEATURE_TABLE = "silver.int_fraud_features"
FACTS = "gold.fraud_mart"
REPORT = "gold.reporting_mart"
