"""Input table schemas and the ordered feature lists for the two models."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, str]

BORROWER_FEATURES = (
    "age",
    "income_log",
    "debt_ratio",
    "employment_code",
    "credit_maturity",
    "num_loans",
    "loan_to_income",
    "missed_payments",
    "savings_ratio",
    "financial_burden",
    "payment_history_score",
    "region_risk",
    "rule_flag",
)
INTERACTION_FEATURES = (
    "unemp_x_employment",
    "unemp_x_debt",
    "rate_x_debt",
    "rate_x_loan_income",
    "stress_x_missed",
    "usdclp_x_income",
    "copper_x_region",
    "mkt_x_burden",
)
CREDIT_FEATURES = BORROWER_FEATURES + INTERACTION_FEATURES

BORROWER_COLUMNS = {
    "client_id": "bigint",
    "age": "int",
    "income": "bigint",
    "debt_ratio": "double",
    "employment_status": "string",
    "credit_history_months": "int",
    "num_loans": "int",
    "loan_amount": "bigint",
    "missed_payments": "int",
    "savings_ratio": "double",
    "region": "string",
    "origination_date": "date",
    "is_default": "int",
}
FEATURIZED_BORROWER_COLUMNS = {
    **BORROWER_COLUMNS,
    **{name: "double" for name in CREDIT_FEATURES if name not in BORROWER_COLUMNS},
    "employment_code": "int",
    "rule_flag": "int",
}
DELIVERED_TRANSACTION_COLUMNS = {
    "transaction_id": "bigint",
    "client_id": "bigint",
    "amount": "bigint",
    "merchant_category": "string",
    "hour_of_day": "int",
    "is_foreign": "int",
    "is_weekend": "int",
    "channel": "string",
    "fraud": "int",
}
CARD_TRANSACTION_COLUMNS = {
    **DELIVERED_TRANSACTION_COLUMNS,
    "occurred_at": "timestamp_ntz",
    "booked_at": "timestamp_ntz",
}
LANDED_LINE_COLUMNS = {
    "line_id": "bigint",
    "feed": "string",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "line_no": "bigint",
    "line_text": "string",
}
REPORT_REQUEST_COLUMNS = {
    "request_id": "bigint",
    "client_id": "bigint",
    "requested_at": "timestamp_ntz",
}
MARKET_PRICE_COLUMNS = {
    "symbol": "string",
    "price_date": "date",
    "close_price": "double",
    "volume": "bigint",
    "fetched_at": "timestamp_ntz",
}
BANK_SERIES_COLUMNS = {
    "economy": "string",
    "obs_date": "date",
    "tpm": "double",
    "ipc_yoy": "double",
    "uf": "double",
    "usdclp": "double",
    "unemployment": "double",
    "fetched_at": "timestamp_ntz",
}
INDICATOR_PAYLOAD_COLUMNS = {
    "payload_id": "bigint",
    "economy": "string",
    "indicator_code": "string",
    "fetched_at": "timestamp_ntz",
    "payload": "string",
}
BASELINE_HISTORY_COLUMNS = {
    "macro_variable": "string",
    "seq_no": "bigint",
    "obs_value": "double",
}
SCENARIO_COLUMNS = {
    "scenario": "string",
    "scenario_label": "string",
    "unemployment_delta": "double",
    "rate_delta": "double",
    "income_drop": "double",
    "debt_ratio_increase": "double",
    "layoff_prob": "double",
    "payment_stress": "double",
    "savings_drain": "double",
}

_CALIBRATION_KNOTS_TYPE = "array<struct<margin: double, probability: double>>"
CREDIT_FOLD_COLUMNS = {
    "fold_no": "bigint",
    "lr_intercept": "double",
    "lr_terms": "array<struct<feature: string, center: double, spread: double, weight: double>>",
    "lr_knots": _CALIBRATION_KNOTS_TYPE,
    "gbm_intercept": "double",
    "gbm_knots": _CALIBRATION_KNOTS_TYPE,
    "background": "array<struct<"
    + ", ".join(f"{name}: double" for name in CREDIT_FEATURES)
    + ">>",
}
_NODE_COLUMNS = {
    "tree_no": "bigint",
    "node_no": "bigint",
    "is_leaf": "boolean",
    "feature": "string",
    "threshold": "double",
}
CREDIT_TREE_COLUMNS = {
    "fold_no": "bigint",
    **_NODE_COLUMNS,
    "leaf_value": "double",
    "gain": "double",
}
FRAUD_TREE_COLUMNS = {**_NODE_COLUMNS, "sample_rows": "int"}

INPUT_TABLES: Mapping[str, Columns] = {
    "borrowers": BORROWER_COLUMNS,
    "card_transactions": CARD_TRANSACTION_COLUMNS,
    "landed_lines": LANDED_LINE_COLUMNS,
    "report_requests": REPORT_REQUEST_COLUMNS,
    "market_prices": MARKET_PRICE_COLUMNS,
    "bank_series": BANK_SERIES_COLUMNS,
    "indicator_payloads": INDICATOR_PAYLOAD_COLUMNS,
    "baseline_history": BASELINE_HISTORY_COLUMNS,
    "scenarios": SCENARIO_COLUMNS,
    "credit_folds": CREDIT_FOLD_COLUMNS,
    "credit_trees": CREDIT_TREE_COLUMNS,
    "fraud_trees": FRAUD_TREE_COLUMNS,
}


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def arrow_schema(columns: Columns) -> pa.Schema:
    """Convert columns to an Arrow schema. Parsing the types requires an active SparkSession."""
    return to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
