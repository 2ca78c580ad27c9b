"""Normalize the two macro feeds into readings: ``economy, series, obs_date, obs_value, fetched_at``.

A date can have multiple readings because feeds resend and revise values. ``operators.macro`` deduplicates them.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from riskweave.functions.formulas import (
    with_columns,
    with_columns_no_pushdown,
    literal,
    format_literals,
    lookup,
    project,
)
from riskweave.functions.numeric import is_finite

# tpm is the policy rate, ipc the consumer price index, uf the inflation-indexed unit of account.
BANK_SERIES = ("tpm", "ipc_yoy", "uf", "usdclp", "unemployment")
BANK_LOOKBACK_DAYS = 400

# The public API's indicator codes mapped to series names.
INDICATOR_SERIES = {"uf": "uf", "ipc": "ipc_monthly", "tpm": "tpm", "dolar": "usdclp"}

# Entries are parsed as variants so that a malformed entry does not invalidate the others. The
# payload is wrapped in an envelope because Spark would otherwise ignore trailing text after a JSON value.
_ENVELOPE_SCHEMA = "payload struct<serie: array<variant>>, complete boolean"
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

_ISO_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
_SECONDS_PER_DAY = 86_400

_READING_COLUMNS = ("economy", "series", "obs_date", "obs_value", "fetched_at")


def extract_bank_readings(
    wide_df: DataFrame, as_of: date, lookback_days: int = BANK_LOOKBACK_DAYS
) -> DataFrame:
    """Unpivot the wide central bank table, keeping finite values within the lookback window."""
    recent_df = wide_df.filter(
        f"obs_date BETWEEN {literal(as_of - timedelta(lookback_days))} AND {literal(as_of)}"
    )
    readings_df = recent_df.unpivot(
        ["economy", "obs_date", "fetched_at"], list(BANK_SERIES), "series", "obs_value"
    )
    return readings_df.filter(is_finite("obs_value")).selectExpr(*_READING_COLUMNS)


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Add ``series`` and ``entries`` to the payloads of known indicators. ``entries`` is null if parsing fails."""
    envelope = """concat('{"payload":', payload, ',"complete":true}')"""
    parsed_df = with_columns(
        payloads_df.filter(f"indicator_code IN ({format_literals(INDICATOR_SERIES)})"),
        series=lookup("indicator_code", INDICATOR_SERIES),
        envelope=f"from_json({envelope}, '{_ENVELOPE_SCHEMA}', {_STRICT_JSON})",
    )
    return with_columns(
        parsed_df, entries="if(envelope.complete, envelope.payload.serie, NULL)"
    ).drop("envelope")


def get_unparseable_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the payloads that could not be parsed into an array of entries, with the failure reason."""
    reason = """CASE
        WHEN coalesce(trim(payload), '') = '' THEN 'empty response'
        WHEN try_parse_json(payload) IS NULL THEN 'not valid JSON'
        ELSE 'not a single object with an array serie'
    END"""
    return with_columns(parsed_df.filter("entries IS NULL"), reason=reason).drop(
        "series", "entries"
    )


def extract_indicator_readings(parsed_df: DataFrame, as_of: date) -> DataFrame:
    """Explode parsed payloads into UTC-dated readings, keeping entries with a numeric value and a zoned timestamp."""
    entries_df = project(
        parsed_df, "economy", "series", "fetched_at", entry="explode_outer(entries)"
    )
    fields_df = with_columns(
        entries_df,
        moment="try_variant_get(entry, '$.fecha', 'string')",
        amount="try_variant_get(entry, '$.valor')",
    )
    with_seconds = (
        "if(substr(moment, 17, 1) = ':', moment, overlay(moment, ':00', 17, 0))"
    )
    epoch_day = f"int(floor(unix_seconds(try_cast({with_seconds} AS timestamp_ltz)) / {_SECONDS_PER_DAY}))"
    utc_date = f"if(endswith(moment, 'Z'), try_cast(substr(moment, 1, 10) AS date), date_from_unix_date({epoch_day}))"
    is_numeric = (
        "substr(schema_of_variant(amount), 1, 7) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
    )
    readings_df = with_columns_no_pushdown(
        fields_df,
        obs_date=f"if(moment RLIKE {literal(_ISO_TIMESTAMP)}, {utc_date}, NULL)",
        obs_value=f"if({is_numeric}, try_cast(amount AS double), NULL)",
    )
    return readings_df.filter(
        f"obs_date <= {literal(as_of)} AND {is_finite('obs_value')}"
    ).selectExpr(*_READING_COLUMNS)
