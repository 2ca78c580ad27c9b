"""Display labels and formatting for the Spanish-language dashboard."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskweave.functions.formulas import (
    array,
    with_columns,
    literal,
    lookup,
    project,
    struct,
    aggregate_by,
)
from riskweave.functions.text import format_money, format_percent
from riskweave.operators.decisions import DECISIONS

# Display labels for risk levels, decisions and fraud categories.
RISK_LABELS = {"low": "Bajo", "medium": "Medio", "high": "Alto"}
DECISION_LABELS = {decision: decision for decision in DECISIONS.values()}
FRAUD_LABELS = {
    "normal": "Normal",
    "suspicious": "Sospechoso",
    "high_risk": "Alto Riesgo",
    "critical": "Crítico",
}

# Display labels for merchant categories.
MERCHANT_LABELS = {
    "atm": "Giros de efectivo",
    "gas": "Estaciones de servicio",
    "grocery": "Alimentos y almacén",
    "health": "Clínicas y farmacias",
    "luxury": "Joyas y bienes suntuarios",
    "online": "Compras por internet",
    "restaurant": "Comidas fuera de casa",
    "retail": "Tiendas y comercio general",
    "travel": "Pasajes y alojamiento",
    "utility": "Cuentas de luz, agua y gas",
}

# Plain-language labels for model features, for users who do not know the underlying formulas.
FEATURE_LABELS = {
    "age": "Años cumplidos del titular",
    "income_log": "Orden de magnitud de la renta",
    "debt_ratio": "Nivel de endeudamiento",
    "employment_code": "Fuente de sus ingresos",
    "credit_maturity": "Tiempo como sujeto de crédito",
    "num_loans": "Préstamos a su nombre",
    "loan_to_income": "Préstamo en meses de renta",
    "missed_payments": "Cuotas impagas",
    "savings_ratio": "Parte de la renta que guarda",
    "financial_burden": "Endeudamiento ponderado por el préstamo",
    "payment_history_score": "Puntualidad sobre doce cuotas",
    "region_risk": "Recargo por zona de residencia",
    "rule_flag": "Fuera de la política de crédito",
    "unemp_x_employment": "Exposición a perder el trabajo",
    "unemp_x_debt": "Endeudamiento ante la cesantía prevista",
    "rate_x_debt": "Encarecimiento de lo que ya debe",
    "rate_x_loan_income": "Encarecimiento de este préstamo",
    "stress_x_missed": "Mora en una economía tensa",
    "usdclp_x_income": "Renta baja frente al alza del dólar",
    "copper_x_region": "Zona vulnerable a la baja del cobre",
    "mkt_x_burden": "Compromisos altos en mercados revueltos",
}


def with_display_label(
    df: DataFrame, column: str, labels: Mapping[str, str]
) -> DataFrame:
    """Add a ``display_label`` for ``column``, falling back to the raw value if it has no label."""
    return with_columns(
        df, display_label=f"coalesce({lookup(column, labels)}, {column})"
    )


def category_distribution(
    df: DataFrame, column: str, labels: Mapping[str, str], weight: str = "1"
) -> DataFrame:
    """Return the count and share of each category in ``labels``, including empty ones, weighting rows by ``weight``."""
    entries = array(
        struct(
            category=literal(category),
            display_label=literal(label),
            row_count=f"coalesce(sum({weight}) FILTER (WHERE {column} = {literal(category)}), 0)",
        )
        for category, label in labels.items()
    )
    counts = aggregate_by(df, total=f"sum({weight})", entries=entries)
    categories = counts.selectExpr(
        f"{literal(column)} AS panel", "inline_outer(entries)", "total"
    )
    return with_columns(categories, share="try_divide(row_count, total)").drop("total")


def format_borrower_listing(ranked_df: DataFrame) -> DataFrame:
    """Format ranked, scored borrowers for display in a table."""
    return project(
        ranked_df,
        "place",
        "client_id",
        "pd",
        "decision",
        "credit_score",
        "missed_payments",
        risk_label=lookup("risk_level", RISK_LABELS),
        pd_text=format_percent("pd"),
        debt_text=format_percent("debt_ratio", 0),
        income_text=format_money("income"),
    )
