"""Reports and LLM prompts rendered as text columns, scaling from a few borrowers to the whole portfolio."""

from pyspark.sql import DataFrame

from riskweave.functions.formulas import (
    with_columns,
    label_by_thresholds,
    literal,
    lookup,
    aggregate_by,
    with_constants,
)
from riskweave.functions.numeric import finite_or_null
from riskweave.functions.text import (
    fill_template,
    format_money,
    format_percent,
    format_percent_points,
)
from riskweave.operators.conditions import Conditions
from riskweave.operators.decisions import APPROVE, REJECT, REVIEW

# Reports flag a debt ratio or missed payment count above these thresholds.
ELEVATED_DEBT_RATIO = 0.5
WARNING_MISSED_PAYMENTS = 2

# Portfolio grade thresholds, in order: upper bounds on mean PD, upper bounds on high-risk share, lower bounds on mean PD.
PD_GRADES = {"controlled": 0.20, "moderate": 0.35, "high": 0.50}
CONCENTRATION_GRADES = {"normal": 0.20, "elevated": 0.35}
REPORT_GRADES = {"elevated": 0.25, "moderate": 0.15}

TERMS = {
    APPROVE: "Grant the loan on standard terms.",
    REVIEW: "Offer 70% of the amount, at a rate 2-3% higher and against extra collateral.",
    REJECT: "Decline the application. The borrower may reapply in six months.",
}
ADVICE = {
    "tighten": "tighten lending criteria and start collections early, because macro stress is high",
    "maintain": "maintain the present lending criteria and revisit the borrowers under review each month",
}

PORTFOLIO_COLUMNS = {
    "total_clients": "bigint",
    "high_clients": "bigint",
    "high_share": "double",
    "avg_pd": "double",
    "pd_grade": "string",
    "concentration": "string",
    "report_grade": "string",
    "fraud_alerts": "bigint",
    "advice": "string",
    "report": "string",
    "prompt": "string",
}

BORROWER_REPORT = """\
Credit report for borrower {client_id}
Scenario: {scenario_label}

Summary
Risk level: {risk_level}. Probability of default: {pd}. Credit score: {credit_score}/850. Decision: {decision}.

Risk factors
- Debt ratio: {debt_ratio}{debt_mark}
- Missed payments: {missed_payments}{payment_mark}
- Employment status: {employment_status}
- Months of credit history: {credit_history_months}

Macro context
Unemployment forecast: {unemployment_forecast}. Rate forecast: {rate_forecast}. Macro stress: {macro_stress}.

Terms
{terms}"""

PORTFOLIO_REPORT = """\
Portfolio report
Scenario: {scenario_label}

Summary
The book holds {total_clients} borrowers and its risk is {report_grade}. \
Mean probability of default: {avg_pd}. Mean credit score: {avg_credit_score}/850.

Risk factors
- Share at high risk: {high_share}
- Share rejected: {rejected_share}

Macro context
Unemployment forecast: {unemployment_forecast}. Rate forecast: {rate_forecast}. Macro stress: {macro_stress}.

Recommendations
We advise to {advice_text}. Attend first to the {high_clients} borrowers at high risk."""

_ECONOMY_FACTS = """\
Economy, under the scenario "{scenario_label}"
- Forecasts: unemployment {unemployment_forecast}, policy rate {rate_forecast}, inflation {inflation_forecast}
- Macro stress: {macro_stress}; market risk: {market_risk}
- UF: {uf}; USD/CLP: {usdclp}"""

BORROWER_PROMPT = (
    """\
Write a credit note on one borrower for the lending committee of a retail bank. Use only the facts below.

Borrower {client_id}
- Age: {age}; employment status: {employment_status}
- Monthly income: {income}; loan amount: {loan_amount}; debt ratio: {debt_ratio}
- Months of credit history: {credit_history_months}; missed payments: {missed_payments}

Assessment
- Probability of default: {pd}; risk level: {risk_level}; credit score: {credit_score}/850
- Decision: {decision}{factors}

"""
    + _ECONOMY_FACTS
    + """

Card fraud
- Flagged transactions of this borrower: {flagged_transactions}; fraud rate of the portfolio: {portfolio_fraud_rate}

Answer in at most 250 words, in four sections: summary, risk factors, macro context, decision."""
)

PORTFOLIO_PROMPT = (
    """\
Write a briefing on the loan book for the risk committee of a retail bank. Use only the facts below.

Loan book of {total_clients} borrowers
- Mean probability of default: {avg_pd}, graded {pd_grade}; mean credit score: {avg_credit_score}/850
- Risk levels: low {low_share}, medium {medium_share}, high {high_share}; concentration graded {concentration}
- Decisions: approved {approved_share}, under review {review_share}, rejected {rejected_share}

"""
    + _ECONOMY_FACTS
    + """

Card fraud
- Flagged transactions: {fraud_alerts}; fraud rate: {portfolio_fraud_rate}

Answer in at most 280 words, in four sections: summary, risk factors, macro context, recommendations."""
)

# Formatting expressions for template placeholders; any other placeholder uses the column of that name as is.
_DISPLAY_EXPRS = {
    **{name: format_percent(name) for name in ("pd", "avg_pd", "portfolio_fraud_rate")},
    **{
        name: format_percent(name)
        for name in ("low_share", "medium_share", "high_share")
    },
    **{
        name: format_percent_points(name)
        for name in ("unemployment_forecast", "rate_forecast", "inflation_forecast")
    },
    **{name: format_money(name) for name in ("income", "loan_amount")},
    **{name: format_money(f"double({name})", 2) for name in ("uf", "usdclp")},
    "debt_ratio": format_percent("debt_ratio", 0),
    "employment_status": "nullif(employment_status, '')",
    "debt_mark": "if(debt_elevated, ' (elevated)', '')",
    "payment_mark": "if(payment_warning, ' (warning)', '')",
    "terms": lookup("decision", TERMS),
    "factors": "coalesce(concat('\\n- ', reasons), '')",
    "avg_credit_score": "format_number(avg_credit_score, 0)",
    "approved_share": format_percent(
        "try_divide(total_clients - review_clients - rejected_clients, total_clients)"
    ),
    "review_share": format_percent("try_divide(review_clients, total_clients)"),
    "rejected_share": format_percent("try_divide(rejected_clients, total_clients)"),
    "advice_text": lookup("advice", ADVICE),
}


def with_borrower_report(scored: DataFrame, conditions: Conditions) -> DataFrame:
    """Add ``debt_elevated``, ``payment_warning`` and the templated ``report``."""
    flagged = with_columns(
        scored,
        debt_elevated=f"coalesce({finite_or_null('debt_ratio')} > {literal(ELEVATED_DEBT_RATIO)}, false)",
        payment_warning=f"coalesce(missed_payments > {WARNING_MISSED_PAYMENTS}, false)",
    )
    return _render_templates(flagged, conditions, report=BORROWER_REPORT)


def with_borrower_prompt(borrowers: DataFrame, conditions: Conditions) -> DataFrame:
    """Add ``prompt`` to scored borrowers enriched with fraud metrics and, where explained, ``reasons``."""
    return _render_templates(borrowers, conditions, prompt=BORROWER_PROMPT)


def override_reports_with_narratives(
    reports: DataFrame, narratives: DataFrame
) -> DataFrame:
    """Replace the templated ``report`` with the borrower's ``narrative`` where a non-blank one exists."""
    valid_narratives = aggregate_by(
        narratives.filter(r"narrative RLIKE '\\S'"),
        "client_id",
        narrative="max(narrative)",
    )
    merged = with_columns(
        reports.join(valid_narratives, "client_id", "left"),
        report="coalesce(narrative, report)",
    )
    return merged.selectExpr(*reports.columns)


def with_portfolio_texts(
    portfolio_metrics: DataFrame, conditions: Conditions
) -> DataFrame:
    """Grade one row of portfolio and fraud metrics, and add ``report`` and ``prompt``. An empty portfolio has null grades."""
    graded = with_columns(
        portfolio_metrics,
        pd_grade=f"if(total_clients > 0, {label_by_thresholds('avg_pd', '<', PD_GRADES, 'critical')}, NULL)",
        concentration=f"if(total_clients > 0, {label_by_thresholds('high_share', '<', CONCENTRATION_GRADES, 'critical')}, NULL)",
        report_grade=f"if(total_clients > 0, {label_by_thresholds('avg_pd', '>', REPORT_GRADES, 'controlled')}, NULL)",
        advice=literal(
            "tighten" if conditions.context["macro_stress"] == "high" else "maintain"
        ),
    )
    return _render_templates(
        graded, conditions, report=PORTFOLIO_REPORT, prompt=PORTFOLIO_PROMPT
    )


def _render_templates(
    df: DataFrame, conditions: Conditions, **templates: str
) -> DataFrame:
    text_exprs = {
        name: fill_template(template, **_DISPLAY_EXPRS)
        for name, template in templates.items()
    }
    return with_columns(with_constants(df, **conditions.context), **text_exprs).drop(
        *conditions.context
    )
