"""Tests for updating the market monitor from delivered price files. All prices are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from riskweave.plans.ingestion import quarantine
from riskweave.plans.market_update import (
    get_market_summary_table,
    market_update_run,
    price_history,
)
from riskweave.sources.paths import SharedPath
from tests.support import (
    collect_column,
    collect_rows,
    collect_single_row,
    count_rows_written,
)

DOWNLOADS = [
    {"symbol": symbol, "price_date": date.fromisoformat(day), "close_price": close}
    for symbol, day, close in [
        ("usdclp", "2020-01-02", 700.0),
        ("usdclp", "2025-01-02", 1000.0),
        ("usdclp", "2025-06-30", 1050.0),
        ("ipsa", "2024-07-23", 200.0),
        ("ipsa", "2024-07-24", 100.0),
        ("ipsa", "2025-06-30", 150.0),
        ("delisted", "2024-07-01", 5.0),
    ]
]
EARLY_FILES = {
    "USDCLP_X": [
        "Date,Close,Volume",
        "2025-07-24,1100,1",
        "2025-07-25,9000,1",
        "2025-13-01,1,1",
    ],
    "IPSA.SN": ["Date,Close,Volume", "2025-06-30,50,1"],
    "NEW": ["Date,Close,Volume", "2025-07-01,8,1", "2025-07-02,9,1"],
    "HG_F": ["Date,Volume", "2025-07-01,1"],
}
CORRECTIONS = {
    "USDCLP_X": ["Date,Close,Volume", "2025-07-24,1250,1"],
    "IPSA.SN": ["Date,Close,Volume", "2025-06-30,0,1"],
    "NEW": ["Date,Close,Volume", "2025-07-02,-9,1"],
}


def make_landed_price_lines(files, day):
    return [
        {
            "line_id": 1000 * day + 10 * file_no + line_no,
            "line_no": line_no,
            "line_text": text,
        }
        | {
            "feed": "prices",
            "file_name": f"{day}/prices/{ticker}.csv",
            "landed_at": datetime(2025, 7, day),
        }
        for file_no, (ticker, texts) in enumerate(files.items())
        for line_no, text in enumerate(texts, 1)
    ]


@pytest.mark.parametrize("order", [1, -1])
def test_update_matches_worked_example_in_either_load_order(
    spark, tables, out, folder, order
):
    first_batch, second_batch = [
        make_landed_price_lines(EARLY_FILES, 24),
        make_landed_price_lines(CORRECTIONS, 25),
    ][::order]
    market_update_run(
        spark, tables.add(market_prices=DOWNLOADS, landed_lines=first_batch), out
    )
    updated_df = market_update_run(spark, tables.add(landed_lines=second_batch), out)

    assert [
        tuple(row.values())
        for row in collect_rows(
            updated_df.drop("volatility", "drawdown", "trend"), "symbol"
        )
    ] == [
        ("NEW", date(2025, 7, 1), 8, 0, "NORMAL", None, False, "medium"),
        ("ipsa", date(2025, 6, 30), 150, 0.5, "NORMAL", "EXTREMO", True, "medium"),
        ("usdclp", date(2025, 7, 24), 1250, 0.25, "EXTREMO", "NORMAL", True, "medium"),
    ]
    usdclp_df = price_history(folder).read().filter("symbol = 'usdclp'")
    assert collect_column(usdclp_df, "close_price", "price_date") == [
        700,
        1000,
        1050,
        1250,
        9000,
    ]
    assert (
        collect_column(usdclp_df, "origin", "price_date")
        == ["download"] * 3 + ["delivery"] * 2
    )
    assert collect_column(quarantine(folder, "prices").read(), "line_id") == [
        24_004,
        24_031,
        24_032,
    ]
    summary = collect_single_row(get_market_summary_table(folder).read())
    assert (summary["as_of"], summary["symbols"], summary["points"]) == (
        date(2025, 7, 24),
        2,
        3,
    )
    assert "usdclp: last price 1250.0, return 25.0%" in summary["summary"]


def test_failed_update_preserves_price_history_and_repeated_update_writes_no_prices(
    spark, tables, out, folder, monkeypatch
):
    def fail_on_history_write(path, content, write=SharedPath.write_bytes):
        if "price_history" in str(path):
            raise InterruptedError
        write(path, content)

    market_update_run(spark, tables.add(market_prices=DOWNLOADS, landed_lines=[]), out)
    data_dir = tables.add(landed_lines=make_landed_price_lines(EARLY_FILES, 24))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "write_bytes", fail_on_history_write)
        market_update_run(spark, data_dir, out)
    assert collect_column(price_history(folder).read(), "close_price") == sorted(
        row["close_price"] for row in DOWNLOADS
    )

    retried_df = market_update_run(spark, data_dir, out, as_of=date(2025, 7, 25))
    assert collect_column(retried_df, "last_price", "symbol") == [9, 50, 9000]
    assert (
        count_rows_written(
            Path(out) / "price_history", lambda: market_update_run(spark, data_dir, out)
        )
        == 0
    )
