"""Landing and loading deliveries. The damaged lines are made up for these tests."""

import os
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from riskweave.plans import ingestion
from riskweave.sources.inputs import read_table
from riskweave.sources.tables import KeyedTable
from tests.support import (
    assert_matches_sql,
    collect_column,
    collect_rows,
    count_rows_written,
    session_settings,
)

VALID_LINE = '7,40,900000,0.25,employed,60,1,2000000,0,0.2,"RM, ""east""",2022-03-04,0'


def make_landed_lines(*texts, first_id=1, **file):
    return [
        {"line_id": first_id + at, "line_no": at + 1, "line_text": text, **file}
        for at, text in enumerate(texts)
    ]


def test_each_bad_line_is_quarantined_with_its_reason_and_a_reload_adds_nothing(
    spark, tables, out, folder
):
    reasons = {
        "": "expected 13 fields but found 1",
        VALID_LINE + ",1": "expected 13 fields but found 14",
        VALID_LINE.replace('east"""', "east"): "quotes are not balanced",
        '""' + VALID_LINE[1:]: "client_id is missing",
        VALID_LINE.replace(",40,", ",forty,"): "age is not a valid int",
        VALID_LINE.replace("03-04", "02-30"): "origination_date is not a valid date",
    }
    data_dir = tables.add(
        landed_lines=make_landed_lines(
            "header", VALID_LINE, VALID_LINE, "8" + "," * 12, *reasons
        )
    )
    ingestion.ingest_borrower_files(spark, data_dir, out)
    loaded = ingestion.ingest_borrower_files(spark, data_dir, out)
    assert collect_column(loaded, "region", "line_id") == [
        'RM, "east"',
        'RM, "east"',
        None,
    ]
    quarantined = collect_rows(
        ingestion.quarantine(folder, "borrowers").read(), "line_no"
    )
    assert [(row["line_text"], row["reason"]) for row in quarantined] == list(
        reasons.items()
    )


def test_price_files_are_read_by_their_own_headers(spark, tables, out, folder):
    files = {
        "GSPC": [
            "Date,Close,Volume",
            "2025-06-02,10.5,",
            "2025-06-03,,5",
            "2025-06-02,11,7",
        ],
        "a.csv": ['Volume,Open,"Close",Date', "3,junk,-2,2025-06-02"],
        "lacking": ["Date,Volume", "2025-06-02,1"],
        "doubled": ["Date,Close,Close,Volume", "2025-06-02,1,1,1"],
    }
    for number, (ticker, texts) in enumerate(files.items()):
        lines = make_landed_lines(
            *texts,
            first_id=100 * number,
            feed="prices",
            file_name=f"prices/{ticker}.csv",
        )
        data_dir = tables.add(landed_lines=lines)
    prices = collect_rows(ingestion.ingest_price_files(spark, data_dir, out), "symbol")
    quotes = [(row["symbol"], row["close_price"], row["volume"]) for row in prices]
    assert quotes == [("a.csv", -2, 3), ("sp500", 11, 7)]
    assert collect_column(ingestion.quarantine(folder, "prices").read(), "line_id") == [
        2,
        200,
        201,
        300,
        301,
    ]


@pytest.mark.parametrize(
    "job", [ingestion.ingest_transaction_files, ingestion.merge_borrower_deliveries]
)
def test_the_order_in_which_lines_are_loaded_does_not_matter(
    spark, tables, small, out, job
):
    newest_first = tables.sample_of("landed_lines").sort_by(
        [("landed_at", "descending")]
    )
    job(spark, tables.complete(landed_lines=newest_first[:200]), out)
    assert_matches_sql(
        job(spark, tables.add(landed_lines=newest_first[200:]), out),
        small,
        job.__name__,
    )


@pytest.mark.parametrize(
    "job", [ingestion.merge_borrower_deliveries, ingestion.refresh_price_store]
)
def test_a_restart_finishes_a_merge_that_stopped(spark, small, out, job, monkeypatch):
    def stop(table, rows):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", stop)
        job(spark, small, out)
    job(spark, small, out)
    assert_matches_sql(job(spark, small, out), small, job.__name__)


@pytest.mark.parametrize(
    ("job", "feed", "fields"),
    [
        (ingestion.ingest_borrower_files, "borrowers", VALID_LINE[1:]),
        (
            ingestion.ingest_transaction_files,
            "transactions",
            ",7,20000,retail,12,0,0,pos,0",
        ),
    ],
)
def test_a_small_delivery_into_a_large_table_is_appended_and_a_reload_writes_nothing(
    spark, tables, out, job, feed, fields
):
    def delivery(ids, **file):
        return make_landed_lines(
            "header",
            "damaged",
            *(f"{number}{fields}" for number in ids),
            feed=feed,
            **file,
        )

    load = partial(job, spark, tables.add(landed_lines=delivery(range(200_000))), out)
    load()
    tables.add(
        landed_lines=delivery(
            range(200_000, 200_100), first_id=2**32, file_name="b.csv"
        )
    )
    assert count_rows_written(out, load) == 100 + 1
    assert count_rows_written(out, load) == 0


def test_a_load_since_a_day_reads_only_later_files(spark, tables, out):
    late = make_landed_lines(
        "header",
        VALID_LINE,
        first_id=10,
        file_name="b.csv",
        landed_at=datetime(2025, 7, 1),
    )
    data_dir = tables.add(landed_lines=make_landed_lines("header", VALID_LINE) + late)
    assert collect_column(
        ingestion.ingest_borrower_files(spark, data_dir, out, since=date(2025, 7, 1)),
        "line_id",
    ) == [11]
    assert collect_column(
        ingestion.ingest_borrower_files(spark, data_dir, out), "line_id"
    ) == [2, 11]


@pytest.mark.parametrize(
    "job", [ingestion.refresh_price_store, ingestion.ingest_price_files]
)
def test_a_new_day_of_prices_is_appended_and_a_revised_day_rewrites_only_its_period(
    spark, tables, out, job
):
    def arrive(days, close, moment):
        dates = [date(2024, 1, 1) + timedelta(day) for day in days]
        symbols = list(map(str, range(500)))
        if job is ingestion.refresh_price_store:
            quotes = [
                {"price_date": day, "close_price": close, "fetched_at": moment}
                for day in dates
            ]
            return tables.add(
                market_prices=[
                    {"symbol": symbol, **quote}
                    for symbol in symbols
                    for quote in quotes
                ]
            )
        texts = ["Date,Close,Volume", *(f"{day},{close},1" for day in dates)]
        lines = []
        for symbol in symbols:
            file = {
                "feed": "prices",
                "file_name": f"{close}/{symbol}.csv",
                "landed_at": moment,
            }
            lines += make_landed_lines(
                *texts, first_id=close * 10**6 + len(lines), **file
            )
        return tables.add(landed_lines=lines)

    load = partial(job, spark, arrive(range(400), 1, datetime(2025, 5, 1)), out)
    load()
    arrive([400], 2, datetime(2025, 6, 2))
    assert count_rows_written(out, load) == 500
    arrive([0], 3, datetime(2025, 6, 3))
    assert (
        500
        < count_rows_written(out, partial(load, since=date(2025, 6, 3)))
        < 0.05 * 200_000
    )
    closes = load(since=date(2025, 6, 3)).groupBy("close_price").count()
    assert dict(closes.collect()) == {1: 199_500, 2: 500, 3: 500}


def test_files_land_once_with_their_line_numbers_however_they_are_split(
    spark, tmp_path
):
    long_file = ["header", "", *(f"{number},añadido" for number in range(3000))]
    files = {
        "borrowers/book 1+2.csv": long_file,
        "prices/GSPC.csv": ["Date,Close,Volume", "2025-06-02,5,1"],
    }
    for name, texts in {
        **files,
        "notes/other.csv": ["x"],
        "prices/readme.txt": ["x"],
    }.items():
        path = tmp_path / "deliveries" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\r\n".join(texts), encoding="utf-8")
        os.utime(path, (86_400, 86_400))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert collect_column(ingestion.land_files(spark, str(tmp_path)), "lines") == [
            2,
            len(long_file),
        ]
    landed = read_table(spark, str(tmp_path), "landed_lines").filter(
        "feed = 'borrowers'"
    )
    assert [
        (row["line_no"], row["line_text"]) for row in collect_rows(landed, "line_id")
    ] == list(enumerate(long_file, 1))
    assert set(collect_column(landed, "landed_at")) == {datetime(1970, 1, 2)}

    (tmp_path / "deliveries/prices/GSPC.csv").write_text(
        "Date,Close,Volume\n2025-06-02,6,1\n"
    )
    assert collect_column(ingestion.land_files(spark, str(tmp_path)), "feed") == [
        "prices"
    ]
    assert (
        len(
            set(
                collect_column(
                    read_table(spark, str(tmp_path), "landed_lines"), "line_id"
                )
            )
        )
        == len(long_file) + 4
    )
    assert collect_column(
        ingestion.ingest_price_files(spark, str(tmp_path)), "close_price"
    ) == [6]
