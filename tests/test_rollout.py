"""Tests for serving retrained models, their validation records, and incremental updates from deliveries."""

import numpy as np
import pytest

from riskweave.errors import ModelNotFoundError
from riskweave.plans import credit, ingestion
from riskweave.sources.model_store import get_model_store
from riskweave.streaming.transactions import stream_fraud_scoring
from tests.support import collect_rows, query


def test_empty_models_dir_raises_model_not_found(spark, small, out):
    with pytest.raises(ModelNotFoundError):
        credit.score_borrowers(spark, small, models_dir=out)


def test_delivered_transactions_are_upserted_idempotently(spark, tables, out):
    texts = ["header", "1,7,500,atm,3,0,0,atm,0", "3,7,900,gas,4,0,0,pos,0"]
    lines = [
        {"feed": "transactions", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]
    data_dir = tables.add(
        card_transactions=[{}, {}, {"transaction_id": 2}], landed_lines=lines
    )
    for _ in range(2):
        transactions = collect_rows(
            ingestion.merge_transaction_deliveries(spark, data_dir, out),
            "transaction_id",
        )
        assert [(row["amount"], row["booked_at"] is None) for row in transactions] == [
            (500, True),
            (20_000, False),
            (900, True),
        ]
