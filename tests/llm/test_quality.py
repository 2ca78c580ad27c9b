import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from xxhash import xxh64_intdigest

from riskweave.llm.labelled import SampleLimits, collect_sample
from riskweave.llm.linear import (
    character_ngrams,
    fit_calibration,
    fit_logistic,
    hashed_features,
)
from riskweave.llm.quality import (
    SIGNALS,
    drop_low_quality,
    fit_quality_model,
    with_quality,
)
from riskweave.llm.queries import quality_verdicts, read_corpus_table
from riskweave.llm.texts import combine_hashes
from tests.llm.support import (
    to_pandas_by_doc_id,
    run_sql_by_doc_id,
    documents,
    make_df,
    preserves_input_columns,
    get_physical_plan,
    prose,
    read_pandas_table,
)


@pytest.fixture(scope="module")
def model(spark, medium):
    labels = read_corpus_table(spark, medium, "labels").where("doc_id % 2 = 0")
    return fit_quality_model(read_corpus_table(spark, medium, "documents"), labels)


def test_signals_match_sql(spark, data_dir):
    expected = run_sql_by_doc_id(data_dir, "quality_signals")
    result = to_pandas_by_doc_id(quality_verdicts(spark, data_dir))
    pd.testing.assert_frame_equal(result[expected.columns], expected)
    assert not (result.kept & result.base_failed).any()


def test_model_is_accurate_and_calibrated_on_held_out_documents(spark, medium, model):
    scored = to_pandas_by_doc_id(
        with_quality(read_corpus_table(spark, medium, "documents"), model)
    )
    labels = (
        read_pandas_table(medium, "labels")
        .query("doc_id % 2 == 1")
        .set_index("doc_id")
        .quality
    )
    quality = scored.quality[labels.index]
    assert (quality[labels == 1] >= 0.5).mean() > 0.98
    assert (quality[labels == 0] < 0.5).mean() > 0.9
    assert abs(quality.mean() - labels.mean()) < 0.05


def test_signals_match_hand_computed_values(model):
    texts = [
        "a b c a b c d",
        "é# é\t<x>",
        "one\n \none\n \none\r",
        "go go go go",
        "a b c",
        "A b c a b c",
        "",
    ]
    metrics = model.measure([text.encode() for text in texts])
    assert np.column_stack([metrics[name] for name in SIGNALS]).tolist() == [
        [7, 7, 0, 0, 6],
        [2, 7, 3, 0, 0],
        [3, 9, 0, 1, 0],
        [4, 8, 0, 0, 4],
        [3, 3, 0, 0, 0],
        [6, 6, 0, 0, 0],
        [0, 0, 0, 0, 0],
    ]


def reference_quality_metrics(text, model):
    words = text.encode().split()
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if line.encode().split()]

    word_hashes = [xxh64_intdigest(word, 42) for word in words]
    ngram_hashes = word_hashes + [
        combine_hashes(*np.array(pair, np.uint64)[:, None]).item()
        for pair in pairwise(word_hashes)
    ]
    for char_ngram in (
        text[i : i + size] for size in (1, 2, 3) for i in range(len(text) - size + 1)
    ):
        ngram_hashes.append(1 << 24)
        for char in char_ngram:
            ngram_hashes[-1] = (ngram_hashes[-1] ^ ord(char)) * 0x9E3779B1
    bucket_counts = Counter(
        h % 2**32 >> 32 - model.training.hash_bits
        for h in ngram_hashes + [0] * 18 * len(repeated_positions)
    )
    margin = sum(
        model.classifier.weights.item(i) * math.sqrt(n / bucket_counts.total())
        for i, n in bucket_counts.items()
    )
    log_odds = (
        margin + model.classifier.intercept
    ) * model.calibration.weights.item() + model.calibration.intercept
    return {
        "n_words": len(words),
        "word_chars": sum(len(word.decode()) for word in words),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "quality": 1 / (1 + math.exp(-log_odds)),
    }


def test_signals_and_scores_match_reference_implementation(small, model):
    texts = [*read_pandas_table(small, "documents").text[:60], "", "a b a b a b\nx\nx"]
    metrics = pd.DataFrame(model.measure([text.encode() for text in texts])).to_dict(
        "records"
    )
    assert metrics == [
        pytest.approx(reference_quality_metrics(text, model), rel=1e-4)
        for text in texts
    ]


def test_edge_case_rows_without_valid_labels(spark):
    half_repeated = " ".join([prose(1, 25), prose(2, 50), prose(1, 25)])
    rows = [
        (1, None),
        (2, ""),
        (None, prose(3, 50)),
        (4, prose(4, 49)),
        (5, prose(5, 200_000)),
        *[(6, half_repeated)] * 2,
    ]
    docs = documents(spark, rows, clashing=True)
    labels = make_df(
        spark, [(None, 1), (4, None), (5, 7)], doc_id="int64", quality="int32"
    )
    untrained_model = fit_quality_model(docs, labels)
    scored_rows = with_quality(
        docs.withColumnRenamed("source", "kept"), untrained_model
    ).collect()
    assert [row.kept for row in scored_rows] == [
        False,
        False,
        True,
        False,
        True,
        True,
        True,
    ]
    assert {row.quality for row in scored_rows} == {0.5} and scored_rows[
        4
    ].n_words == 200_000
    filtered_df = drop_low_quality(docs, untrained_model)
    assert filtered_df.columns == docs.columns and preserves_input_columns(
        filtered_df.collect()
    )


def test_handles_empty_input_and_filters_without_shuffle(spark, small, model):
    assert with_quality(documents(spark, []), model).count() == 0
    plan = get_physical_plan(
        drop_low_quality(read_corpus_table(spark, small, "documents"), model)
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_sample_respects_limits_and_excludes_conflicting_labels(spark):
    rows = [(prose(seed, 10), seed % 2) for seed in range(200)] + [
        ("both", 0),
        ("both", 1),
        (prose(0, 10), 0),
    ]
    examples = make_df(spark, rows, text="string", label="int32")
    assert (
        len(collect_sample(examples, SampleLimits(rows=500, text_bytes=10**6))[0])
        == 200
    )
    assert (
        len(collect_sample(examples, SampleLimits(rows=30, text_bytes=10**6))[0]) == 30
    )
    assert (
        1800
        < sum(
            map(
                len,
                collect_sample(examples, SampleLimits(rows=500, text_bytes=2000))[0],
            )
        )
        <= 2000
    )


def test_ngrams_use_characters_and_respect_text_boundaries():
    features = hashed_features(
        4, character_ngrams(["ñañaña".encode(), b"", b"x", "ña".encode()], (2,)), 16
    )
    assert features.lengths.tolist() == [2, 0, 0, 1]
    assert sorted(features.values**2) == pytest.approx([0.4, 0.6, 1.0])


def test_logistic_fit_recovers_coefficients_and_calibration_stays_finite():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(50_000, 2))
    classifier = fit_logistic(
        features,
        rng.random(50_000) < 1 / (1 + np.exp(0.5 - features @ [1, -2])),
        penalty=0.01,
    )
    assert [*classifier.weights, classifier.intercept] == pytest.approx(
        [1, -2, -0.5], abs=0.08
    )
    calibration = fit_calibration(
        np.repeat([[-1.0], [1.0]], 8, axis=0), np.repeat([0, 1], 8)
    )
    assert calibration.probabilities(np.array([[-1.0], [1.0]])) == pytest.approx(
        [0.1, 0.9], abs=0.01
    )
