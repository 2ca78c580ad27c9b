"""Tests for toxicity scoring. The insults are made-up words."""

import random
from dataclasses import replace

import numpy as np
import pytest
import zstandard
from xxhash import xxh64_intdigest

from riskweave.llm.queries import toxicity_scores
from riskweave.llm.texts import mix64
from riskweave.llm.toxicity import fit_toxicity_model, with_toxicity
from tests.llm.support import (
    to_pandas_by_doc_id,
    documents,
    make_df,
    preserves_input_columns,
    prose,
    read_pandas_table,
)

INSULTS = ("grumwort", "snarkle", "blorthead")


def insulting(seed, ending=""):
    words = prose(seed).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + ending)
    return " ".join(words)


def fit(spark, toxic_every):
    rows = [
        (seed, prose(seed) if seed % toxic_every else insulting(seed))
        for seed in range(1, 300)
    ]
    labels = [(seed, int(seed % toxic_every == 0)) for seed, _ in rows] + [
        (None, 1),
        (1, None),
        (300, 0),
    ]
    return fit_toxicity_model(
        documents(spark, [*rows, (300, None)]),
        make_df(spark, labels, doc_id="int64", toxic="int32"),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, toxic_every=5)


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = to_pandas_by_doc_id(toxicity_scores(spark, data_dir))
    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= 0.5)).all()
    holdout = scored[scored.held_out].join(
        read_pandas_table(data_dir, "labels").set_index("doc_id"), how="inner"
    )
    print(
        "share predicted toxic, by label:",
        holdout.groupby("toxic").predicted.mean().to_dict(),
    )
    assert holdout.predicted[holdout.toxic == 1].mean() >= 0.9
    assert holdout.predicted[holdout.toxic == 0].mean() < 0.015


def test_both_dictionaries_use_zstd_format_and_are_required_for_accuracy(model):
    texts = [
        (insulting if seed % 2 else prose)(seed).encode() for seed in range(1000, 1200)
    ]

    def accuracy(**overrides):
        ablated_model = replace(
            model, dictionaries=replace(model.dictionaries, **overrides)
        )
        return np.mean(
            (ablated_model.measure(texts)["toxicity"] >= 0.5) == np.arange(200) % 2
        )

    assert all(
        zstandard.ZstdCompressionDict(content).dict_id()
        for content in vars(model.dictionaries).values()
    )
    assert (
        accuracy() >= 0.98
        and accuracy(toxic=bytes(8)) <= 0.6
        and accuracy(ordinary=b"") <= 0.6
    )


def test_savings_match_reference_compressed_size_differences(model):
    def compressed_size(word, content):
        word_hash = xxh64_intdigest(word, 42)
        stems = [
            (
                int.from_bytes(word[:n], "little")
                if len(word) > n
                else (word_hash + 8 * n) % 2**64
            )
            for n in (4, 5, 6, 7)
        ]
        window = (
            b"\1" * 32
            + mix64(np.array(stems, np.uint64)).tobytes()
            + word_hash.to_bytes(8, "little")
            + b"\2" * 8
        )
        params = zstandard.ZstdCompressionParameters.from_level(
            1, min_match=6, hash_log=17
        )
        dictionary = zstandard.ZstdCompressionDict(
            bytes(8) + content + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressed = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress(window)
        assert zstandard.ZstdDecompressor(dictionary).decompress(compressed) == window
        return len(compressed)

    words = insulting(2000).encode().split()
    dictionaries = model.dictionaries
    expected = [
        compressed_size(word, dictionaries.ordinary)
        - compressed_size(word, dictionaries.toxic)
        for word in words
    ]
    assert (
        dictionaries.savings([[word] for word in words], model.training).tolist()
        == expected
    )
    assert [saving > 15 for saving in expected] == [
        word.decode() in INSULTS for word in words
    ]


def test_score_equal_to_threshold_is_toxic(spark, model):
    docs = documents(spark, [(1, prose(1))])
    assert (
        with_toxicity(
            docs, model, toxic_from=with_toxicity(docs, model).first().toxicity
        )
        .first()
        .is_toxic
    )


def test_detects_terms_regardless_of_suffix_case_and_punctuation(model):
    texts = [
        insulting(1000),
        insulting(1001, ending="ish!"),
        insulting(1002).upper(),
        prose(1003),
    ]
    assert (
        model.measure([text.encode() for text in texts])["toxicity"] >= 0.5
    ).tolist() == [True, True, True, False]


def test_short_and_long_insults_score_equally(spark):
    def make_toxic_text(seed, insult):
        return (
            f"{prose(seed, 4)} {insult} {prose(-seed, 4)} {insult} {prose(seed + 1000)}"
        )

    insults = ("yux", "grumwortish")
    rows = [
        (seed, prose(seed) if seed % 5 else make_toxic_text(seed, insults[seed % 2]))
        for seed in range(1, 300)
    ]
    labels = make_df(
        spark,
        [(seed, int(seed % 5 == 0)) for seed, _ in rows],
        doc_id="int64",
        toxic="int32",
    )
    model = fit_toxicity_model(documents(spark, rows), labels)
    short_score, long_score = model.measure(
        [make_toxic_text(500, insult).encode() for insult in insults]
    )["toxicity"]
    assert short_score == long_score > 0.5


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = prose(2000, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (None, f"{long_text} {insulting(7)}"),
        *[(6, insulting(8))] * 2,
    ]
    docs = documents(spark, rows, clashing=True).withColumnRenamed("source", "toxicity")
    scored = with_toxicity(docs, model).collect()
    assert [row.toxicity for row in scored[:3]] == [0, 0, 0]
    assert [row.is_toxic for row in scored[3:]] == [False, True, True, True]
    assert preserves_input_columns(scored) and scored[-1] == scored[-2]


def test_flags_nothing_without_toxic_training_examples_or_input_rows(spark, model):
    empty_df = documents(spark, [])
    for untrained in (
        fit(spark, toxic_every=1000),
        fit_toxicity_model(empty_df, make_df(spark, [], doc_id="int64", toxic="int32")),
    ):
        assert untrained.measure([insulting(1).encode()])["toxicity"].tolist() == [0]
    assert with_toxicity(empty_df, model).count() == 0
