"""Test recovery from executor loss: recomputed shuffle outputs must be consistent with the remaining ones."""

from dataclasses import replace

import pytest

from riskweave.llm.byte_level import ByteLevelVocabulary
from riskweave.llm.decontamination import with_contamination
from riskweave.llm.language_model import ModelSettings, fit_language_model, score_texts
from riskweave.llm.lexical_search import build_index, search, with_pair_postings
from riskweave.llm.mixing import with_copy_counts
from riskweave.llm.queries import (
    BYTE_LEVEL_FILE,
    PIECE_MODEL_FILE,
    TRAINING_MIXTURE,
    read_corpus_table,
)
from riskweave.llm.sentence_pieces import PieceVocabulary
from riskweave.llm.sharding import assign_shards
from riskweave.llm.simhash import SimHashSettings, cluster_near_duplicates
from riskweave.llm.suffix_dedup import RepeatSettings, remove_repeated_passages
from riskweave.llm.token_alignment import with_alignment, with_link_support
from riskweave.llm.vocabularies import get_tokenizer_path

SHARDED_SETTINGS = ModelSettings(
    block_bytes=20_000, text_bytes_per_shard=100_000, max_broadcast_bytes=0
)


def support_by_join(docs, _):
    vocabularies = ByteLevelVocabulary(
        get_tokenizer_path(BYTE_LEVEL_FILE)
    ), PieceVocabulary(get_tokenizer_path(PIECE_MODEL_FILE))
    return with_link_support(
        with_alignment(docs, *vocabularies, ["pairs", "pair_links"]),
        max_broadcast_pairs=100,
    )


SHUFFLING_OPERATORS = {
    "decontamination": with_contamination,
    "language_model": lambda docs, _: score_texts(
        docs, fit_language_model(docs, SHARDED_SETTINGS)
    ),
    "simhash": lambda docs, _: cluster_near_duplicates(
        docs, SimHashSettings(cell_entries=100)
    ),
    "sharding": lambda docs, _: assign_shards(docs, max_bytes=50_000).documents,
    "suffix_dedup": lambda docs, _: remove_repeated_passages(
        docs, RepeatSettings(run_suffixes=1000)
    ),
    "mixing": lambda docs, _: with_copy_counts(
        docs, replace(TRAINING_MIXTURE, fan_in=8)
    ),
    "token_alignment": support_by_join,
}


class ShuffleLossInjector:
    """Simulates shuffle data loss by unregistering the first map task's output for each shuffle in a query."""

    def __init__(self, spark):
        spark_env = spark.sparkContext._jsc.sc().env()
        self.tracker = spark_env.mapOutputTracker()
        self.executor = spark_env.blockManager().blockManagerId()
        self.n_lost = 0

    def before_last_stage_of(self, df):
        """Run the shuffle stages of ``df``, unregister one map output from each, and return ``df``."""
        existing_shuffle_ids = self._shuffles()
        df._jdf.queryExecution().toRdd()
        for shuffle_id in self._shuffles() - existing_shuffle_ids:
            self.tracker.unregisterMapOutput(shuffle_id, 0, self.executor)
            self.n_lost += self.tracker.findMissingPartitions(shuffle_id).get().size()
        return df

    def _shuffles(self):
        return set(
            map(int, self.tracker.shuffleStatuses().keySet().mkString(" ").split())
        )


@pytest.mark.parametrize("name", SHUFFLING_OPERATORS)
def test_results_are_unchanged_after_partial_shuffle_loss(
    spark, small, monkeypatch, name
):
    docs = read_corpus_table(spark, small, "documents").repartition(3)
    inputs = docs, read_corpus_table(spark, small, "benchmark")
    expected = SHUFFLING_OPERATORS[name](*inputs).collect()

    injector = ShuffleLossInjector(spark)
    original_checkpoint = type(docs).checkpoint
    monkeypatch.setattr(
        type(docs),
        "checkpoint",
        lambda df: original_checkpoint(injector.before_last_stage_of(df)),
    )
    recovered = injector.before_last_stage_of(
        SHUFFLING_OPERATORS[name](*inputs)
    ).collect()
    assert injector.n_lost > 1 and len(recovered) == len(expected) == docs.count()
    assert {row.doc_id: row for row in recovered} == {
        row.doc_id: row for row in expected
    }


def test_rankings_are_unchanged_after_partial_shuffle_loss(spark, small, monkeypatch):
    queries = read_corpus_table(spark, small, "benchmark")
    index = with_pair_postings(
        build_index(read_corpus_table(spark, small, "documents").repartition(3)),
        queries,
    )
    expected = sorted(search(index, queries, top=5).collect())

    injector = ShuffleLossInjector(spark)
    original_checkpoint = type(queries).checkpoint
    monkeypatch.setattr(
        type(queries),
        "checkpoint",
        lambda df: original_checkpoint(injector.before_last_stage_of(df)),
    )
    assert (
        sorted(search(index, queries, top=5).collect()) == expected != []
        and injector.n_lost > 1
    )
