"""Corpus processing jobs. Each job applies one operator to the full tables in a data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url), each stored as ``NAME.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.byte_level import ByteLevelVocabulary
from riskweave.llm.decontamination import with_contamination
from riskweave.llm.frames import broadcast_if_small
from riskweave.llm.language_model import fit_language_model, score_texts
from riskweave.llm.lexical_search import build_index, search, with_pair_postings
from riskweave.llm.mixing import Mixture, with_copy_counts
from riskweave.llm.quality import SIGNALS, fit_quality_model, with_quality
from riskweave.llm.secret_scan import fit_secret_model, scan_secrets
from riskweave.llm.sentence_pieces import (
    PieceVocabulary,
    with_decoded_text,
    with_piece_ids,
)
from riskweave.llm.sharding import DEFAULT_SHARD_BYTES, assign_shards, write_shards
from riskweave.llm.simhash import cluster_near_duplicates
from riskweave.llm.starter_labels import (
    generate_starter_findings,
    generate_starter_urls,
)
from riskweave.llm.suffix_dedup import remove_repeated_passages
from riskweave.llm.texts import text_bytes
from riskweave.llm.token_alignment import with_alignment, with_link_support
from riskweave.llm.toxicity import fit_toxicity_model, with_toxicity
from riskweave.llm.url_filter import UrlRule, fit_url_model, with_url_verdicts
from riskweave.llm.vocabularies import get_tokenizer_path
from riskweave.sources.paths import resolve_output_folder

TRAINING_MIXTURE = Mixture(weights=(3, 1, 2), total_share=1.5, max_epochs=2)

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(documents, benchmark).select(
        "doc_id", "contaminated", "item_id", "matched_tokens", "changed_slots"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    labelled_urls: DataFrame | None = None,
    rules: Sequence[UrlRule] = URL_RULES,
) -> DataFrame:
    """Classify each page URL as allowed or blocked. Trains on ``labelled_urls``, or on starter labels by default."""
    model = fit_url_model(
        generate_starter_urls(spark) if labelled_urls is None else labelled_urls
    )
    verdicts_df = with_url_verdicts(
        read_corpus_table(spark, data_dir, "pages"), model, rules
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on a 90% split, and with a unigram baseline."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~_is_held_out(10)))
    return score_texts(documents, model).select(
        "doc_id",
        _is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of 20% of documents from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(documents, labels.filter(~_is_held_out(5)))
    return with_toxicity(documents, model).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the heuristic rules and the classifier."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = with_quality(documents, fit_quality_model(documents, labels))
    return scored_df.select("doc_id", *SIGNALS, "base_failed", "kept", "quality")


def secret_findings(
    spark: SparkSession, data_dir: str, labelled_findings: DataFrame | None = None
) -> DataFrame:
    """Return every candidate secret with its classification, exposing at most the first quarter of its value.

    The random forest is trained on ``labelled_findings``, or on starter labels by default.
    """
    model = fit_secret_model(
        generate_starter_findings(spark)
        if labelled_findings is None
        else labelled_findings
    )
    findings = scan_secrets(read_corpus_table(spark, data_dir, "documents"), model)
    prefix = F.left(
        "candidate", F.least(F.lit(4), (F.length("candidate") / 4).cast("int"))
    )
    return findings.select(
        "doc_id", "start", "end", prefix.alias("begins"), "secret_score", "is_secret"
    )


def shard_assignments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Write documents to size-limited shards and return their shard assignments, read back from the files."""
    assigned_df = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), max_bytes
    )
    shards = write_shards(assigned_df, resolve_output_folder(spark, output_dir))
    written_df = shards.documents.select(
        "doc_id", "shard_id", F.length(text_bytes()).cast("bigint").alias("n_bytes")
    )
    manifest_df = shards.directory.select(
        "shard_id", "depth", F.col("n_bytes").alias("shard_bytes"), "oversized"
    )
    return written_df.join(broadcast_if_small(manifest_df), "shard_id").select(
        "doc_id", "n_bytes", *manifest_df.columns
    )


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte passage that occurs earlier; return removal counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_bytes = F.length(text_bytes()).cast("bigint")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    copy_counts_df = with_copy_counts(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIXTURE
    )
    sampled_words = F.col("copies") * F.col("size")
    return copy_counts_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each text's byte-level and SentencePiece tokens, and report how frequent its links are in the corpus."""
    byte_vocab = ByteLevelVocabulary(get_tokenizer_path(BYTE_LEVEL_FILE, tokenizer_dir))
    piece_vocab = PieceVocabulary(
        get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir), verify=False
    )
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    documents = read_corpus_table(spark, data_dir, "documents")
    aligned_df = with_alignment(
        documents,
        byte_vocab,
        piece_vocab,
        [*count_cols, "groups", "pairs", "pair_links"],
    )
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    support_df = with_link_support(
        aligned_df.select("doc_id", *count_cols, digest, "pairs", "pair_links")
    )
    return support_df.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def benchmark_search(spark: SparkSession, data_dir: str, top_k: int = 50) -> DataFrame:
    """Return the ``top_k`` highest-ranked documents for each benchmark item."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search(
        with_pair_postings(build_index(documents), benchmark), benchmark, top_k
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with SentencePiece, returning digests of the token ids and the decoded text."""
    vocabulary = PieceVocabulary(get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded_df = with_piece_ids(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return with_decoded_text(encoded_df.select("doc_id", "ids"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out(num_buckets: int) -> Column:
    """Flag documents in the holdout set, one of ``num_buckets`` hash buckets. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_buckets).eqNullSafe(0)
