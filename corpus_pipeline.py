"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the input table directory. Every stage preserves its
input columns, regardless of their names; the last also adds or replaces ``shard_id``. Texts are never truncated.
See ``riskweave.llm`` for how nulls, duplicates and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from riskweave.llm.decontamination import drop_contaminated
from riskweave.llm.mixing import mix_sources
from riskweave.llm.quality import drop_low_quality, fit_quality_model
from riskweave.llm.queries import TRAINING_MIXTURE, read_corpus_table
from riskweave.llm.sharding import assign_shards, write_shards
from riskweave.llm.simhash import SimHashSettings, drop_near_duplicates
from riskweave.sources.paths import resolve_output_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or by a classifier trained on the labelled data in ``sf_dir``."""
    model = fit_quality_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_low_quality(docs, model)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=2))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return mix_sources(docs, TRAINING_MIXTURE)


def write_as_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the shards to shared storage and return their rows with ``shard_id``."""
    return write_shards(assign_shards(docs), resolve_output_folder(spark)).documents


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", write_as_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to shared storage and read back for the next."""
    output_dir = resolve_output_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(str(output_dir / name), compression="zstd")
        docs = spark.read.schema(result.schema).parquet(str(output_dir / name))
    return docs
