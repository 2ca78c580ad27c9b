"""Test helpers for generating synthetic documents and running the package's SQL in DuckDB."""

import random
import zlib
from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yo zü".split()

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "_work",
    "_work_own_doc_id",
    "text_hash",
    "count",
    "row",
    "key",
    "at",
    "hash",
    "node",
    "doc",
    "lot",
    "a.b",
)

# Tokenizer edge cases: whitespace, merge ties, special tokens, rare scripts and long runs without whitespace.
EDGE_CASE_TEXTS = (
    " ",
    "a",
    "  two  spaces \n\n and\ttabs\r\n \u00a0 \u2003x\u3000 ",
    " " * 41 + "x" + " " * 300,
    "aaaaaaa " + "a" * 301 + " " + "=" * 150,
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "it's they'll I'M 1,234.5 3rd",
    "\0 nul \x1f\x7f \ufffd \U0010ffff",
    "世界上最长的河流 日本で一番 เม\u0e37องหลวง Привет мир 😀👩\u200d👩\u200d👧 e\u0301 𓀀",
    "international" * 40,
)


def prose(seed, n_words=80):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_df(spark, rows, **column_types):
    """Create a DataFrame from tuples, using the given Arrow column types."""
    schema = pa.schema(column_types)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=False)) for row in rows], schema
        )
    )


def documents(spark, rows, clashing=False):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows. ``clashing`` adds CONFLICTING_COLUMNS."""
    df = make_df(
        spark,
        rows,
        **dict(zip(DOCUMENT_SCHEMA.names, DOCUMENT_SCHEMA.types, strict=True)),
    )
    return (
        df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})
        if clashing
        else df
    )


def preserves_input_columns(rows):
    """Return whether ``rows`` is non-empty and every row retains its original CONFLICTING_COLUMNS values."""
    return bool(rows) and all(
        row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS
    )


def read_pandas_table(data_dir, table_name):
    """Read a Parquet table into a pandas DataFrame."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def run_sql(data_dir, query_name, tables=("documents",)):
    """Run one of the package's SQL files in DuckDB and return a pandas DataFrame."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table_name in tables:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(
            files("riskweave.llm").joinpath(f"sql/{query_name}.sql").read_text()
        ).df()


def run_sql_by_doc_id(data_dir, query_name):
    """Run one of the package's SQL files and return the result indexed and sorted by doc_id."""
    return run_sql(data_dir, query_name).set_index("doc_id").sort_index()


def to_pandas_by_doc_id(df):
    """Convert a Spark DataFrame to pandas, indexed and sorted by doc_id."""
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
