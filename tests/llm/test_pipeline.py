import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import documents, preserves_input_columns, read_pandas_table


def test_each_stage_is_applied_and_retains_clean_documents(spark, small, tmp_path):
    labelled = read_pandas_table(small, "documents").merge(
        read_pandas_table(small, "labels")
    )
    high_quality_texts = labelled[
        (labelled.quality == 1) & (labelled.n_chars > 1500)
    ].text.tolist()
    clean, duplicated, contaminated = (
        " ".join(reversed(text.split()))
        for text in list(dict.fromkeys(high_quality_texts))[:3]
    )
    injected_texts = {
        1001: clean,
        1002: "too short",
        1003: None,
        1004: "### ".join(clean.split()),
        1005: duplicated,
        1006: duplicated.replace(" ", "  "),
        1007: f"{contaminated} {read_pandas_table(small, 'benchmark').text[0]}",
    }
    base_table = pq.read_table(f"{small}/documents.parquet")
    injected_table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()]
        * 2,
        base_table.schema,
    )
    docs = spark.createDataFrame(pa.concat_tables([base_table, injected_table]))
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == base_table.column_names
        stage(spark, docs, small).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = sorted(docs.toArrow()["doc_id"].to_pylist())
    retained_ids = {
        name: [doc_id for doc_id in ids if doc_id in injected_texts]
        for name, ids in ids_by_stage.items()
    }
    assert retained_ids["quality"] == sorted([1001, 1005, 1006, 1007] * 2)
    assert retained_ids["near_duplicates"] == [1001, 1005, 1007]
    assert retained_ids["decontamination"] == [1001, 1005]
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
    assert len(ids_by_stage["mixing"]) > 1.3 * len(ids_by_stage["decontamination"])
    assert (
        ids_by_stage["sharding"] == ids_by_stage["mixing"]
        and docs.columns[-1] == "shard_id"
    )


def test_all_stages_handle_conflicting_columns_and_long_texts(spark, small, tmp_path):
    labelled = read_pandas_table(small, "documents").merge(
        read_pandas_table(small, "labels")
    )
    words = " ".join(dict.fromkeys(labelled[labelled.quality == 1].text)).split()
    clean = " ".join(words[::-2])
    contaminated = " ".join(
        [*words[-2::-2], read_pandas_table(small, "benchmark").text[0]]
    )
    docs = documents(
        spark,
        [(None, clean, None), (2, contaminated, "web"), (3, None, "web")],
        clashing=True,
    )
    result_columns = (
        "kept",
        "quality",
        "fingerprint",
        "component_id",
        "item_id",
        "family",
        "words",
        "size",
        "copies",
    )
    docs = docs.withColumns(dict.fromkeys(result_columns, docs["count"]))
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, small).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    rows = docs.collect()
    assert (
        len(clean) > 50_000
        and {row.text for row in rows} == {clean}
        and preserves_input_columns(rows)
    )
    assert {row[name] for row in rows for name in result_columns} == {"own"}


def test_pipeline_runs_end_to_end_on_empty_tables(spark, small, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard_id",
    ]
