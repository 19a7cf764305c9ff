from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from casklake.llm.piece_encoding import decode
from tests.llm.texts import random_text
from tests.support import settings


def test_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path: Path, piece_model
):
    rng = random.Random(12)
    question = random_text(rng, 20)
    footer = "\n".join(f"footer line {i}" for i in range(30))
    clean_texts = [
        f"{random_text(rng, 40)}\n{random_text(rng, 40)}" for _ in range(150)
    ] + [random_text(rng, 300), f"first page\n{footer}"]
    # The toxic examples are synthetic.
    toxic_texts = [f"{random_text(rng, 30)} dunce dunce dunce" for _ in range(30)]
    texts_to_drop = [
        clean_texts[0],
        clean_texts[150].replace(" ", "  "),
        f"{random_text(rng, 50)} {question}",
        "such a DUNC3, dunce, dunce",
    ]
    texts = [*clean_texts, *toxic_texts, *texts_to_drop, f"second page\n{footer}"]
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "n_chars": len(text)}
            for doc_id, text in enumerate(texts)
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int(text in toxic_texts)}
            for doc_id, text in enumerate(clean_texts + toxic_texts)
        ],
        "benchmark": [{"item_id": 0, "text": question}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path / "shared")}):
            encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    *unchanged_rows, trimmed_row = (
        encoded_df.withColumn("text", decode("ids", piece_model))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.text) for row in unchanged_rows] == list(
        enumerate(clean_texts)
    )
    assert (
        trimmed_row.text.startswith("second page")
        and trimmed_row.n_chars == len(trimmed_row.text) < 100
    )
    assert len(list(tmp_path.glob("shared/*/rows-*"))) <= 3


def test_failed_job_resumes_from_incomplete_stage(spark, tmp_path: Path, monkeypatch):
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": ["a", "b", "c"]}),
        tmp_path / "documents.parquet",
    )
    stage_calls = []

    def filter_stage(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.filter("doc_id > 1")

    def fail_once_stage(spark, docs, sf_dir):
        stage_calls.append("second")
        return docs.withColumn(
            "text",
            (
                F.upper("text")
                if len(stage_calls) > 2
                else F.raise_error("stopped").cast("string")
            ),
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_stage), ("second", fail_once_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.publish(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "second").exists()
    resumed_df = corpus_pipeline.publish(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(map(tuple, resumed_df.collect())) == [(2, "B"), (3, "C")]
    assert stage_calls == ["first", "second", "second"]
