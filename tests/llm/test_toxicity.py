"""Tests for toxicity scoring and training. The insults and their obfuscated spellings are synthetic."""

from __future__ import annotations

import random
import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casklake.llm import queries
from casklake.llm.folding import normalize_words
from casklake.llm.lexicon import train_toxicity_model
from casklake.llm.toxicity import (
    LexiconMatcher,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from casklake.operators.frames import create_small_df
from tests.llm.texts import (
    create_documents_df,
    collect_sorted_by_id,
    random_text,
    read_sample_table,
)
from tests.support import get_query_plan

WEIGHTS = {
    "idiot": 1.0,
    "loser": 2.0,
    "trash": 3.0,
    "stupid*": 4.0,
    "shut up": 5.0,
    "ass": 6.0,
    "fail": 7.0,
}


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("You IDIOT! idiot", [1, 1]),
        ("1d10t, id!ot and ìdíöt", [1, 1, 1]),
        ("іdіоt ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 id​iot", [1, 1, 1, 1]),
        ("1053r lo$er", [2, 2]),
        ("closer idiotic class fall", []),
        ("455 a55 a$$", [6, 6]),
        ("Stupidity. Shut\n  up", [4, 5]),
        ("the trash can is trash", [3]),
        ("the tr4sh c4n, the trash cannot", [3]),
    ],
)
def test_matcher_handles_word_boundaries_obfuscation_and_allowlist(text, weights):
    assert (
        LexiconMatcher(WEIGHTS, ["trash can"]).matched_weights(normalize_words(text))
        == weights
    )


def test_score_increases_with_matches_and_decreases_with_length(spark):
    filler = "word " * 100_000
    docs_df = create_documents_df(
        spark, ["idiot loser", "idiot", filler + "idiot", filler, "", None]
    )
    scored_df = score_toxicity(docs_df, ToxicityModel(WEIGHTS))
    scores = [row.score for row in collect_sorted_by_id(scored_df)]
    assert (
        1
        >= scores[0]
        > scores[1]
        > 0.7
        > scores[2]
        > scores[3]
        == scores[4]
        == scores[5]
        > 0
    )
    assert "Exchange" not in get_query_plan(scored_df)
    assert [
        row.doc_id
        for row in collect_sorted_by_id(drop_toxic(docs_df, ToxicityModel(WEIGHTS)))
    ] == [2, 3, 4, 5]


def test_training_learns_terms_that_predict_toxicity(spark):
    rng = random.Random(10)
    texts = (
        [
            random_text(rng, 30) + " gr0k grok" * (doc_id % 5 == 0)
            for doc_id in range(200)
        ]
        + [None]
        + ["viral rant"] * 30
    )
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id > 200)) for doc_id in range(231)
    ] + [(None, 1), (1, None), (0, 0)]
    docs_df = create_documents_df(spark, texts)
    labels_df = create_small_df(spark, label_rows, "doc_id long, toxic int")
    model = train_toxicity_model(docs_df.selectExpr("*", "1 AS toxic"), labels_df)
    assert (
        max(model.weights, key=model.weights.get) == "grok"
        and "viral" not in model.weights
    )
    assert train_toxicity_model(docs_df, labels_df.filter("toxic = 0")).weights == {}
    assert train_toxicity_model(docs_df, labels_df.limit(0)).weights == {}


def test_training_learns_toxic_term_despite_rare_use_in_long_clean_documents(spark):
    rng = random.Random(13)
    toxic_texts = [f"{random_text(rng, 30)} grok grok" for _ in range(15)]
    clean_texts = [f"{random_text(rng, 3000)} grok" for _ in range(40)] + [
        random_text(rng, 30) for _ in range(60)
    ]
    label_rows = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    docs_df = create_documents_df(spark, toxic_texts + clean_texts)
    model = train_toxicity_model(
        docs_df, create_small_df(spark, label_rows, "doc_id long, toxic int")
    )
    assert [
        row.text for row in collect_sorted_by_id(drop_toxic(docs_df, model))
    ] == clean_texts


def test_held_out_recall_and_precision_exceed_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_by_id = {
        label["doc_id"]: label["toxic"]
        for label in read_sample_table(data_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    outcomes = [
        (labels_by_id[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.8
        and true_positives / (true_positives + false_positives) > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = read_sample_table(sample_dir, "labels")
    for label in labels:
        label["toxic"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 3 == 1
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copyfile(f"{sample_dir}/documents.parquet", tmp_path / "documents.parquet")
    assert queries.toxicity_model(spark, str(tmp_path)) == queries.toxicity_model(
        spark, sample_dir
    )
