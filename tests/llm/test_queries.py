"""Check the named queries against reference SQL and evaluate their models on held-out rows."""

import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from paytally.llm import queries, sql
from paytally.llm.__main__ import main
from paytally.llm.language import LanguageProfiles
from tests.llm.corpus import assert_matches_sql

REFERENCE_SQL = {
    "benchmark_contamination": sql.BENCHMARK_CONTAMINATION,
    "nearest_neighbours": sql.NEAREST_NEIGHBOURS,
    "near_duplicate_groups": sql.NEAR_DUPLICATE_GROUPS,
    "chat_perspectives": sql.CHAT_PERSPECTIVES,
    "documents_without_boilerplate": sql.DOCUMENTS_WITHOUT_BOILERPLATE,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(
        queries.QUERIES[name](spark, medium_dir), medium_dir, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize(
    ("name", "label", "found", "spared"),
    [
        ("toxicity_scores", "toxic", 0.85, 0.98),
        ("quality_scores", "quality", 0.98, 0.85),
    ],
)
def test_classifier_recall_and_specificity_on_held_out_rows(
    spark, data_root, name, label, found, spared
):
    data_dir = str(data_root / "sf0.1")
    scores = queries.QUERIES[name](spark, data_dir).toPandas()
    assert len(scores) == queries.read_table(spark, data_dir, "documents").count()
    assert scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(
        queries.read_table(spark, data_dir, "labels").toPandas()
    )
    positive_rate = held_out.groupby(label).predicted.mean()
    assert positive_rate[1] > found
    assert 1 - positive_rate[0] > spared


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels = queries.read_table(spark, small_dir, "labels")
    split_hash = "crc32(string(doc_id))"
    labels.selectExpr(
        "doc_id",
        f"if({split_hash} % 5 = 0, 1 - quality, quality) AS quality",
        f"if({split_hash} % 3 = 1, 1 - toxic, toxic) AS toxic",
    ).write.parquet(str(tmp_path / "labels.parquet"))
    for query in (queries.quality_scores, queries.toxicity_scores):
        result_df = query(spark, f"{tmp_path},{small_dir}")
        assert sorted(result_df.collect()) == sorted(query(spark, small_dir).collect())


def test_language_identification_accuracy_on_held_out_documents(spark, medium_dir):
    labels = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "lang")
        .toPandas()
    )
    predictions = queries.document_languages(spark, medium_dir).toPandas().merge(labels)
    assert len(predictions) == len(labels)
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97


def test_cli_writes_tokens_that_round_trip(spark, small_dir, tmp_path):
    main(
        ["document_tokens", "--data-dir", small_dir, "--out", str(tmp_path / "tokens")]
    )
    tokens = spark.read.parquet(str(tmp_path / "tokens")).toPandas()
    assert len(tokens) == queries.read_table(spark, small_dir, "documents").count()
    assert tokens.round_trip.all()
    assert (tokens.n_tokens == tokens.token_ids.map(len)).all()


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = "import pickle, pyarrow; print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a']))[0])"
    result = subprocess.run(
        [sys.executable, "-c", f"import sys; sys.modules['paytally'] = None; {script}"],
        input=cloudpickle.dumps(LanguageProfiles({"xx": ["a"]})),
        capture_output=True,
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": ""},
    )
    assert result.stdout.strip() == b"('xx',)", result.stderr
