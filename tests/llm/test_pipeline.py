"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from paytally.llm.pieces import load_model
from tests.llm.corpus import prose, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA_COLUMNS = ("score", "n_removed", "component_id", "spans")


def create_data_dir(spark, data_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "site", len(text or "")) for doc_id, text in texts.items()
    ]
    tables = {
        "documents": table(spark, DOCUMENT_SCHEMA, rows).selectExpr(
            "*", *(f"7 AS {name}" for name in EXTRA_COLUMNS)
        ),
        "labels": table(spark, "doc_id long, quality int", labels.items()),
        "benchmark": table(
            spark, "item_id long, text string", enumerate(benchmark_items)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean = {doc_id: prose(doc_id, 120) for doc_id in range(40)}
    low_quality = {
        doc_id: prose(doc_id).upper().replace(" ", "!! ") for doc_id in range(40, 70)
    }
    footer = prose(100, 8)
    benchmark_item = prose(101, 14)
    texts = {
        doc_id: f"{text}\n{footer}" if doc_id % 2 else text
        for doc_id, text in clean.items()
    }
    texts |= low_quality | {70: None, 71: "", 72: "\n".join([footer] * 2)}
    texts |= {
        73: clean[0],
        74: clean[0],
        75: clean[1],
        76: f"{clean[2]} ba",
        77: f"{prose(102)} {benchmark_item}",
    }
    labels = dict.fromkeys(range(30), 1) | dict.fromkeys(range(40, 60), 0)

    rows = corpus_pipeline.run_pipeline(
        spark, create_data_dir(spark, tmp_path, texts, labels, [benchmark_item])
    ).collect()
    decode = SentencePieceProcessor(model_proto=load_model()).decode
    assert {row.doc_id: decode(row.token_ids) for row in rows} == clean
    for row in rows:
        assert row.round_trip and row.n_chars == len(clean[row.doc_id])
        assert [row[name] for name in EXTRA_COLUMNS] == [7] * len(EXTRA_COLUMNS)


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, create_data_dir(spark, tmp_path, {}, {}, [])
        ).collect()
        == []
    )
