"""Test that each pipeline stage applies its transformation and preserves other data. All texts are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import generate_text, collect_rows
from twotrack.runtime import materialize

CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "n_lines",
    "component_id",
    "epoch",
    "n_tokens",
    "decoded",
)
COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
DOCUMENTS_SCHEMA = pa.schema(COLUMNS | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
FOOTER = "Thanks for reading."


def write_corpus(corpus_dir, documents: list[dict], labels: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in range(200)} | {
        200: None,
        201: "",
        202: generate_text(202, 20_000),
    }
    toxic = {
        doc_id: f"{generate_text(doc_id, 40)} zorgxish {generate_text(-doc_id - 999, 40)}"
        for doc_id in range(300, 350)
    }
    duplicates = {400: clean[0], 401: f"{clean[1]} postscript", 402: clean[2].upper()}
    texts = (
        clean
        | toxic
        | duplicates
        | {doc_id: f"{clean[doc_id]}\n{FOOTER}" for doc_id in range(10)}
        | {500: FOOTER}
    )
    rows = [
        {"doc_id": doc_id, "text": text, "source": "web" if doc_id % 10 else None}
        | dict(zip(CONFLICTING_COLUMNS, CONFLICTING_COLUMNS))
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic)}
        for doc_id in texts
        if doc_id % 4
    ]
    data_dir = write_corpus(tmp_path, [*rows, rows[20]], labels)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENTS_SCHEMA.names
        docs = materialize(stage(spark, docs, data_dir), name)
        results[name] = collect_rows(docs)
    id_counts = {
        name: Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert id_counts["toxicity"] == Counter([*clean, *duplicates, 20, 500])
    assert id_counts["line_dedup"] == Counter([*clean, *duplicates, 20])
    for row in results["line_dedup"]:
        assert row["text"] == ((clean | duplicates)[row["doc_id"]] or "") and row[
            "n_chars"
        ] == len(row["text"])
    assert id_counts["near_duplicates"] == Counter(list(clean))
    assert {id_counts["mixing"][doc_id] for doc_id in clean if doc_id % 10 == 0} == {4}
    assert {id_counts["mixing"][doc_id] for doc_id in clean if doc_id % 10} == {0, 1}
    assert all(
        row[name] == name for row in results["mixing"] for name in CONFLICTING_COLUMNS
    )
    assert id_counts["bpe"] == id_counts["mixing"]
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"])
        for row in results["bpe"]
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    assert (
        tokens_df.columns == ["doc_id", "source", "n_tokens", "token_ids", "round_trip"]
        and tokens_df.collect() == []
    )
