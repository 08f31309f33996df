"""Test the named queries and the pipeline on the sample corpus and small edge-case tables.

All insults, addresses and credentials are synthetic.
"""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from ridemill.llm import queries
from ridemill.llm.cli import main
from ridemill.llm.vocabularies import Vocabulary
from ridemill.storage import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, replace_words
from tests.llm.test_byte_bpe import build_reference_encoder
from tests.llm.test_fertility import compute_reference_counts
from tests.llm.test_jaccard import link_by_brute_force
from tests.llm.test_language_models import build_unigram_scorer
from tests.llm.test_pii import core_spans
from tests.llm.test_secret_scan import generic_spans
from tests.llm.test_toxicity import generate_document_text
from tests.support.compare import assert_same_rows, collect_sorted_values
from tests.support.tables import write_parquet

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_corpus(folder, **rows_by_table):
    for name, ddl in TABLE_SCHEMAS.items():
        write_parquet(
            f"{folder}/{name}.parquet",
            StructType.fromDDL(ddl),
            rows_by_table.get(name, []),
        )
    return str(folder)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def assert_leading_columns_equal(df, expected):
    assert_same_rows([row[: len(expected[0])] for row in df.collect()], expected)


def test_fertility_keeps_high_quality_documents_that_pass_base_rules(
    spark, folder, texts
):
    fertility_df = queries.tokeniser_fertility(spark, folder)
    assert_leading_columns_equal(
        fertility_df,
        [(doc_id, *compute_reference_counts(text)) for doc_id, text in texts.items()],
    )
    high_quality_df = fertility_df.join(
        queries.read_table(spark, folder, "labels").filter("quality = 1"), "doc_id"
    )
    assert (
        np.mean(
            collect_sorted_values(high_quality_df.filter("NOT base_failed"), "kept")
        )
        > 0.99
    )


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (queries.secret_ownership, generic_spans, ("assign", "access", "hex")),
        (queries.personal_data, core_spans, ("email", "ip", "card", "phone")),
    ],
)
def test_span_counts_and_digests(spark, folder, texts, query, find, kinds):
    expected = []
    for doc_id, text in texts.items():
        spans = find(text)
        counts = (sum(span[0] == kind for span in spans) for kind in kinds)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, sha256(serialized_spans.encode())))
    assert_leading_columns_equal(query(spark, folder), expected)


def test_toxicity_is_predicted_for_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    rows = queries.toxic_spans(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted for row in held_out if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in held_out if not row.toxic]) < 0.01


def test_token_store_offsets_and_checksums_match_reference(spark, folder, texts):
    tokenizer = Tokenizer.from_buffer(Vocabulary.load(queries.STORE_VOCABULARY).content)
    offset, expected = 0, []
    for doc_id, text in sorted(texts.items()):
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_leading_columns_equal(queries.grammar_token_store(spark, folder), expected)


def test_byte_bpe_digests(spark, folder, texts):
    encode = build_reference_encoder(Vocabulary.load(queries.BYTE_VOCABULARY).ranks())
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(encode(text), "<u4")
        expected.append((doc_id, len(ids), sha256(ids), sha256(text.encode())))
    assert_leading_columns_equal(queries.byte_bpe_round_trip(spark, folder), expected)


def test_language_models_fit_training_folds_and_compress_held_out_fold(
    spark, folder, texts
):
    training_rows = [row for row in texts.items() if assign_fold(row[0], 7) != 2]
    score = build_unigram_scorer(training_rows)
    training_total = sum(score(text)[0] for _, text in training_rows)
    scores_df = queries.ppm_scores(spark, folder)
    expected_metrics = {doc_id: score(text) for doc_id, text in texts.items()}
    assert_leading_columns_equal(
        scores_df,
        [
            (n, assign_fold(n, 7) == 2, *row[:2], training_total, row[2])
            for n, row in expected_metrics.items()
        ],
    )
    assert (
        np.median(collect_sorted_values(scores_df.filter("held_out"), "bits_per_byte"))
        < 3
    )


def test_jaccard_components(spark, folder, texts):
    expected = link_by_brute_force(list(texts.items()), 3, 90)
    assert_leading_columns_equal(queries.jaccard_components(spark, folder), expected)


def test_benchmark_contamination_has_full_recall_and_few_false_positives(
    spark, folder, texts
):
    items = collect_sorted_values(
        queries.read_table(spark, folder, "benchmark"), "text"
    )
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = collect_sorted_values(
        queries.benchmark_overlaps(spark, folder).filter("contaminated"), "doc_id"
    )
    assert exact_match_ids <= set(flagged_ids) and len(flagged_ids) < 1.5 * len(
        exact_match_ids
    )


def test_loss_mask_covers_each_turn_in_exactly_one_perspective(spark, folder):
    turns_df = queries.read_table(spark, folder, "conversations").filter(
        "role != 'system'"
    )
    loss_mask_turns = [
        (
            row.conv_id,
            row.perspective,
            row.text[span.start : span.end].removesuffix("<|im_end|>"),
        )
        for row in queries.chat_perspectives(spark, folder).collect()
        for span in row.loss_mask
    ]
    assert sorted(loss_mask_turns) == collect_sorted_values(
        turns_df, "conv_id", "role", "text"
    )


def test_pipeline_applies_each_stage_and_preserves_edge_case_rows(spark, tmp_path):
    benchmark_text = generate_text(900, 20)
    original_text = generate_text(901, 200)
    labelled_rows = [
        (doc_id, generate_document_text(doc_id)) for doc_id in range(10, 200)
    ]
    injected_rows = [
        (300, original_text),
        (301, replace_words(original_text, {100})),
        (302, f"{generate_text(902, 50)} {replace_words(benchmark_text, {7})}"),
        (303, "write to ann@mail.example today"),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (*row, None, "web", -1)
            for row in EDGE_CASE_ROWS + labelled_rows + injected_rows
        ],
        labels=[(doc_id, 1, int(doc_id % 4 == 0)) for doc_id, _ in labelled_rows],
        benchmark=[(1, benchmark_text)],
    )
    docs_df = queries.read_table(spark, data_dir, "documents")
    docs_df = docs_df.selectExpr(
        "*", "1 AS score", "2 AS text_hash", "3 AS overlaps", "4 AS token_ids"
    )
    input_dtypes = docs_df.dtypes
    row_counts = [docs_df.count()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        row_counts.append(docs_df.count())

    assert (-np.diff(row_counts)).tolist() == [47, 2, 1, 0, 0]
    assert set(collect_sorted_values(docs_df, "round_trips", "score", "text_hash")) == {
        (True, 1, 2)
    }
    encode = build_reference_encoder(Vocabulary.load(queries.BYTE_VOCABULARY).ranks())
    redacted_text = "write to <EMAIL> today"
    actual = collect_sorted_values(
        docs_df.filter("doc_id = 303"), "token_ids", "n_chars"
    )
    assert actual == [(encode(redacted_text), len(redacted_text))]


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_query_result(spark, tmp_path):
    source = write_corpus(tmp_path, documents=[(1, "from 10.0.0.1", "en", "web", 13)])
    main(
        queries.QUERIES,
        ["personal_data", f"--source={source}", f"--output={tmp_path}/found"],
    )
    assert collect_sorted_values(spark.read.parquet(f"{tmp_path}/found"), "spans") == [
        "ip:5:13"
    ]
