"""Tests for the corpus plans and pipeline, run on the sample tables."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows,
    documents,
    with_clashing_columns,
)
from tests.support import collect_rows
from tillbook.llm import cli, packing, plans
from tillbook.llm.language_model import DISCOUNT


def read(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def get_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def token_ids(rows):
    tokenizer = Tokenizer.from_file(plans.training_vocabulary().path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]


@pytest.fixture(scope="module")
def rows(small_dir):
    return sorted(read(small_dir, "documents", "doc_id", "text"))


def test_near_duplicate_groups(spark, small_dir, rows):
    result_df = plans.near_duplicate_groups(spark, small_dir)
    assert_rows(
        result_df, brute_force.near_duplicate_groups(rows), *result_df.columns[:3]
    )


def test_archived_pages_via_cli(spark, small_dir, tmp_path):
    cli.main(["archived_pages", f"--data={small_dir}", f"--output={tmp_path}/out"])
    expected = [
        (
            page_id,
            len(html.encode()),
            hashlib.sha1(html.encode()).hexdigest(),
            "response",
            None,
        )
        for page_id, html in read(small_dir, "pages", "page_id", "html")
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_token_file_contents(spark, small_dir, rows):
    encoded = token_ids(rows)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, _), ids, start in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert_rows(plans.token_file_contents(spark, small_dir), expected)


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, small_dir, rows
):
    train_rows = [row for row in rows if get_fold(row[0], 5) != 1]
    train_tokens = sum(len(brute_force.trigrams(text)) for _, text in train_rows)
    actual = collect_rows(plans.language_model_scores(spark, small_dir))
    assert actual == [
        (
            doc_id,
            get_fold(doc_id, 5) == 1,
            *counts,
            train_tokens,
            pytest.approx(base),
            pytest.approx(score, 0.02),
        )
        for doc_id, *counts, base, score in brute_force.model_scores(
            train_rows, rows, DISCOUNT
        )
    ]
    assert (
        np.median([score - base for _, held_out, *_, base, score in actual if held_out])
        > 0
    )


def test_language_prediction_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(read(medium_dir, "documents", "doc_id", "lang"))
    held_out = plans.predicted_languages(spark, medium_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if get_fold(doc_id, 4) == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.95


def test_packed_batches_contain_all_tokens_with_low_padding_overhead(
    spark, small_dir, rows
):
    sums = (
        plans.packed_batches(spark, small_dir)
        .groupBy()
        .sum("n_tokens", "padded_length")
        .first()
    )
    assert sums[0] == sum(map(len, token_ids(rows)))
    assert sums[1] < 1.08 * sums[0]


def test_packed_sequences_have_expected_token_ids_and_batch_assignments(
    spark, tmp_path
):
    docs = documents(spark, EDGE_CASE_ROWS)
    max_length = packing.BatchConfig().max_length
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + max_length]),
            ids[start : start + max_length],
        )
        for (doc_id, _), ids in zip(EDGE_CASE_ROWS, token_ids(EDGE_CASE_ROWS))
        for start in range(0, len(ids), max_length)
    ]
    assignments_df = packing.pack_batches(
        packing.token_lengths(docs, plans.training_vocabulary())
    )
    data_dir = str(tmp_path)
    for result_df in plans.packed_batches(spark, data_dir), corpus_pipeline.pack(
        spark, docs, data_dir
    ):
        assert_rows(result_df, expected, "doc_id", "start", "n_tokens", "ids")
        assert_rows(result_df.drop("ids"), collect_rows(assignments_df))


def test_benchmark_contamination(spark, small_dir, rows):
    items = read(small_dir, "benchmark", "item_id", "text")
    expected = [
        (*counts, len(item_ids), sha256(",".join(item_ids)), is_contaminated)
        for *counts, item_ids, is_contaminated in brute_force.contamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(plans.benchmark_contamination(spark, small_dir), expected)


def test_repeated_passages(spark, small_dir, rows):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            sha256(" ".join(remaining_words)),
        )
        for doc_id, n_words, remaining_words in brute_force.remove_repeated_windows(
            rows
        )
    ]
    assert_rows(plans.repeated_passages(spark, small_dir), expected)


def test_quality_bands_retain_documents_labelled_good(spark, medium_dir):
    good_labels_df = plans.table(spark, medium_dir, "labels").filter("quality = 1")
    quality_df = plans.quality_verdicts(spark, medium_dir).filter("NOT base_failed")
    assert (
        np.mean(collect_rows(quality_df.join(good_labels_df, "doc_id"), "kept")) >= 0.99
    )


def test_each_stage_processes_previous_stage_output(spark, small_dir, tmp_path):
    edge_case_df = spark.createDataFrame(EDGE_CASE_ROWS, "doc_id long, text string")
    sample_df = plans.table(spark, small_dir, "documents")
    docs = with_clashing_columns(
        sample_df.union(sample_df).unionByName(edge_case_df, allowMissingColumns=True)
    )
    stage_inputs, columns = [], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage_inputs.append(collect_rows(docs, "doc_id", "text"))
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    raw, filtered, deduplicated, trimmed, decontaminated = stage_inputs

    passing = [row for row in raw if not brute_force.compute_base_metrics(row[1])[-1]]
    assert set(filtered) <= set(passing)
    assert len(filtered) > 0.9 * len(passing)
    canonical_ids = {group for *_, group in brute_force.near_duplicate_groups(filtered)}
    assert deduplicated == [
        row for row in dict.fromkeys(filtered) if row[0] in canonical_ids
    ]
    remaining = [
        (doc_id, words)
        for doc_id, _, words in brute_force.remove_repeated_windows(deduplicated)
        if words
    ]
    assert [
        (doc_id, brute_force.WORD.findall(text)) for doc_id, text in trimmed
    ] == remaining
    contamination = brute_force.contamination(
        trimmed, read(small_dir, "benchmark", "item_id", "text")
    )
    assert decontaminated == [
        row for row, result in zip(trimmed, contamination) if not result[-1]
    ]
    assert sum(size for (size,) in collect_rows(docs, "n_tokens")) == sum(
        map(len, token_ids(decontaminated))
    )


def test_pipeline_returns_no_batches_for_empty_input(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark"):
        plans.table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
