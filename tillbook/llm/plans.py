"""The corpus operators with their production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``pages`` and ``benchmark``, each as ``<name>.parquet``.
"""

import zlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import decontamination, fertility, jaccard, packing, substrings
from tillbook.llm.arrays import flatten_list_array
from tillbook.llm.language_id import LanguageClassifier
from tillbook.llm.language_model import TrigramModel
from tillbook.llm.token_files import TokenFiles
from tillbook.llm.vocabulary import Vocabulary
from tillbook.llm.warc import WebArchive, resolve_revisits
from tillbook.runtime import new_scratch_path

END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the training vocabulary. It drops whitespace, so words can be encoded separately."""
    return Vocabulary.named("word_bpe_49k.json", folder, by_word=True)


def quality_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the quality filters' vocabulary, which uses byte fallback for unknown characters."""
    return Vocabulary.named("piece_bpe_32k.model", folder, by_word=True)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard.near_duplicate_groups(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    archive = WebArchive(spark, new_scratch_path(spark, "web-archive"))
    archive.write(table(spark, data_dir, "pages"), datetime.now(UTC))
    metadata_cols = ["payload_bytes", "payload_digest", "record_type"]
    records = archive.records().withColumn(
        "payload_bytes", F.octet_length("payload").cast("long")
    )
    metadata = records.select(
        "page_id", *metadata_cols, "record_id", "refers_to_record"
    )
    return resolve_revisits(metadata, "payload_bytes").select(
        "page_id", *metadata_cols, "refers_to"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset and checksum."""
    files = TokenFiles(spark, new_scratch_path(spark, "token-files"))
    files.write(table(spark, data_dir, "documents"), training_vocabulary(), END_ID)
    checksum = F.arrow_udf(_checksums, "long")("ids")
    return files.read().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on an 80% split."""
    docs = table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, 5)
    model = TrigramModel.fit(
        docs.filter(~held_out), new_scratch_path(spark, "trigram-model")
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a classifier trained on a 75% split's labels."""
    docs = table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, 4)
    predictions = LanguageClassifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into batches with minimal padding."""
    return packing.pack_texts(
        table(spark, data_dir, "documents"), training_vocabulary(), END_ID
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a hash of the matched item ids."""
    docs = table(spark, data_dir, "documents")
    items = table(spark, data_dir, "benchmark")
    return decontamination.measure_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage and hash the remaining text."""
    deduped = substrings.repeated_passages(table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    digest = F.sha2(normalized_text, 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for all documents and check them against per-language thresholds."""
    results = fertility.evaluate_quality(
        table(spark, data_dir, "documents"), quality_vocabulary()
    )
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    ratio_cols = ["chars_per_token", "fallback_share", "token_entropy"]
    return results.select(
        "doc_id", *base_cols, "kept", "reason", "script", "n_tokens", *ratio_cols
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership using the CRC32 of ``doc_id``. A null id belongs to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _checksums(ids: pa.Array) -> pa.Array:
    values, offsets = flatten_list_array(ids)
    uint32_ids = values.astype("<u4")
    return pa.array(
        [zlib.crc32(uint32_ids[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64()
    )
