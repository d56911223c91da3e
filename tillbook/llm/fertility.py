"""Quality filters based on repetition and tokenizer fertility with a pretrained vocabulary.

Prose encodes into few tokens, rarely needs byte fallback and has high token diversity. Numeric
tables, encoded blobs, mojibake and keyword lists do not. Typical values depend on the language and
script, so each has its own band (range of accepted values). Entropy also grows with text length,
so its threshold is fitted per length bucket.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    row_sums,
    sizes_to_row_indices,
    find_run_offsets,
)
from tillbook.llm.corpus import KEY, KEY_SCHEMA, Corpus, anti_join_keys
from tillbook.llm.letters import detect_script
from tillbook.llm.tasks import Columns, map_texts, store_step, to_utf8_bytes
from tillbook.llm.vocabulary import Vocabulary
from tillbook.llm.words import WHITESPACE, Words
from tillbook.operators.joins import broadcast_if_small
from tillbook.runtime import repartition_if_needed

SYMBOLS = b"#*$%&|<>"
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
MIN_WORDS = 10
REPEAT_WIDTH = 5
MAX_REPEAT_PERCENT = 20

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, script string, n_tokens long, "
    "chars_per_token double, fallback_share double, token_entropy double"
)
THRESHOLD_COLUMNS = [
    "min_chars_per_token",
    "max_chars_per_token",
    "max_fallback_share",
    "min_entropy_share",
]
BUCKETS_PER_DOUBLING = 4
# In smaller buckets, low-quality texts could easily skew the median.
MIN_BUCKET_TEXTS = 10


@dataclass(frozen=True)
class Tolerance:
    """Allowed deviation from the median metrics of a language or script.

    Characters per token may differ by ``chars_factor`` in either direction, the byte-fallback share
    may be ``fallback_margin`` higher, and entropy may be lower by ``entropy_factor`` than that of
    texts of similar length.
    """

    chars_factor: float = 1.6
    fallback_margin: float = 0.15
    entropy_factor: float = 1.05


def evaluate_quality(
    docs: DataFrame, vocabulary: Vocabulary, bands: DataFrame | Tolerance = Tolerance()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, the ``METRICS_SCHEMA`` columns, ``kept`` and ``reason`` per row.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words, or if more than
    ``MAX_REPEAT_PERCENT`` of them are in duplicate n-grams of ``REPEAT_WIDTH`` words. Other texts
    are checked against the band for their language and script, falling back to the script-level
    band, and are kept if neither exists. ``bands`` is either a table in the ``fit_bands`` format or
    the tolerance used to fit one on ``docs``. Thresholds are inclusive. ``reason`` is null for rows
    that are kept.

    Texts are tokenized word by word without truncation, so whitespace produces no tokens. A null
    text has no words, fails the base rules and has ratios of 0. Every row is evaluated regardless
    of its id, including duplicates. ``lang`` is optional, other columns are ignored, and empty
    input produces an empty result.
    """
    inputs = docs.select(
        F.col("doc_id").cast("long"),
        _language_column(docs),
        to_utf8_bytes("text").alias("text"),
    )
    return _apply_quality_rules(inputs, "doc_id long", vocabulary, bands)


def drop_low_quality(
    docs: DataFrame, vocabulary: Vocabulary, bands: DataFrame | Tolerance = Tolerance()
) -> DataFrame:
    """Drop the rows rejected by ``evaluate_quality``, preserving all input columns."""
    corpus = Corpus(docs)
    inputs = corpus.select(_language_column(docs), to_utf8_bytes("text").alias("text"))
    rejected = _apply_quality_rules(inputs, KEY_SCHEMA, vocabulary, bands).where(
        ~F.col("kept")
    )
    return anti_join_keys(
        corpus.rows(_language_column(docs)), rejected.select(*KEY, "lang")
    )


def fit_bands(metrics: DataFrame, tolerance: Tolerance = Tolerance()) -> DataFrame:
    """Fit ``THRESHOLD_COLUMNS`` per ``lang`` and ``script``, and per script with a null ``lang``.

    Thresholds are derived from the exact medians of the metrics, rounded to two decimals, over all
    texts that pass the base rules. Duplicates count once, so they cannot skew a band.

    Returns a row for each logarithmic ``length_bucket`` with at least ``MIN_BUCKET_TEXTS`` texts,
    or for the most populated buckets if none qualifies. Only the entropy threshold varies by
    bucket, and each text uses the nearest one. If a bands table has no ``length_bucket`` column,
    its rows apply to all lengths.
    """
    metric_cols = ["chars_per_token", "fallback_share", "token_entropy"]
    samples = (
        metrics.where(~F.col("base_failed") & F.col("script").isNotNull())
        .withColumn("lang", F.explode(F.array("lang", F.lit(None))))
        .select("lang", "script", "n_tokens", *metric_cols)
        .distinct()
        .withColumn("length_bucket", F.explode(F.array(_length_bucket(), F.lit(None))))
    )
    medians = samples.groupBy("lang", "script", "length_bucket").agg(
        F.count("length_bucket").alias("texts"),
        *[F.median(F.round(name, 2)).alias(name) for name in metric_cols],
    )
    window = Window.partitionBy("lang", "script")
    bucket = F.col("length_bucket")
    overall_medians = [F.when(bucket.isNull(), F.col(name)) for name in metric_cols[:2]]
    median_chars, median_fallback = [
        F.max(median).over(window) for median in overall_medians
    ]
    thresholds = (
        median_chars / tolerance.chars_factor,
        median_chars * tolerance.chars_factor,
        median_fallback + tolerance.fallback_margin,
        F.try_divide("token_entropy", bucket / BUCKETS_PER_DOUBLING)
        / tolerance.entropy_factor,
    )
    min_texts = F.least(F.max("texts").over(window), F.lit(MIN_BUCKET_TEXTS))
    return (
        medians.withColumns(
            {**dict(zip(THRESHOLD_COLUMNS, thresholds)), "enough": min_texts}
        )
        .where(F.col("texts") >= F.col("enough"))
        .select("lang", "script", "length_bucket", *THRESHOLD_COLUMNS)
    )


def _apply_quality_rules(
    docs: DataFrame,
    id_schema: str,
    vocabulary: Vocabulary,
    bands: DataFrame | Tolerance,
) -> DataFrame:
    def compute_metrics(_: pa.RecordBatch, texts: list[bytes]) -> Columns:
        words = Words(texts)
        base_metrics = _compute_base_metrics(texts, words)
        scripts = [detect_script(text.decode(errors="replace")) for text in texts]
        return {
            **base_metrics,
            "script": scripts,
            **_compute_token_metrics(words, base_metrics["word_chars"], vocabulary),
        }

    schema = f"{id_schema}, lang string, {METRICS_SCHEMA}"
    metrics = store_step(
        map_texts(repartition_if_needed(docs), compute_metrics, schema),
        "quality-measures",
    )
    if isinstance(bands, Tolerance):
        bands = store_step(fit_bands(metrics, bands), "quality-bands")
    if "length_bucket" not in bands.columns:
        bands = bands.withColumn("length_bucket", F.lit(None).cast("long"))
    bands_by_length = F.collect_list(F.struct("length_bucket", *THRESHOLD_COLUMNS))
    lang_bands = bands.groupBy("lang", "script").agg(bands_by_length.alias("own_band"))
    script_bands = lang_bands.where(F.isnull("lang")).select(
        "script", F.col("own_band").alias("script_band")
    )
    reason = _rejection_reason(F.col("band"))
    return (
        metrics.join(broadcast_if_small(lang_bands), ["lang", "script"], "left")
        .join(broadcast_if_small(script_bands), "script", "left")
        .withColumn("band", _nearest_band(F.coalesce("own_band", "script_band")))
        .select(*metrics.columns, reason.isNull().alias("kept"), reason.alias("reason"))
    )


def _rejection_reason(band: Column) -> Column:
    chars_per_token = F.col("chars_per_token")
    return (
        F.when(F.col("n_words") < MIN_WORDS, "too_short")
        .when(F.col("base_failed"), "repeated_words")
        .when(F.isnull("script"), "no_letters")
        .when(F.col("fallback_share") > band["max_fallback_share"], "byte_fallback")
        .when(chars_per_token < band["min_chars_per_token"], "short_tokens")
        .when(chars_per_token > band["max_chars_per_token"], "long_tokens")
        .when(_entropy_share(band) < band["min_entropy_share"], "low_entropy")
    )


def _length_bucket() -> Column:
    return F.floor(F.log2("n_tokens") * BUCKETS_PER_DOUBLING)


def _nearest_band(bands: Column) -> Column:
    """Select the band with the nearest length bucket, breaking ties toward the shorter one."""

    def with_distance(band: Column) -> Column:
        distance = F.abs(band["length_bucket"] - _length_bucket())
        return F.struct(distance.alias("distance"), band.alias("band"))

    return F.array_min(F.transform(bands, with_distance))["band"]


def _entropy_share(band: Column) -> Column:
    """Normalize entropy by log2 of the token count, capped at the band's bucket lower bound."""
    max_entropy = F.least(
        F.log2("n_tokens"), band["length_bucket"] / BUCKETS_PER_DOUBLING
    )
    return F.try_divide("token_entropy", max_entropy)


def _language_column(docs: DataFrame) -> Column:
    return (
        (F.col("lang") if "lang" in docs.columns else F.lit(None))
        .cast("string")
        .alias("lang")
    )


def _compute_base_metrics(texts: list[bytes], words: Words) -> Columns:
    doc_indices, starts = words.windows(REPEAT_WIDTH)
    hashes = (
        words.window_hashes(doc_indices, starts, REPEAT_WIDTH)
        + doc_indices * GOLDEN_GAMMA
    )
    duplicate_starts = starts[pd.Index(hashes).duplicated(keep=False)]
    is_covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WIDTH):
        is_covered[duplicate_starts + offset] = True
    n_repeat_words = row_sums(is_covered, words.bounds)
    is_repetitive = 100 * n_repeat_words > MAX_REPEAT_PERCENT * words.sizes
    ignored_bytes = WHITESPACE + UTF8_CONTINUATIONS
    return {
        "n_words": words.sizes,
        "word_chars": np.array(
            [len(text.translate(None, ignored_bytes)) for text in texts]
        ),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": n_repeat_words,
        "base_failed": (words.sizes < MIN_WORDS) | is_repetitive,
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_token_metrics(
    words: Words, word_chars: np.ndarray, vocabulary: Vocabulary
) -> Columns:
    token_ids, offsets = vocabulary.encode_words(words)
    divisors = np.maximum(np.diff(offsets), 1)
    doc_token_keys = np.sort(sizes_to_row_indices(np.diff(offsets)) << 32 | token_ids)
    run_offsets = find_run_offsets(doc_token_keys)
    probs = np.diff(run_offsets) / divisors[doc_token_keys[run_offsets[:-1]] >> 32]
    return {
        "n_tokens": np.diff(offsets),
        "chars_per_token": word_chars / divisors,
        "fallback_share": row_sums(vocabulary.is_byte_fallback(token_ids), offsets)
        / divisors,
        "token_entropy": row_sums(
            probs * np.log2(1 / probs), np.searchsorted(run_offsets, offsets)
        ),
    }
