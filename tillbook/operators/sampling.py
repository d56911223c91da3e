"""Exact-size, reproducible stratified samples of sales for audits.

Each row gets a random sort key (``ticket``), and the lowest keys in each stratum are selected.
Following Meng, "Scalable Simple Random Sampling and Stratified Sampling" (2013), keys far below
or above the sampling rate are accepted or rejected immediately. Only a waitlist of roughly the
square root of the sample size is sorted. Sampling operates on row digests; full rows are fetched
only if they may have been selected.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.dates import month_start
from tillbook.functions.digests import DIGEST_COLUMNS, row_digest
from tillbook.functions.draws import RowRandom
from tillbook.operators.joins import join_lookup
from tillbook.runtime import materialize

STRATUM = ("store_id", "month")
# The probability that a stratum's last selected sort key is outside the waitlist is below 2e^-50.
CERTAINTY = 50.0
COPIES_PER_CHUNK = 65_536
DIGEST_SLOTS = 2**22


def draw_audit_sample(
    sales: DataFrame, rate: Decimal = Decimal("0.01"), seed: int = 0
) -> DataFrame:
    """Uniformly sample a fraction ``rate`` of the rows per store and month, rounding the size up.

    Duplicate rows are sampled individually. The result depends on the seed and the row values, not
    on row order or partitioning.
    """
    if not 0 < rate <= 1:
        raise ValueError(
            f"The sampling rate must be above 0 and at most 1, not {rate}."
        )
    columns = schemas.INGESTED_SALE_SCHEMA.names
    rows = sales.select(*columns, month_start("sales_date").alias("month"))
    rows = rows.withColumns(row_digest(columns))
    strata = materialize(_compute_strata(rows, rate), "strata")
    sample_keys = materialize(
        _select_sample_keys(_select_candidates(rows, strata, seed)), "sample-winners"
    )
    full_rows = _fetch_sampled_rows(rows, strata, sample_keys, seed)
    return join_lookup(
        sample_keys, full_rows, DIGEST_COLUMNS, salt_by=["ticket"]
    ).select(*columns, "stratum_rows")


def _random_sort_key(seed: int, copy: Column | int = 1) -> Column:
    return RowRandom(seed, *DIGEST_COLUMNS, F.lit(copy).cast("long")).fraction("ticket")


def _compute_strata(rows: DataFrame, rate: Decimal) -> DataFrame:
    """Compute each stratum's row count, sample size and waitlist thresholds."""
    sample_size = F.col("wanted")
    row_count = F.col("stratum_rows")
    gamma_hi, gamma_lo = CERTAINTY, CERTAINTY * 2 / 3
    return (
        rows.groupBy(*STRATUM)
        .agg(F.count("*").alias("stratum_rows"))
        .withColumn(
            "wanted", F.ceil(row_count * F.lit(Decimal(str(rate)))).cast("long")
        )
        .withColumn(
            "wait_from",
            (sample_size + gamma_lo - F.sqrt(gamma_lo**2 + 3 * gamma_lo * sample_size))
            / row_count,
        )
        .withColumn(
            "wait_until",
            (sample_size + gamma_hi + F.sqrt(gamma_hi**2 + 2 * gamma_hi * sample_size))
            / row_count,
        )
    )


def _select_candidates(rows: DataFrame, strata: DataFrame, seed: int) -> DataFrame:
    """Return the digests and sort keys of rows below the rejection threshold.

    Duplicate rows are counted, then numbered in parallel chunks.
    """
    copies = F.col("copies")
    first_copy = F.col("first_copy")
    digest_counts = rows.groupBy(*STRATUM, *DIGEST_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    last_copy = F.least(first_copy + COPIES_PER_CHUNK - 1, copies)
    candidates = (
        join_lookup(digest_counts, strata, STRATUM, null_safe=True)
        .filter((copies > 1) | (_random_sort_key(seed) < F.col("wait_until")))
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(1), copies, F.lit(COPIES_PER_CHUNK))),
        )
        .repartition(*DIGEST_COLUMNS, "first_copy")
        .withColumn("copy", F.explode(F.sequence(first_copy, last_copy)))
        .withColumn("ticket", _random_sort_key(seed, F.col("copy")))
        .filter(F.col("ticket") < F.col("wait_until"))
        .select(*strata.columns, *DIGEST_COLUMNS, "ticket")
    )
    return materialize(candidates, "sample-candidates")


def _select_sample_keys(candidates: DataFrame) -> DataFrame:
    is_accepted = F.col("ticket") < F.col("wait_from")
    accepted = candidates.filter(is_accepted)
    accepted_counts = accepted.groupBy(*STRATUM).agg(F.count("*").alias("taken"))
    waitlist_rank = F.row_number().over(
        Window.partitionBy(*STRATUM).orderBy("ticket", *DIGEST_COLUMNS)
    )
    accepted_from_waitlist = (
        join_lookup(
            candidates.filter(~is_accepted),
            accepted_counts,
            STRATUM,
            "left",
            null_safe=True,
        )
        .withColumn("place", waitlist_rank + F.coalesce("taken", F.lit(0)))
        .filter(F.col("place") <= F.col("wanted"))
    )
    output_columns = [*DIGEST_COLUMNS, "ticket", "wait_until", "stratum_rows"]
    return accepted.select(output_columns).union(
        accepted_from_waitlist.select(output_columns)
    )


def _fetch_sampled_rows(
    rows: DataFrame, strata: DataFrame, sample_keys: DataFrame, seed: int
) -> DataFrame:
    """Return one full row per sampled digest, plus a few false positives.

    Whether a row's first copy is a candidate can be recomputed from its digest. Digests selected
    only through a later copy are matched against a bounded set of hash buckets.
    """
    is_candidate = _random_sort_key(seed) < F.col("wait_until")
    bucket = F.pmod(DIGEST_COLUMNS[0], F.lit(DIGEST_SLOTS))
    sampled_buckets = (
        sample_keys.filter(~is_candidate).select(bucket.alias("marked_slot")).distinct()
    )
    return (
        join_lookup(rows, strata, STRATUM, null_safe=True)
        .join(F.broadcast(sampled_buckets), bucket == F.col("marked_slot"), "left")
        .filter(is_candidate | F.col("marked_slot").isNotNull())
        .select(*DIGEST_COLUMNS, *schemas.INGESTED_SALE_SCHEMA.names)
        .distinct()
    )
