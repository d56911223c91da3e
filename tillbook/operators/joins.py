"""Join helpers that handle data skew from hot keys, such as the walk-in account."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hot keys are detected from a 1% sample of facts and salted into splits smaller than a partition.
SAMPLE_STEP = 100
SPLITS_PER_PARTITION = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df`` in bytes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame, shares: int = 1) -> bool:
    """Check Spark's size estimate, per share, against ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= shares * sql_conf.autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it fits within the broadcast threshold."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality."""
    return _join(left, right, on, how, nullable=on)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join unaggregated ``facts`` to a ``lookup`` with one row per join key.

    A small lookup is broadcast to avoid shuffling the facts. A large one uses a shuffle join, with
    a shuffle hash hint if its size per partition is small enough, to avoid sorting the facts.
    For skewed keys, set ``salt_by`` to a few narrow columns that vary within a key. Their hash is
    used to salt each hot key, and only the lookup rows for hot keys are replicated.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return repeated lookup rows.")
    nullable = on if null_safe else ()
    if fits_broadcast(lookup):
        return _join(facts, F.broadcast(lookup), on, how, nullable)
    use_hash_join = fits_broadcast(lookup, shares=_get_shuffle_partitions(lookup))

    def shuffle_join(
        left: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return _join(
            left,
            right.hint("shuffle_hash") if use_hash_join else right,
            keys,
            how,
            nullable,
        )

    if not salt_by:
        return shuffle_join(facts, lookup, on)

    hot_keys = F.broadcast(_find_hot_keys(facts, on, salt_by))
    is_hot = F.xxhash64(*on) == F.col("_hot_key")
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = [
        side.join(hot_keys, is_hot, "left")
        .withColumn("_salt", salt)
        .drop(*hot_keys.columns)
        for side, salt in (
            (facts, F.pmod(F.xxhash64(*salt_by), num_salts)),
            (lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        )
    ]
    return shuffle_join(*salted, [*on, "_salt"]).drop("_salt")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    nullable: Sequence[str],
) -> DataFrame:
    if not nullable:
        return left.join(right, list(on), how)
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.equal_null(name, alias) if name in nullable else F.col(name) == F.col(alias)
        for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {name: F.coalesce(name, right_aliases[name]) for name in on}
        )
    return joined.drop(*right_aliases.values())


def _find_hot_keys(
    facts: DataFrame, on: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Return the hash and salt count of each join key that needs more than one split.

    There are fewer hot keys than splits. Sampling is hash-based, so both sides of the join see the
    same hot keys. The sample affects only partitioning, never the join result.
    """
    num_splits = SPLITS_PER_PARTITION * _get_shuffle_partitions(facts)
    is_sampled = F.pmod(F.hash(*on, *salt_by), F.lit(SAMPLE_STEP)) == 0
    counts = facts.filter(is_sampled).groupBy(F.xxhash64(*on).alias("_hot_key")).count()
    num_salts = F.ceil(
        F.col("count") * num_splits / counts.agg(F.sum("count")).scalar()
    )
    return counts.filter(F.least("count", num_salts) > 1).select(
        "_hot_key", num_salts.alias("_salts")
    )
