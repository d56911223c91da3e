"""Generate test data at any scale. The same seed and input give the same rows on any cluster."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.dimensions import Dimensions
from tillbook.frames import conform_to_schema, empty_frame, filter_not_null
from tillbook.functions.draws import RowRandom
from tillbook.operators.enrich import filter_known_keys
from tillbook.operators.joins import broadcast_if_small, join_lookup
from tillbook.operators.ranking import number_rows
from tillbook.runtime import materialize, run_concurrently, get_task_slots

GENERATED_SALE_SCHEMA = StructType(
    [*schemas.build_schema(row_id=schemas.LONG), *schemas.DELIVERED_SALE_SCHEMA]
)
ROWS_PER_TASK = 5_000_000
MAX_QUANTITY = 10

# Synthetic names are built by concatenating these syllables.
SYLLABLES = "ba del fi gor ha jin ka lum mi nor pe ras si tav u ven ya zor".split()
ADDRESS = "1 Sample Street, Exampleton"
PINCODE = "100000"
PHONE_PREFIX = "91"
PHONE_DIGITS = 8


@dataclass(frozen=True)
class Pool:
    """A table indexed by ``slot``, so that it can be sampled with a join at any size."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Pool":
        """Build a pool by numbering the rows of ``df`` in order of their unique ``key``."""
        numbered = materialize(number_rows(df, [key], "slot"), "pool")
        return cls(numbered, numbered.count())

    def draw_for(self, df: DataFrame, rng: RowRandom, name: str) -> DataFrame:
        """Join one uniformly sampled pool row to each row of ``df``."""
        with_slot = df.withColumn("slot", rng.below(name, self.size) + 1)
        return join_lookup(with_slot, self.rows, ["slot"]).drop("slot")


class SalesGenerator:
    """Generate random sales whose ids, products and prices are consistent with the dimensions.

    If a sales ``history`` is given, only the store and seller pairs found in it are used.
    """

    def __init__(
        self,
        dimensions: Dimensions,
        products: DataFrame,
        history: DataFrame | None = None,
    ):
        self._spark = products.sparkSession
        self._staff = None if history is None else _staff(history, dimensions)
        sources = {
            "customer_id": dimensions.keys("customer_id"),
            "product_id": filter_not_null(products, "name", "current_price")
            .select("id", "name", "current_price")
            .toDF("product_id", "product_name", "price"),
        }
        if self._staff is None:
            sources |= {
                key: dimensions.keys(key) for key in ("store_id", "sales_person_id")
            }
        else:
            sources["store_id"] = self._staff.groupBy("store_id").agg(
                F.count("*").alias("desks")
            )
        builders = [partial(Pool.of, df, key) for key, df in sources.items()]
        self._pools = dict(
            zip(sources, run_concurrently(self._spark, *builders), strict=True)
        )

    def generate(
        self, num_rows: int, start_date: date, end_date: date, seed: int
    ) -> DataFrame:
        """Generate ``num_rows`` sales with a zero-based ``row_id``, or none if a pool is empty."""
        if any(pool.size == 0 for pool in self._pools.values()):
            return empty_frame(self._spark, GENERATED_SALE_SCHEMA)
        rng = RowRandom(seed, "row_id")
        sales = _generate_id_range(self._spark, 0, num_rows).toDF("row_id")
        for name, pool in self._pools.items():
            sales = pool.draw_for(sales, rng, name)
        if self._staff is not None:
            with_seller_index = sales.withColumn(
                "desk", rng.below("desk", F.col("desks")) + 1
            )
            sales = with_seller_index.join(
                broadcast_if_small(self._staff), ["store_id", "desk"]
            )
        sampled = sales.withColumns(
            {
                "sales_date": rng.day("sales_date", start_date, end_date),
                "quantity": rng.below("quantity", MAX_QUANTITY).cast("int") + 1,
            }
        )
        with_total = sampled.withColumn(
            "total_cost", F.col("price") * F.col("quantity")
        )
        return conform_to_schema(with_total, GENERATED_SALE_SCHEMA)


def generate_customers(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    min_joining_date: date = date(2020, 1, 1),
    max_joining_date: date = date(2023, 8, 20),
) -> DataFrame:
    """Generate a synthetic customer table, so that tests need no personal data."""
    rng = RowRandom(seed, "customer_id")

    def generate_name(column: str, num_syllables: int) -> Column:
        suffix = F.concat(
            *[rng.choice(f"{column}/{i}", SYLLABLES) for i in range(1, num_syllables)]
        )
        first_syllable = rng.choice(
            column, [syllable.title() for syllable in SYLLABLES]
        )
        return F.concat(first_syllable, suffix).alias(column)

    digits = F.lpad(
        rng.below("phone", 10**PHONE_DIGITS).cast("string"), PHONE_DIGITS, "0"
    )
    return (
        _generate_id_range(spark, 1, num_rows)
        .toDF("customer_id")
        .select(
            "customer_id",
            generate_name("first_name", 2),
            generate_name("last_name", 3),
            F.lit(ADDRESS).alias("address"),
            F.lit(PINCODE).alias("pincode"),
            F.concat(F.lit(PHONE_PREFIX), digits).alias("phone_number"),
            rng.day("joined", min_joining_date, max_joining_date).alias(
                "customer_joining_date"
            ),
        )
    )


def _generate_id_range(spark: SparkSession, start: int, count: int) -> DataFrame:
    num_partitions = max(get_task_slots(spark), count // ROWS_PER_TASK)
    return spark.range(start, start + count, numPartitions=num_partitions)


def _staff(history: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return distinct known store and seller pairs, with ``desk`` as a per-store row number."""
    pairs = history.select("store_id", "sales_person_id")
    valid_pairs = filter_known_keys(
        pairs, dimensions, "store_id", "sales_person_id"
    ).distinct()
    seller_index = F.row_number().over(
        Window.partitionBy("store_id").orderBy("sales_person_id")
    )
    return materialize(
        valid_pairs.withColumn("desk", seller_index.cast("long")), "staff"
    )
