"""Entity resolution that groups customer accounts into households."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.frames import filter_not_null
from tillbook.functions.money import total, sum_or_zero
from tillbook.functions.text import ascii_lower
from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import join_lookup
from tillbook.runtime import materialize, repartition_if_needed

MIN_PHONE_DIGITS = 7
HOME_COLUMNS = ("last_name", "address", "pincode")


def assign_households(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each account's household id (the minimum customer id), size and total sales.

    A household is a connected component of accounts linked by a shared phone or home match key.
    """
    roots = connected_components(link_accounts(customers)).toDF("customer_id", "root")
    spend = sales.groupBy("customer_id").agg(total().alias("spend"))
    accounts = materialize(
        customers.join(roots, "customer_id", "left")
        .join(spend, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("root", "customer_id").alias("household_id"),
            "spend",
        ),
        "accounts",
    )
    totals = accounts.groupBy("household_id").agg(
        F.count("*").alias("household_size"),
        sum_or_zero("spend").alias("household_sales"),
    )
    members = join_lookup(accounts, totals, ["household_id"], salt_by=["customer_id"])
    return members.select("customer_id", *totals.columns)


def link_accounts(customers: DataFrame) -> DataFrame:
    """Link each account to the minimum customer id per shared match key: O(n) edges, not O(n^2)."""
    accounts = repartition_if_needed(
        customers.select("customer_id", "phone_number", *HOME_COLUMNS)
    )
    match_keys = accounts.select(
        "customer_id",
        F.explode(F.array(_phone_match_key(), _home_match_key())).alias("trait"),
    )
    match_keys = materialize(filter_not_null(match_keys, "trait"), "traits")
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("customer_id").alias("b"), F.count("*").alias("sharers"))
        .filter(F.col("sharers") > 1)
    )
    edges = join_lookup(match_keys, shared_keys, ["trait"], salt_by=["customer_id"])
    return edges.select(F.col("customer_id").alias("a"), "b")


def _phone_match_key() -> Column:
    """Return the phone number's digits, or null if too short or a placeholder such as 0000000."""
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    return F.when(digits.rlike(rf"\A(?!(.)\1*+\z).{{{MIN_PHONE_DIGITS}}}"), digits)


def _home_match_key() -> Column:
    """Encode the normalised name and address as a JSON array to avoid concatenation collisions."""
    parts = F.array(*[F.coalesce(F.trim(name), F.lit("")) for name in HOME_COLUMNS])
    return F.when(~F.array_contains(parts, ""), ascii_lower(F.to_json(parts)))
