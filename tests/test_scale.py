"""Scalability tests for skew handling, query plan efficiency and shared scratch storage."""

import random
import re
from collections import Counter
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations, product
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    DEFAULT_SALE,
    assert_matches_sql,
    get_final_plan,
    make_df,
    utc_datetime,
    plan_of,
    collect_rows,
    make_sales_df,
    session_settings,
    get_shuffle_inputs,
    write_dataset,
)
from tillbook import runtime, schemas
from tillbook.models import recommend
from tillbook.operators import (
    baskets,
    cooccurrence,
    graphs,
    ledger,
    marts,
    sampling,
    sketches,
)
from tillbook.operators.enrich import join_customer
from tillbook.operators.joins import estimate_size_bytes, join_lookup, join_null_safe
from tillbook.operators.ranking import number_rows_within_groups, with_running_totals
from tillbook.plans import reports_sql
from tillbook.plans.catalogue import PLANS
from tillbook.sources.dataset import Dataset
from tillbook.sources.monthly import MonthlyTable
from tillbook.storage import Folder


def make_pairs_df(spark, columns, pairs):
    schema = schemas.build_schema(**dict.fromkeys(columns, schemas.LONG))
    return make_df(
        spark, schema, [dict(zip(columns, pair, strict=True)) for pair in pairs]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join_and_shuffles_once(
    spark, as_if_large, how, null_safe
):
    key = F.expr(
        "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id DIV 4 END"
    )
    facts_df = spark.range(4_000).select(key.alias("key"), "id")
    lookup_df = make_pairs_df(
        spark, ["key", "value"], [(None, 0), *((n, -n) for n in range(500))]
    )
    unsalted_join = join_null_safe if null_safe else type(facts_df).join
    unsalted_df = unsalted_join(facts_df, lookup_df, ["key"], how)
    salted_df = join_lookup(
        facts_df, lookup_df, ["key"], how, null_safe=null_safe, salt_by=["id"]
    )
    assert collect_rows(salted_df) == collect_rows(unsalted_df)
    assert sum(" id#" in columns for columns in get_shuffle_inputs(salted_df)) == 1


def test_salted_join_distributes_hot_key_across_all_partitions(spark, as_if_large):
    key = F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(1).alias("key")
    facts_df = spark.range(40_000, numPartitions=8).select(key, "id")
    joined_df = join_lookup(
        facts_df, spark.range(40_000).toDF("key"), ["key"], salt_by=["id"]
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == 1).alias("hot")
    )
    assert "SortMergeJoin" in plan_of(joined_df)
    assert all(
        2_500 < count < 7_500 for (count,) in collect_rows(partition_counts_df, "hot")
    )


def test_enrichment_with_many_customers_is_lazy_and_allows_pushdown_and_aqe(
    spark, small_dir, as_if_large
):
    spark.sparkContext.setJobGroup("planning", "building a plan")
    enriched_df = PLANS["enrich_sales"](spark, small_dir).filter(
        "sales_date >= DATE '2024-06-01'"
    )
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning") == []
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(enriched_df)
    assert "GreaterThanOrEqual(sales_date,2024-06-01)" in plan
    assert "REPARTITION_BY_NUM" not in plan
    assert plan.count("sales_history.parquet]") == 2


def test_unmatched_sales_report_scans_sales_once(spark, small_dir):
    assert (
        plan_of(PLANS["unmatched_sales"](spark, small_dir)).count(
            "sales_history.parquet"
        )
        == 1
    )


def test_audits_do_not_shuffle_free_text_column(spark, small_dir, monkeypatch):
    captured_dfs = [PLANS["sales_rule_audit"](spark, small_dir)]
    monkeypatch.setattr(
        sampling, "materialize", lambda df, _: captured_dfs.append(df) or df
    )
    PLANS["stratified_audit_sample"](spark, small_dir)
    assert len(captured_dfs) == 4
    assert "additional_column" not in str(
        [get_shuffle_inputs(df) for df in captured_dfs]
    )


def test_store_overlap_does_not_shuffle_sketches_per_store_pair(
    spark, small_dir, as_if_large
):
    sales_df = Dataset(spark, small_dir).sales()
    blocked_df = sketches.estimate_store_overlap(sales_df, stores_per_block=7)
    assert "Exchange" not in plan_of(blocked_df).rpartition("explode(stores")[0]
    assert collect_rows(blocked_df) == collect_rows(
        sketches.estimate_store_overlap(sales_df)
    )


def test_product_ranking_avoids_single_partition_window(spark, monkeypatch):
    histories = recommend.purchase_histories(make_sales_df(spark, {}), date.max)
    captured_dfs = []
    monkeypatch.setattr(
        recommend, "materialize", lambda df, _: captured_dfs.append(df) or df
    )
    recommend.recommend_most_popular(histories)
    window_keys = re.findall(
        r"windowspecdefinition\((\w+)", "".join(map(plan_of, captured_dfs))
    )
    assert set(window_keys) == {"_range"}


def test_completion_events_filter_ledger_before_shuffle(spark, small_dir):
    files_df = spark.sql(
        "SELECT explode(array('sales_data/a.csv', 'sales_data/b.csv')) AS path"
    )
    events_df = ledger.build_completion_events(
        files_df, Dataset(spark, small_dir).ledger(), utc_datetime("2025-01-01")
    )
    assert "LeftSemi" in plan_of(events_df).partition("Exchange hashpartitioning")[2]


def test_group_row_numbers_continue_across_range_partitions(spark, as_if_large):
    df = spark.range(900).withColumn("group", F.when(F.col("id") % 3 == 0, "a"))
    numbered = collect_rows(
        number_rows_within_groups(df, ["group"], ["id"], "place"),
        "group",
        "id",
        "place",
    )
    assert [row_number for *_, row_number in numbered] == [
        *range(1, 601),
        *range(1, 301),
    ]


def test_running_totals_continue_across_range_partitions(spark, as_if_large):
    df = spark.range(1_000).withColumn(
        "amount", (F.col("id") % 3 - 1).cast(schemas.MONEY)
    )
    totals_df = with_running_totals(
        df, [F.desc("amount"), "id"], place=F.lit(1), sum=F.col("amount")
    )
    sorted_ids = sorted(range(1_000), key=lambda key: -(key % 3))
    running_sums = accumulate(Decimal(key % 3 - 1) for key in sorted_ids)
    expected = list(zip(range(1, 1_001), sorted_ids, running_sums, strict=True))
    assert collect_rows(totals_df, "place", "id", "sum") == expected


def test_connected_components_handles_long_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 700)),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )
    assert (
        collect_rows(graphs.connected_components(make_pairs_df(spark, "ab", edges)))
        == expected
    )


def test_find_ancestors_handles_long_chain_ending_in_cycle(spark):
    parents = {n: n + 1 for n in range(20)} | {20: 15, 30: 30, 31: None, 32: 99, 33: 32}
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    ancestors_df = graphs.find_ancestors(
        make_pairs_df(spark, ["node", "parent"], parents.items())
    )
    assert collect_rows(ancestors_df) == sorted(expected)


def test_pair_counts_are_summed_across_tasks_and_batches(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "CELLS_PER_BATCH", 100)
    rng = random.Random(0)
    product_lists = [
        sorted(rng.sample(range(200), size)) for size in [0, 1, 2, 5, 9, 200] * 8
    ]
    expected = Counter(
        pair for products in product_lists for pair in combinations(products, 2)
    )
    df = spark.createDataFrame(
        [(products,) for products in product_lists], "products array<long>"
    )
    actual = collect_rows(cooccurrence.count_pairs(df, "a", "b"))
    assert actual == sorted((*pair, count) for pair, count in expected.items())


def test_frequent_itemsets_respect_max_size_for_large_similar_baskets(spark):
    sales = [
        {"customer_id": key, "product_name": f"p{n:02}"}
        for key in (1, 2)
        for n in range(40)
    ]
    itemsets_df = baskets.find_frequent_itemsets(
        make_sales_df(spark, *sales), Fraction(1, 2), max_size=3
    )
    assert collect_rows(itemsets_df.groupBy("set_size", "baskets").count()) == [
        (2, 2, 780),
        (3, 2, 9_880),
    ]


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(100).withColumn("day", F.lit("2024-01"))
    table = MonthlyTable(spark, str(tmp_path), df.schema, F.col("day"))
    version = table.current()
    version.commit([version.draft(df.mapInArrow(fail_first_attempt, df.schema))])
    assert collect_rows(table.read()) == collect_rows(df)


def test_enrichment_with_small_dimensions_does_not_shuffle_sales(spark, small_dir):
    assert "Exchange hashpartitioning" not in plan_of(
        PLANS["enrich_sales"](spark, small_dir)
    )


def test_customer_mart_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, small_dir
):
    dataset = Dataset(spark, small_dir)
    plan = plan_of(marts.customer_mart(dataset.sales(), dataset.dimensions()))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan
    assert "product_name" not in plan


def test_enriched_sales_are_aggregated_before_any_sort(spark, dimensions):
    sales_df = make_sales_df(
        spark, {}, {}, {"total_cost": 5}, {"customer_id": 2, "total_cost": None}
    )
    low_threshold = str(estimate_size_bytes(dimensions.customers) // 3)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": low_threshold}
    ):
        mart_df = marts.build_customer_mart_from_enriched(
            join_customer(sales_df, dimensions.customers)
        )
        pre_sort_plan = plan_of(mart_df).rpartition("Sort [")[2]
        assert (
            "ShuffledHashJoin" in pre_sort_plan
            and "partial_sum(total_cost" in pre_sort_plan
        )
        actual = collect_rows(mart_df, "customer_id", "full_name", "total_sales")
    assert actual == [(1, "Ada Vale", 25), (2, None, None)]


def test_customer_with_changed_attributes_has_one_mart_row_per_month(spark, dimensions):
    enriched_df = join_customer(make_sales_df(spark, {}), dimensions.customers)
    new_address_df = enriched_df.withColumn("address", F.lit("New Lane"))
    mart_df = marts.build_customer_mart_from_enriched(enriched_df.union(new_address_df))
    assert collect_rows(mart_df, "customer_id", "total_sales") == [(1, 20)]


def test_cube_sorts_once_per_product_and_once_across_products(spark, small_dir):
    assert plan_of(PLANS["sales_cube"](spark, small_dir)).count("Sort [") == 2


def test_cube_customer_shuffles_contain_only_key_columns(spark, small_dir):
    shuffles = get_shuffle_inputs(PLANS["sales_cube"](spark, small_dir))
    shuffled_columns = " ".join(
        columns for columns in shuffles if "customer_id#" in columns
    )
    keys = {"customer_id", "store_id", "product_name", "month"}
    assert set(re.findall(r"(\w+)#", shuffled_columns)) == keys


def test_cube_counts_distinct_customers_per_level_with_nulls_and_duplicates(
    spark, tmp_path, as_if_large
):
    values = {
        "customer_id": [None, 0, 1, 2],
        "store_id": [None, 10, 20],
        "product_name": [None, "", "tea", "tea "],
        "sales_date": [None, "2024-01-01", "2024-01-31", "2024-02-01", "9999-12-31"],
        "quantity": [None, -1],
        "total_cost": [None, 10],
    }
    candidates = [
        DEFAULT_SALE | dict(zip(values, sale)) for sale in product(*values.values())
    ]
    sales = random.Random(0).sample(candidates, 150)
    data_dir = write_dataset(tmp_path, sales_history=sales + sales[:30])
    cube = PLANS["sales_cube"](spark, data_dir).toArrow()
    assert_matches_sql(cube, reports_sql.SALES_CUBE, data_dir)


def test_date_filter_is_pushed_down_to_scan(spark, small_dir, capsys):
    PLANS["customer_segments"](spark, small_dir).explain("formatted")
    assert "LessThanOrEqual(sales_date,2024-12-31)" in capsys.readouterr().out


def test_cluster_does_not_fall_back_to_local_paths():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    yarn_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(yarn_session, "work")
    with pytest.raises(ValueError, match="scheme"):
        runtime.resolve_shared_location(yarn_session, "/data/bucket")
    assert (
        runtime.resolve_shared_location(yarn_session, "hdfs://host/bucket/")
        == "hdfs://host/bucket"
    )


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir", "") in runtime.new_scratch_path(
        spark, "work"
    )


def test_temporary_scratch_deletes_only_its_own_tables_on_exit(spark):
    outer_df = runtime.materialize(spark.range(3), "kept")
    with runtime.temporary_scratch(spark):
        (temp_df,) = runtime.run_concurrently(
            spark, lambda: runtime.materialize(outer_df, "temporary")
        )
        files = [Folder(spark, path) for path in temp_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_concurrent_steps_do_not_share_local_properties(spark):
    barrier = Barrier(2)

    def run_step(name):
        spark.sparkContext.setLocalProperty("step", name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("step")

    assert runtime.run_concurrently(
        spark, lambda: run_step("a"), lambda: run_step("b")
    ) == ["a", "b"]
