"""Business-rule tests for the reports, using small inputs and hand-computed expected results.

The cases cover ties, boundary values, nulls and gaps. Each sale uses ``DEFAULT_SALE`` from
``support``, overriding only the columns that the case specifies.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from math import log

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import (
    HEADER,
    DEFAULT_SALE,
    arrow_table,
    assert_same_rows,
    csv_file,
    csv_line,
    write_dataset,
)
from tests.test_plans_against_sql import running_plans
from tillbook import schemas
from tillbook.plans.catalogue import PLANS

JAN, FEB, MAR, APR = (f"2024-0{month}-15" for month in range(1, 5))


@dataclass(frozen=True)
class ReportCase:
    """Expected rows (a subset of the output columns) and overrides for the default input tables."""

    expected: list[dict]
    tables: dict[str, list[dict]]


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def sales(columns, *values):
    return {
        "sales_history": [{**DEFAULT_SALE, **row} for row in rows(columns, *values)]
    }


def ledger(columns, *values):
    return {
        "file_ledger": [
            {"id": i, **row} for i, row in enumerate(rows(columns, *values))
        ]
    }


def make_inbox_tables(**contents):
    files = [(path(name), JAN, content) for name, content in contents.items()]
    return {"landing_files": rows("path modified_at content", *files)}


def path(name):
    return f"sales_data/{name}.csv"


def days_after(start_date, num_days):
    return date.fromisoformat(start_date) + timedelta(num_days)


DEFAULT_TABLES = {
    "dim_customer": rows(
        "customer_id first_name last_name", (1, "A", "B"), (2, "C", None)
    ),
    "dim_store": [{"id": 10}],
    "dim_sales_team": [{"id": key} for key in (100, 101, 102)],
}

TREND_CASES = {
    "period_over_period": ReportCase(
        [
            {"level": level, **row}
            for level in ("product", "store", "sales_person")
            for row in rows(
                "sales_month total_sales previous_total change ratio",
                ("2023-12", 4, None, None, None),
                ("2024-01", 0, 4, -4, 0.0),
                ("2024-02", 6, 0, 6, None),
                ("2024-04", None, None, None, None),
            )
        ],
        sales(
            "sales_date total_cost",
            ("2023-12-31", 4),
            (JAN, 0),
            (FEB, 6),
            (APR, None),
            (None, 9),
        ),
    ),
    "same_store_year_over_year": ReportCase(
        rows(
            "sales_month year_to_date prior_total prior_year_to_date comparable growth",
            ("2023-01", 2, None, None, False, None),
            ("2023-02", 6, None, None, False, None),
            ("2024-01", 3, 2, 2, False, None),
            ("2024-02", 8, 4, 6, True, 0.25),
            ("2024-03", 8, None, 6, True, None),
        ),
        sales(
            "sales_date total_cost",
            *[("2023-01-15", 2), ("2023-02-15", 4), (JAN, 3), (FEB, 5), (MAR, None)],
        )
        | {"dim_store": [{"id": 10, "store_opening_date": "2023-02-01"}]},
    ),
    "sales_cube": ReportCase(
        rows(
            "level store_id sale_rows units customers",
            *[(level, 10, 2, 4, 1) for level in range(4)],
            *[(level, None, 1, None, 0) for level in range(4)],
            *[(level, None, 3, 4, 1) for level in range(4, 8)],
        ),
        sales(
            "store_id customer_id quantity", (10, 1, 2), (10, 1, 2), (None, None, None)
        ),
    ),
    "store_rolling_sales": ReportCase(
        rows(
            "day_total total_7d total_28d customers_28d",
            *[(1, 1, 1, 1), (2, 3, 3, 2), (4, 6, 7, 2), (8, 8, 15, 2), (0, 8, 14, 1)],
        ),
        sales(
            "sales_date total_cost customer_id",
            (JAN, 1, 1),
            (days_after(JAN, 6), 2, 2),
            (days_after(JAN, 7), 4, 2),
            (days_after(JAN, 27), 8, None),
            (days_after(JAN, 28), None, None),
        ),
    ),
    "payment_mode_mix": ReportCase(
        rows(
            "payment_mode sale_rows row_share",
            *[("upi", 2, 0.4), ("unknown", 2, 0.4), ("not_sent", 1, 0.2)],
        ),
        sales(
            "additional_column",
            ("x,  UPI , cash",),
            ("upi",),
            ("",),
            ("cashback",),
            (None,),
        ),
    ),
}

PRODUCT_CASES = {
    "top_products_by_store": ReportCase(
        rows(
            "position product_name share",
            *[
                (1, "z", 0.5),
                (2, "B", 0.1),
                (3, "a", 0.1),
                (4, "b", 0.1),
                (5, "c", 0.1),
            ],
        ),
        sales(
            "product_name total_cost",
            *[(name, 1) for name in "dcbaB"],
            ("z", 5),
            (None, 9),
        ),
    ),
    "product_abc_classes": ReportCase(
        rows(
            "product_name cumulative_share abc_class",
            ("a", 0.8, "A"),
            ("b", 0.95, "B"),
            ("c", 1.0, "C"),
        ),
        sales(
            "product_name total_cost",
            ("a", 80),
            ("b", 15),
            ("c", 5),
            ("d", 0),
            ("e", -9),
        ),
    ),
    "product_price_periods": ReportCase(
        rows(
            "valid_from valid_until price selling_days",
            (JAN, MAR, 5, 2),
            (MAR, APR, 4, 1),
            (APR, None, 5, 1),
        ),
        sales(
            "sales_date price",
            *[
                (JAN, 5),
                (FEB, 4),
                (FEB, 5),
                (MAR, 4),
                (MAR, 4),
                (MAR, 9),
                (APR, 5),
                (APR, None),
            ],
        ),
    ),
    "price_elasticity": ReportCase(
        rows(
            "product_name sale_rows elasticity intercept r_squared",
            ("a", 30, -1.0, log(8), 1.0),
        ),
        sales(
            "product_name price quantity",
            *[("a", 2, 4), ("a", 4, 2), ("one price", 2, 1), ("one price", 2, 3)] * 15,
            *[("too few", 2, 4)] * 28,
            *[("too few", 4, 2), ("too few", 0, 2), ("a", 3, -1)],
        ),
    ),
    "enrich_product": ReportCase(
        rows(
            "product_id list_price sold_after_expiry",
            *[
                (2, 7, False),
                (2, 7, True),
                (2, 7, None),
                (None, None, None),
                (None, None, None),
            ],
        ),
        sales(
            "product_name sales_date",
            ("a", JAN),
            ("a", FEB),
            ("a", None),
            ("A", JAN),
            (None, JAN),
        )
        | {
            "dim_product": rows(
                "id name current_price expiry_date",
                (1, "a", 6, APR),
                (2, "a", 7, JAN),
                (3, None, 8, JAN),
            )
        },
    ),
    "product_name_repairs": ReportCase(
        rows("product_name product_id", (" Green  TEA", 2), ("coffee", None)),
        sales("product_name", ("green tea",), (" Green  TEA",), ("coffee",), (None,))
        | {"dim_product": rows("id name", (1, "green tea"), (2, "green tea"))},
    ),
}

SELLER_CASES = {
    "seller_discounts": ReportCase(
        rows(
            "sale_rows discounted_rows list_value discount discount_rate",
            (2, 1, 20, 6, 0.3),
        ),
        sales(
            "sales_date price quantity", ("2024-01-14", 5, 2), (JAN, 5, 1), (JAN, 1, 0)
        )
        | {
            "dim_product": rows(
                "id name old_price current_price updated_date",
                (1, "tea", 8, 4, f"{JAN} 23:00"),
            )
        },
    ),
    "seller_scorecard": ReportCase(
        rows(
            "sales_person_id total_sales returned_sales active_days customers "
            "new_customers chain_rank",
            (100, 7, -3, 2, 1, 1, 1),
            (101, 7, 0, 1, 1, 1, 1),
            (102, 0, 0, 1, 1, 0, 3),
        ),
        sales(
            "sales_person_id sales_date customer_id quantity total_cost",
            (100, JAN, 1, 1, 10),
            (100, "2024-01-16", None, -1, -3),
            (101, JAN, 1, 1, 7),
            (102, JAN, 2, 1, None),
            (999, "2023-01-01", 2, 1, 1),
        ),
    ),
    "seller_store_periods": ReportCase(
        rows(
            "valid_from valid_until store_id selling_days",
            (JAN, FEB, 10, 1),
            (FEB, None, 20, 2),
        ),
        sales(
            "sales_date store_id",
            (JAN, 10),
            (FEB, 10),
            (FEB, 20),
            (MAR, None),
            (APR, 20),
        ),
    ),
    "manager_sales_rollup": ReportCase(
        rows(
            "person_id team_size own_sales team_sales",
            (1, 3, 1, 5),
            (2, 3, 0, 5),
            (3, 1, 4, 4),
            (4, 1, 0, 0),
        ),
        sales("sales_person_id total_cost", (1, 1), (3, 4), (4, None), (9, 50))
        | {
            "dim_sales_team": rows(
                "id manager_id", (1, 2), (2, 1), (3, 2), (4, 9), (5, 5)
            )
        },
    ),
    "incentive_restatement": ReportCase(
        rows(
            "sales_person_id paid_incentive final_incentive adjustment",
            (100, 2, 0, -2),
            (101, 0, 3, 3),
        ),
        sales(
            "sales_person_id total_cost loaded_at",
            (100, 200, "2024-02-02 23:59:59"),
            (101, 100, "2024-01-20"),
            (101, 200, "2024-02-03"),
            (102, 50, "2024-02-09"),
        ),
    ),
}

CUSTOMER_CASES = {
    "customer_month_window": ReportCase(
        rows(
            "customer_id total_cost month_total",
            *[(None, 1, 3), (None, 2, 3), (1, None, None), (1, 4, 4), (1, None, 4)],
        ),
        sales(
            "customer_id sales_date total_cost",
            *[
                (None, None, 1),
                (None, None, 2),
                (1, JAN, None),
                (1, FEB, 4),
                (1, FEB, None),
            ],
        ),
    ),
    "customer_segments": ReportCase(
        rows(
            "customer_id recency_days segment",
            (1, 30, "333"),
            (2, 31, "222"),
            (3, 90, "222"),
            (4, 91, "111"),
        ),
        sales(
            "customer_id sales_date total_cost",
            *[(1, "2024-12-01", 200)] * 40,
            *[(2, "2024-11-30", 205)] * 39,
            *[(3, "2024-10-02", 200)] * 10,
            *[(4, "2024-10-01", 222)] * 9,
            *[(4, "2025-01-01", 9_000), (None, JAN, 1), (5, None, 1)],
        ),
    ),
    "segment_migration": ReportCase(
        rows(
            "quarter_start from_tier to_tier customers spend_change",
            ("2024-01-01", "none", "high", 1, 5_000),
            ("2024-01-01", "none", "middle", 1, 1_000),
            ("2024-04-01", "high", "low", 1, -5_001),
            ("2024-04-01", "middle", "none", 1, -1_000),
        ),
        sales(
            "customer_id sales_date total_cost",
            (1, JAN, 5_000),
            (2, MAR, 1_000),
            (1, APR, -1),
        ),
    ),
    "customer_value_ranking": ReportCase(
        rows(
            "customer_id position decile cumulative_share",
            *[(2, 1, 1, 0.75), (3, 2, 3, 1.5), (4, 3, 6, 1.5), (1, 4, 8, 1.0)],
        ),
        sales("customer_id total_cost", (3, 6), (2, 6), (4, None), (1, -4), (None, 99)),
    ),
    "customer_profile": ReportCase(
        rows(
            "full_name first_sale last_sale visit_days products favourite_store favourite_product",
            ("A B", JAN, FEB, 2, 2, 20, "Z"),
            (None, None, None, 0, 0, None, None),
        ),
        sales(
            "sales_date store_id product_name",
            *[(JAN, 20, "a"), (JAN, 20, "Z"), (FEB, 10, None), (None, None, None)],
        ),
    ),
    "customer_cohort_retention": ReportCase(
        rows(
            "cohort_month month_offset cohort_size retention",
            ("2024-02", 0, 2, 0.5),
            ("2024-02", 2, 2, 0.5),
        ),
        sales(
            "customer_id sales_date", (1, JAN), (1, FEB), (1, APR), (1, APR), (3, APR)
        )
        | {
            "dim_customer": rows(
                "customer_id customer_joining_date",
                (1, "2024-02-29"),
                (2, FEB),
                (3, None),
            )
        },
    ),
    "customer_lifecycle_monthly": ReportCase(
        rows(
            "sales_month new_customers retained_customers returning_customers lapsed_customers",
            ("2024-01", 2, 0, 0, 0),
            ("2024-02", 0, 1, 0, 1),
            ("2024-03", 0, 0, 1, 1),
            ("2024-04", 0, 0, 0, 1),
        ),
        sales(
            "customer_id sales_date",
            (1, JAN),
            (1, FEB),
            (2, JAN),
            (2, MAR),
            (None, APR),
        ),
    ),
    "customer_purchase_gaps": ReportCase(
        rows(
            "customer_id visit_days mean_gap median_gap max_gap days_since_last overdue",
            (1, 3, 2.5, 2.5, 4, 5, False),
            (2, 4, 3.0, 1.0, 7, 3, True),
        ),
        sales(
            "customer_id sales_date",
            *[(1, f"2024-12-{day}") for day in (21, 22, 22, 26)],
            *[(2, f"2024-12-{day}") for day in (19, 20, 21, 28)],
            *[(3, JAN), (3, "2025-01-01")],
        ),
    ),
    # The phone numbers and addresses are synthetic test data.
    "customer_households": ReportCase(
        rows(
            "customer_id household_id household_size household_sales",
            *[(1, 1, 3, 10), (2, 1, 3, 10), (3, 1, 3, 10), (4, 4, 1, 0), (5, 5, 1, 0)],
        ),
        sales("customer_id", (3,))
        | {
            "dim_customer": rows(
                "customer_id phone_number last_name address pincode",
                (1, "555-0101", None, None, None),
                (2, "(555) 0101", "Vale", "1 Elm Row", "7"),
                (3, "550101", " VALE", "1 elm row ", "7"),
                (4, "0000000", "Vale", "1 Elm Row", ""),
                (5, "0000000", "Vale", "1 Elm Row", ""),
            )
        },
    ),
}

AUDIT_CASES = {
    "remove_reloaded_rows": ReportCase(
        rows("source_file loaded_at", ("a", FEB), ("a", FEB), ("A", JAN)),
        sales("source_file loaded_at", ("a", JAN), ("a", FEB), ("a", FEB), ("A", JAN)),
    ),
    "late_arrival_report": ReportCase(
        rows(
            "lag_band sale_rows max_lag_days after_month_end",
            ("future", 1, -1, 0),
            ("0-2", 2, 2, 0),
            ("3-7", 2, 7, 0),
            ("8-30", 2, 30, 10),
            ("over_30", 1, 31, 10),
            ("undated", 1, None, 0),
        ),
        sales(
            "sales_date",
            *[(days_after("2024-01-16", -lag),) for lag in (-1, 0, 2, 3, 7, 8, 30, 31)],
            (None,),
        ),
    ),
    "missing_store_days": ReportCase(
        rows(
            "store_id first_day last_day missing_days",
            (10, "2024-12-26", "2024-12-27", 2),
            (10, "2024-12-30", "2024-12-31", 2),
            (20, "2023-01-01", "2024-12-31", 731),
        ),
        sales("sales_date", (JAN,), ("2024-12-28",), ("2024-12-29",), (None,))
        | {
            "dim_store": rows(
                "id store_opening_date",
                (10, "2024-12-26"),
                (20, None),
                (30, "2025-01-01"),
            )
        },
    ),
    "unmatched_sales": ReportCase(
        rows(
            "dimension missing_key sale_rows total_sales first_sale last_sale",
            ("customer", 10, 2, 3, JAN, FEB),
            ("store", None, 2, None, FEB, FEB),
        ),
        sales(
            "customer_id store_id sales_date total_cost",
            *[
                (1, 10, JAN, 1),
                (10, 10, JAN, 3),
                (10, None, FEB, None),
                (1, None, None, None),
            ],
        ),
    ),
    "mart_reconciliation": ReportCase(
        rows(
            "stored_rows mart_rows mart_total lost_to_customer lost_to_store lost_to_seller",
            (5, 2, 8, 1, 2, 4),
        ),
        sales(
            "customer_id store_id sales_person_id total_cost",
            *[
                (None, 9, 9, 1),
                (1, 9, 9, 2),
                (1, 10, None, 4),
                (1, 10, 100, 8),
                (1, 10, 100, None),
            ],
        ),
    ),
    "sales_rule_audit": ReportCase(
        rows(
            "sale_rows incomplete_rows wrong_totals non_positive future_dates too_early "
            "repeated_rows",
            (7, 1, 1, 1, 1, 1, 1),
        ),
        sales(
            "product_name additional_column sales_date quantity",
            *[
                ("x", None, JAN, 2),
                ("x", None, JAN, 2),
                (None, "x", JAN, 2),
                ("x", "", JAN, 0),
            ],
            *[("x", None, f"2024-01-{day}", 2) for day in (14, 16, 17)],
        )
        | {"dim_store": [{"id": 10, "store_opening_date": JAN}]},
    ),
    "unbacked_returns": ReportCase(
        rows("sales_date returned_units excess_units last_purchase", (MAR, 2, 2, JAN)),
        sales(
            "sales_date quantity", (JAN, 3), (FEB, -3), (MAR, -2), (APR, 5), (APR, -1)
        ),
    ),
    "store_day_anomalies": ReportCase(
        rows(
            "day_total usual_total usual_deviation direction",
            (3, 10, 1, "low"),
            (17, 10, 1, "high"),
        ),
        sales(
            "sales_date total_cost",
            *[
                (days_after(JAN, 7 * n), t)
                for n, t in enumerate([3, 9, 10, 10, 11, 11, 16, 17])
            ],
            *[
                (days_after(JAN, 7 * n + 1), t)
                for n, t in enumerate([1, 1, 1, 1, 1, 1, 900])
            ],
        ),
    ),
    "sales_column_profile": ReportCase(
        rows(
            "column_name row_count null_count distinct_count top_count",
            ("product_name", 5, 1, 3, 2),
            ("additional_column", 5, 5, 0, 0),
            *[
                (name, 5, 0, 1, 5)
                for name in set(schemas.DELIVERED_SALE_SCHEMA.names) - {"product_name"}
            ],
        ),
        sales("product_name", ("a",), ("a",), ("A",), ("",), (None,)),
    ),
    "preview_rows": ReportCase(
        rows(
            "position customer_id",
            (1, 2),
            (2, None),
            *[(pos, 1) for pos in range(3, 21)],
        ),
        sales("loaded_at customer_id", *[(JAN, 1)] * 25, (FEB, None), (FEB, 2)),
    ),
}

FILE_CASES = {
    "load_completeness": ReportCase(
        rows(
            "path valid_lines stored_rows finding",
            (path("whole"), 1, 1, "complete"),
            (path("half"), 2, 1, "partly_stored"),
            (path("new"), 1, 0, "not_stored"),
            (path("changed"), 1, 1, "differs"),
            (path("emptied"), 0, 1, "differs"),
            (path("bare"), 0, 0, "complete"),
        ),
        make_inbox_tables(
            whole=csv_file(csv_line()),
            half=csv_file(csv_line(), csv_line()),
            new=csv_file(csv_line()),
            changed=csv_file(csv_line(total_cost=11)),
            emptied=HEADER,
            bare=csv_file("cut off"),
            rejected="price",
        )
        | sales(
            "source_file loaded_at",
            *[
                (path(name), FEB)
                for name in ("whole", "half", "changed", "emptied", "rejected")
            ],
            (path("whole"), JAN),
        ),
    ),
    "pending_files": ReportCase(
        rows(
            "path reason queue_position",
            (path("B"), "retry", 1),
            (path("a"), "new", 2),
            (path("c"), "retry", 3),
        ),
        make_inbox_tables(a=HEADER, B=HEADER, c=HEADER, done=HEADER, rejected="price")
        | ledger(
            "file_location status",
            *[("a.csv", "I"), (path("B"), "i"), (path("c"), "I"), (path("c"), None)],
            (path("done"), "I"),
        ),
    ),
    "ledger_unfinished": ReportCase(
        rows("file_name attempts first_started last_started", ("a.csv", 3, JAN, MAR)),
        make_inbox_tables(a="", done="")
        | ledger(
            "file_location status created_date",
            *[(path("a"), "A", MAR), (path("a"), "I", APR), (path("a"), "A", JAN)],
            *[(path("a"), "A", None), (path("gone"), "A", JAN)],
            *[(path("done"), "A", JAN), (path("done"), "I", JAN)],
        ),
    ),
    "ledger_daily_monitor": ReportCase(
        rows(
            "run_date runs registered finished other_events retries median_seconds p95_seconds",
            (JAN, 1, 1, 4, 0, 0, 1, 9),
            (None, 0, 3, 0, 2, 1, None, None),
        ),
        ledger(
            "file_location status created_date updated_date",
            ("a", "A", JAN, None),
            *[
                ("a", "I", JAN, end)
                for end in (f"{JAN} 00:00:01.9", f"{JAN} 00:00:09", None)
            ],
            ("a", "I", JAN, "2024-01-14"),
            *[("a", status, None, None) for status in ("A", "i", None)],
            *[(None, "A", None, None)] * 2,
        ),
    ),
    "ledger_fact_reconciliation": ReportCase(
        rows(
            "path stored_rows loads finding",
            ("a", 1, 1, "not_in_ledger"),
            ("b", 0, 0, "unfinished"),
            ("c", 0, 0, "no_rows"),
            ("d", 2, 2, "loaded_again"),
            ("e", 2, 1, "ok"),
        ),
        ledger(
            "file_location status",
            ("b", None),
            ("c", "I"),
            ("d", "I"),
            ("e", "I"),
            (None, "I"),
        )
        | sales(
            "source_file loaded_at",
            ("a", JAN),
            ("d", JAN),
            ("d", FEB),
            ("e", JAN),
            ("e", JAN),
        ),
    ),
}

CASES = (
    TREND_CASES
    | PRODUCT_CASES
    | SELLER_CASES
    | CUSTOMER_CASES
    | AUDIT_CASES
    | FILE_CASES
)


def make_case_runner(name):
    def run_case(spark, base_dir):
        return PLANS[name](
            spark, write_dataset(base_dir / name, **DEFAULT_TABLES | CASES[name].tables)
        )

    return run_case


class TestWorkedExamples:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcome(request, spark, tmp_path_factory):
        plans = {name: make_case_runner(name) for name in CASES}
        with running_plans(
            request, spark, tmp_path_factory.mktemp("cases"), plans
        ) as get_result:
            yield get_result

    @pytest.mark.parametrize("name", CASES)
    def test_report_returns_expected_rows(self, outcome, name):
        expected = CASES[name].expected
        actual = outcome(name)[0].select(list(expected[0]))
        assert_same_rows(
            actual, arrow_table(from_arrow_schema(actual.schema), expected)
        )
