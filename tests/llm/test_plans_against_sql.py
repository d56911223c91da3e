"""Check each corpus plan that has a SQL equivalent against the DuckDB result."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_ROWS, PASSAGE, mutate_text, random_text
from tests.support import assert_same_rows
from tests.test_plans_against_sql import running_plans
from tillbook.llm import plans, plans_sql

PLAN_NAMES = (
    "near_duplicate_groups",
    "archived_pages",
    "benchmark_contamination",
    "repeated_passages",
)
PLANS = {name: getattr(plans, name) for name in PLAN_NAMES}


def assert_matches_statement(rows, plan_name, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            rows, connection.sql(getattr(plans_sql, plan_name.upper())).to_arrow_table()
        )


def write_edge_case_tables(output_dir):
    # These texts are synthetic test data.
    original = random_text(1, 300)
    near_duplicates = [
        original,
        original,
        original.upper(),
        *[mutate_text(original, n, n) for n in range(1, 12)],
    ]
    texts = [
        *[text for _, text in EDGE_CASE_ROWS],
        *near_duplicates,
        "la " * 90,
        f"{random_text(2, 50)}, {PASSAGE}!",
    ]
    items = [PASSAGE.upper(), "p3 P4", "one", "", None, original[200:400]]
    ids = range(len(texts))
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {
            "page_id": ids,
            "url": [f"https://example.org/{n}" for n in ids],
            "html": texts,
        },
        "benchmark": {"item_id": range(8, 8 + len(items)), "text": items},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


class TestPlans:
    @pytest.fixture(scope="class", params=["sample", "odd"])
    @staticmethod
    def data_dir(request, medium_dir, tmp_path_factory):
        if request.param == "sample":
            return medium_dir
        return write_edge_case_tables(tmp_path_factory.mktemp("corpus"))

    @pytest.fixture(scope="class")
    @staticmethod
    def outcome(request, spark, data_dir):
        with running_plans(request, spark, data_dir, PLANS) as get_result:
            yield get_result

    @pytest.mark.parametrize("name", PLAN_NAMES)
    def test_rows(self, outcome, data_dir, name):
        assert_matches_statement(outcome(name)[0], name, data_dir)
