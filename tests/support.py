"""Test helpers for building small tables and comparing results with DuckDB."""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampType,
)

from tillbook import schemas
from tillbook.operators.protect import Cipher
from tillbook.sources.dataset import TABLE_SCHEMAS

# Disable broadcast joins and partition coalescing so small inputs get large-data query plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Dummy secrets for tests only.
EXAMPLE_CIPHER = Cipher("example-passphrase", "example-salt", "0123456789abcdef")
HEADER = ",".join(schemas.DELIVERED_SALE_SCHEMA.names)
DEFAULT_SALE = {
    "customer_id": 1,
    "store_id": 10,
    "product_name": "tea",
    "sales_date": "2024-01-15",
    "sales_person_id": 100,
    "price": 5,
    "quantity": 2,
    "total_cost": 10,
    "source_file": "sales_data/a.csv",
    "loaded_at": "2024-01-16 02:00",
}


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def csv_line(**overrides: object) -> str:
    sale = {**DEFAULT_SALE, **overrides}
    return ",".join(str(sale[name]) for name in schemas.DELIVERED_SALE_SCHEMA.names)


def csv_file(*lines: str) -> str:
    return "".join(f"{line}\n" for line in (HEADER, *lines))


def arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, filling omitted columns with null and coercing dates, timestamps and decimals."""
    typed_rows = [
        {field.name: _coerce_value(row.get(field.name), field) for field in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_sales_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build a sales DataFrame with one row per mapping of overrides to ``DEFAULT_SALE``."""
    return make_df(
        spark,
        schemas.STORED_SALE_SCHEMA,
        [{**DEFAULT_SALE, **override} for override in overrides],
    )


def collect_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = result.select(*(columns or result.columns)).toArrow()
    return sort_rows(_to_tuples(table))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def plan_of(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def get_final_plan(result: DataFrame) -> str:
    """Run a query and return its physical plan, omitting initial AQE plans for it and its subqueries."""
    result.collect()
    lines, skipped_depth = [], None
    for line in plan_of(result).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if skipped_depth is None or depth < skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else None
            lines.append(line)
    return "\n".join(lines)


def get_shuffle_inputs(result: DataFrame) -> list[str]:
    """Return the input columns of each shuffle in the plan, as formatted by ``explain``."""
    plan = result._sc._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    return re.findall(r"\) Exchange\nInput (.*)", plan)


def write_dataset(directory: Path, **tables: Iterable[Mapping]) -> str:
    directory.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    for key, content in files.items():
        (directory / key).parent.mkdir(parents=True, exist_ok=True)
        (directory / key).write_bytes(content.encode())
    return str(directory)


def read_files(directory: Path | str) -> dict[str, str]:
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {
        str(path.relative_to(directory)): path.read_bytes().decode() for path in files
    }


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql(data_dir: str, sql: str, **views: DataFrame) -> list[tuple]:
    """Query a dataset in DuckDB, registering each DataFrame in ``views`` under its keyword name."""
    with duckdb_over(data_dir) as connection:
        for name, result in views.items():
            connection.register(name, result.toArrow())
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    with duckdb_over(data_dir) as connection:
        assert_same_rows(actual, connection.sql(sql).to_arrow_table())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Only floats get a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]

    def approx_if_float(value: object) -> object:
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    expected_rows = [
        tuple(map(approx_if_float, row))
        for row in sorted(_to_tuples(expected), key=_sort_key)
    ]
    assert sorted(_to_tuples(actual), key=_sort_key) == expected_rows


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _coerce_value(value: object, field: StructField) -> object:
    if value is not None and isinstance(field.dataType, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(field.dataType, DateType):
        return date.fromisoformat(value)
    if isinstance(value, str) and isinstance(field.dataType, TimestampType):
        return utc_datetime(value)
    return value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def _sort_key(row: tuple) -> list[tuple]:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(0, "", 0) if v is None else (1, type(v).__name__, v) for v in floats_last]
