"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billsift import schema, settings

TABLE_SCHEMAS = {
    "invoices": schema.EXPORT_SCHEMA,
    "export_lines": schema.EXPORT_LINE_SCHEMA,
    "invoice_updates": schema.UPDATE_SCHEMA,
    "invoice_store": schema.INVOICE_SCHEMA,
    "invoice_messages": schema.MESSAGE_LOG_SCHEMA,
}
HEADER = ",".join(schema.FIELDS)

# Disable broadcast joins and partition coalescing, and treat keys with a few dozen rows as skewed.
LARGE_DATA_CONF = {
    settings.BROADCAST_BYTES: "0",
    settings.GROUP_ROWS: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NON_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.legacy.timeParserPolicy": "LEGACY",
}


def invoice(number=None, vendor=None, total=None, status=None, **overrides):
    """Build an invoice dict with unspecified fields set to null."""
    fields = {schema.INVOICE_NUMBER: number, schema.VENDOR: vendor, schema.TOTAL: total}
    return dict.fromkeys(schema.FIELDS) | fields | {schema.STATUS: status} | overrides


def timestamp_at_hour(number):
    """Return the timestamp `number` hours after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=number)


def update(update_id, change_hour, arrival_hour, *fields, **overrides):
    """Build an invoice update with change and arrival times at the given hour offsets."""
    metadata = {
        "update_id": update_id,
        "changed_at": timestamp_at_hour(change_hour),
        "arrived_at": timestamp_at_hour(arrival_hour),
    }
    return metadata | invoice(*fields, **overrides)


def payload_of(row):
    """Serialise an invoice as a message payload."""
    entries = (
        f"{name}={'null' if row[name] is None else row[name]}" for name in schema.FIELDS
    )
    return f"Invoice({', '.join(entries)})"


def csv_line(row, columns=schema.FIELDS):
    """Format an invoice as a CSV line."""
    fields = (row.get(name.lower()) or "" for name in columns)
    return ",".join(
        '"' + f.replace('"', '\\"') + '"' if set(f) & set(',"') else f for f in fields
    )


def table(spark, rows, columns=schema.EXPORT_SCHEMA):
    """Create a DataFrame from dicts or tuples."""
    columns = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    return spark.createDataFrame(_to_arrow_table(rows, columns), columns)


def write_rows(path, rows, columns):
    """Write rows to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, columns), path)


def write_tables(data_dir, **rows):
    """Write each table to `data_dir` as three Parquet files. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        for part in range(3):
            path = Path(data_dir, f"{name}.parquet", f"{part}.parquet")
            write_rows(path, rows.get(name, [])[part::3], columns)
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(Path(data_dir, f"{name}.parquet")))
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result):
    """Collect a DataFrame, Arrow table or list into deterministically sorted tuples."""
    result = result.toArrow() if hasattr(result, "toArrow") else result
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(map(_approx_equal, left, right)), (
            left,
            right,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(result, sql, data_dir):
    """Assert that a DataFrame or Arrow table matches the query's column names, types and rows."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(actual, expected)


def connected_components(nodes, edges):
    """Map each node to its connected component using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def rows_read(spark, action):
    """Run `action` and return the number of rows its tasks read from files."""
    return sum_stage_metric(spark, action, "inputRecords")


def sum_stage_metric(spark, action, metric):
    """Run `action` and sum a Spark metric across its stages."""
    sc = spark.sparkContext._jsc.sc()

    def iter_stages():
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return (
            sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )

    baseline_stage_id = iter_stages().next().stageId()
    action()
    stages_newest_first, total = iter_stages(), 0
    while (stage := stages_newest_first.next()).stageId() > baseline_stage_id:
        total += getattr(stage, metric)()
    return total


@contextmanager
def session_settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(rows, columns):
    records = [
        row if isinstance(row, dict) else dict(zip(columns.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(columns))


def _sort_key(row):
    exact_key = [
        (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
    ]
    return exact_key, [v for v in row if isinstance(v, float)]


def _approx_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return found == wanted
