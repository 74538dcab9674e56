"""Helpers for building inputs and comparing results."""

import json
import re
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from addonkeys.runtime.sizes import ROWS_PER_BUCKET_SETTING
from addonkeys.sources.tables import COLUMNS

# Force the large-data code paths on small tables: disable broadcast joins and salt hot keys.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_BUCKET_SETTING: "8",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(**offset):
    """Return the timestamp at the given offset from 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(**offset)


def arrow_table(columns, records):
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, record, strict=True)) for record in records], schema
    )


def frame(spark, records, **columns):
    """Create a DataFrame from tuples, with column names and types given as keyword arguments."""
    return spark.createDataFrame(arrow_table(columns, records))


def table(spark, name, records):
    """Create a DataFrame from tuples using the schema of the named input table."""
    return frame(spark, records, **COLUMNS[name])


def write_tables(data_dir, **tables):
    """Append one Parquet file to each given table and return the data directory."""
    for name, records in tables.items():
        path = Path(data_dir, f"{name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(COLUMNS[name], records), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_tuples(result):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    return list(zip(*[column.to_pylist() for column in as_arrow(result).columns]))


def as_multiset(result):
    """Count each distinct row of a DataFrame, Arrow table or list for order-insensitive comparison."""
    return Counter(result if isinstance(result, list) else collect_tuples(result))


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result, query, data_dir):
    """Assert that the result has the same columns and rows as the query, ignoring row order.

    A floating-point column is expected to come last and is compared with a relative tolerance of 1e-9.
    """
    actual = as_arrow(result)
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    if not pa.types.is_floating(actual.schema.types[-1]):
        assert as_multiset(actual) == as_multiset(expected)
        return
    assert actual.num_rows == expected.num_rows
    values, expected_values = (
        {row[:-1]: row[-1] for row in collect_tuples(side)}
        for side in (actual, expected)
    )
    assert values == pytest.approx(expected_values, rel=1e-9, abs=0)


def read_exported_text(path):
    """Concatenate the part files of an export in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(path).glob("part-*"))
    )


def report(out_dir):
    return json.loads(Path(out_dir, "report.json").read_text())


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_shuffle_rows(df):
    """Return the largest row count of any shuffle stage in an already executed DataFrame."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return max(
        float(n) for n in re.findall(r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", plan)
    )


@contextmanager
def rows_moved(spark):
    """Yield a Counter of row metrics for the Spark jobs run inside the block.

    It is populated on exit with shuffle write records (``shuffled``) and output records (``wrote``).
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    row_counts = Counter()
    sc.addJobTag(tag)
    try:
        yield row_counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Spark evicts skipped stages from the status store first; they wrote no rows, so they can be ignored.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    for stage in map(jvm_sc.statusStore().lastStageAttempt, stage_ids):
        row_counts.update(
            shuffled=stage.shuffleWriteRecords(), wrote=stage.outputRecords()
        )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
