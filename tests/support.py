"""Test helpers for building inputs, reading outputs and comparing results."""

import json
import math
import shutil
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from dataclasses import replace
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from keepline import crosscheck
from keepline.models.training import Recipe
from keepline.sources.schemas import BUSINESS_TABLE_NAMES

TABLES = (
    *BUSINESS_TABLE_NAMES,
    "subscribers_csv",
    "model_scores",
    "model_features",
    "model_trees",
    "assistant_requests",
    "sql_submissions",
)


class SourceFolder:
    """A copy of a source folder that tests can modify."""

    def __init__(self, original: str, folder: Path):
        folder.mkdir(parents=True)
        self.original = original
        self.folder = str(folder)
        for table in TABLES:
            shutil.copyfile(f"{original}/{table}.parquet", self.path(table))

    def path(self, table: str) -> Path:
        return Path(self.folder, f"{table}.parquet")

    def table(self, table: str) -> pa.Table:
        return pq.read_table(self.path(table))

    def rows(self, table: str) -> list[dict]:
        return self.table(table).to_pylist()

    def replace(self, table: str, rows: Iterable[dict] | pa.Table) -> None:
        """Overwrite the table with ``rows``. Dict rows use the original schema, with missing columns set to null."""
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(
                list(rows), pq.read_schema(f"{self.original}/{table}.parquet")
            )
        pq.write_table(rows, self.path(table))

    def drop_column(self, table: str, column: str) -> None:
        self.replace(table, self.table(table).drop_columns([column]))

    def drop_table(self, table: str) -> None:
        self.path(table).unlink()


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def stated_result(name: str, folder: str) -> pa.Table:
    """Run the reference SQL statement ``name`` in DuckDB against the tables in ``folder``."""
    return run_duckdb_query(crosscheck.load_statement(name), folder)


def run_duckdb_query(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles to 9 digits."""
    actual = result.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_close, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"


def _sorted_rows(table: pa.Table) -> Iterator[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return zip(*(column.to_pylist() for column in sorted_table.columns))


def _values_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect the rows of ``df`` into a dict keyed by ``key_cols``, asserting that the keys are unique."""
    rows = df.collect()
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def read_report(folder: Path, **options: object) -> pd.DataFrame:
    return pd.concat(
        [pd.read_csv(part, **options) for part in sorted(folder.rglob("*.csv"))],
        ignore_index=True,
    )


def read_json(path: Path) -> dict:
    return json.loads(path.read_text(encoding="utf-8"))


def read_all_text(folder: Path) -> str:
    return "\n".join(
        path.read_text(errors="ignore") for path in folder.rglob("*") if path.is_file()
    )


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC-AUC by brute force over all positive-negative pairs."""
    is_positive = np.asarray(labels) == 1
    scores = np.asarray(scores, dtype=float)
    return float(
        (
            np.sign(scores[is_positive][:, None] - scores[~is_positive][None, :]).mean()
            + 1
        )
        / 2
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def make_small_recipe(config: Recipe, **overrides: object) -> Recipe:
    """Copy ``config`` with learner overrides (e.g. fewer trees), for tests of the pipeline, not model quality."""
    return replace(config, learner=replace(config.learner, **overrides))
