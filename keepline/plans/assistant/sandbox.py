"""Sandboxed Spark sessions that restrict SQL to read-only queries on the approved tables."""

import threading
from collections.abc import Iterator
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from keepline.errors import KeeplineError
from keepline.operators.cleaning import normalize_text_columns, with_numeric_flags
from keepline.operators.statements import STATEMENT_REJECTION_REASONS
from keepline.plans.assistant.safe_schema import find_sensitive_columns
from keepline.session import child_session
from keepline.sources.schemas import BUSINESS_TABLES
from keepline.sources.tables import read_table
from keepline.sources.workspace import make_unique_path

_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}

# Allowlist of parsed logical plan nodes that have no side effects.
_READ_ONLY_PLAN_NODES = frozenset("""
    Aggregate Distinct Except Filter Generate GlobalLimit Intersect Join LateralJoin LocalLimit Offset
    OneRowRelation Pivot Project Sample Sort SubqueryAlias Union Unpivot UnresolvedHaving UnresolvedRelation
    UnresolvedSubqueryColumnAliases UnresolvedWith WithWindowDefinition
    """.split())

# Built-in functions that call arbitrary Java methods.
_REFLECTIVE_FUNCTIONS = ("reflect", "try_reflect", "java_method")

# A non-equi join compares every pair of rows, so one side must be known to have at most this many rows.
MAX_NON_EQUI_JOIN_ROWS = 1_000
NON_EQUI_JOIN_MESSAGE = "Large tables may be joined only on equal columns; instead of NOT IN, use NOT EXISTS."


class RefusedStatementError(KeeplineError):
    """Raised when a statement is not read-only, references an unapproved table or needs a large non-equi join."""


class Sandbox:
    """Exposes the approved tables as deduplicated views with normalized text and no sensitive columns.

    Each table is cleaned once, on first use, and materialized in the shared directory. Each statement's filters and
    column selection are then pushed down to a Parquet scan.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = spark
        self._source_dir = source_dir
        self._unopened = {spec.name: spec for spec in BUSINESS_TABLES}
        self._opening = {name: threading.Lock() for name in self._unopened}

        self._with_booleans, self._with_numbers = (
            child_session(spark, _SETTINGS) for _ in range(2)
        )
        for session in (self._with_booleans, self._with_numbers):
            state = session._jsparkSession.sessionState()
            self._parser = state.sqlParser()
            for name in _REFLECTIVE_FUNCTIONS:
                state.functionRegistry().dropFunction(
                    self._parser.parseFunctionIdentifier(name)
                )

    def query(self, statement: str) -> DataFrame:
        """Return the result of ``statement``, validating its plan first because Spark executes commands eagerly."""
        referenced_tables = set()
        for node in _steps(self._parser.parsePlan(statement)):
            if node.nodeName() not in _READ_ONLY_PLAN_NODES:
                raise RefusedStatementError(STATEMENT_REJECTION_REASONS["not_select"])
            if node.nodeName() == "UnresolvedRelation":
                referenced_tables.add(node.tableName().lower())
        if not referenced_tables <= self._opening.keys():
            raise RefusedStatementError(STATEMENT_REJECTION_REASONS["unapproved_table"])
        for table_name in referenced_tables:
            self._open(table_name)
        try:
            result_df = self._with_booleans.sql(statement)
        except AnalysisException:
            result_df = self._with_numbers.sql(statement)
        if any(
            map(
                self._compares_all_pairs,
                _steps(result_df._jdf.queryExecution().optimizedPlan()),
            )
        ):
            raise RefusedStatementError(NON_EQUI_JOIN_MESSAGE)
        return result_df

    def _compares_all_pairs(self, node: Any) -> bool:
        key_extractor = (
            self._spark._jvm.org.apache.spark.sql.catalyst.planning.ExtractEquiJoinKeys
        )
        if node.nodeName() != "Join" or key_extractor.unapply(node).isDefined():
            return False
        row_bounds = (side.maxRows() for side in (node.left(), node.right()))
        return not any(
            bound.isDefined() and bound.get() <= MAX_NON_EQUI_JOIN_ROWS
            for bound in row_bounds
        )

    def _open(self, table_name: str) -> None:
        with self._opening[table_name]:
            if table_name not in self._unopened:
                return
            cleaned_df = normalize_text_columns(
                read_table(self._spark, self._source_dir, table_name).distinct()
            )
            snapshot_path = make_unique_path(self._spark, f"approved-{table_name}")
            cleaned_df.drop(
                *find_sensitive_columns(self._spark, cleaned_df.columns)
            ).write.parquet(snapshot_path)

            boolean_df, numeric_df = (
                session.read.parquet(snapshot_path)
                for session in (self._with_booleans, self._with_numbers)
            )
            # Limiting a small table to its own row count gives the optimizer an upper bound on its size.
            row_count = None if self._unopened[table_name].grows else boolean_df.count()
            for view_df in (boolean_df, with_numeric_flags(numeric_df)):
                (
                    view_df if row_count is None else view_df.limit(row_count)
                ).createOrReplaceTempView(table_name)
            del self._unopened[table_name]


def _steps(plan: Any) -> Iterator[Any]:
    """Yield every node of a logical plan, including those in subqueries and CTEs."""
    yield plan
    for children in (plan.children(), plan.innerChildren()):
        for index in range(children.size()):
            yield from _steps(children.apply(index))
