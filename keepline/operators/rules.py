"""Data-quality rules, evaluated together in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    count_if,
    format_string,
    inline,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)


class Severity(StrEnum):
    CRITICAL = "CRITICAL"
    HIGH = "HIGH"
    MEDIUM = "MEDIUM"


@dataclass(frozen=True)
class Rule:
    """A named data-quality check.

    ``affected`` is an aggregate that counts violations, and ``subject`` describes what is counted.
    ``offenders`` is an optional aggregate that lists the names of the failing items.
    """

    name: str
    severity: Severity
    affected: Column
    subject: str
    offenders: Column | None = None

    @classmethod
    def on_rows(
        cls, name: str, severity: Severity, is_violation: Column, subject: str
    ) -> Self:
        """Create a rule that counts the rows where ``is_violation`` is true; null is not a violation."""
        return cls(name, severity, count_if(is_violation), subject)


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule: ``check_name``, ``severity``, ``status``, ``affected`` and a readable ``detail``."""
    result_structs = [
        struct(
            lit(rule.name).alias("check_name"),
            lit(rule.severity.value).alias("severity"),
            zeroifnull(rule.affected).cast("long").alias("affected"),
            lit(rule.subject).alias("subject"),
            (
                lit("") if rule.offenders is None else array_join(rule.offenders, ", ")
            ).alias("offenders"),
        )
        for rule in rules
    ]
    count_message = format_string("%d %s", "affected", "subject")
    return (
        df.agg(array(*result_structs).alias("outcomes"))
        .select(inline("outcomes"))
        .select(
            "check_name",
            "severity",
            when(col("affected") == 0, "PASS").otherwise("REVIEW").alias("status"),
            "affected",
            concat_ws(": ", count_message, nullif("offenders", lit(""))).alias(
                "detail"
            ),
        )
    )
