"""Text-based rules for SQL statements written by users or a language model. Nothing here executes them.

Each step is a separate column, so it is computed once per row however many rules read it. The patterns run in
linear time without growing the stack, so statements of any length are validated in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    rtrim,
    when,
)

from keepline.functions.privacy import (
    PASSED,
    SENSITIVE_NAME_PARTS,
    SENSITIVE_EXACT_NAMES,
)
from keepline.functions.text import (
    IGNORE_CASE,
    SPACE,
    WORD_END,
    WORD_START,
    any_of_pattern,
    any_word_pattern,
    extract_first_group,
    keyword_pattern,
    matches,
    trimmed,
)
from keepline.settings import ROW_LIMIT
from keepline.sources.schemas import BUSINESS_TABLE_NAMES

# Keywords for writes, administration or access outside the database, and the database's metadata schemas.
PROHIBITED_KEYWORDS = (
    "INSERT UPDATE DELETE DROP ALTER CREATE TRUNCATE REPLACE RENAME GRANT REVOKE "
    "CALL EXECUTE EXEC LOAD OUTFILE DUMPFILE SET USE LOCK UNLOCK"
).split()
SYSTEM_SCHEMAS = ("mysql", "sys", "information_schema", "performance_schema")

STATEMENT_REJECTION_REASONS = {
    "empty": "The statement is empty.",
    "multiple_statements": "Only one statement may be sent at a time.",
    "comment": "A statement may not contain comments.",
    "undetermined": "The statement does not begin with a keyword.",
    "not_select": "Only queries that read data may run.",
    "prohibited_keyword": "The statement contains a keyword that can change data or settings.",
    "system_schema": "System schemas may not be read.",
    "select_star": "Columns have to be named; SELECT * could expose personal data.",
    "alias_star": "Columns have to be named; table.* could expose personal data.",
    "sensitive_column": "The statement names a personal or confidential column.",
    "unapproved_table": "The statement reads a table that is not approved.",
}

_CODE_FENCE = "```"
_IDENTIFIER = r"[a-z_]\w*+"

# Patterns a statement must not match once its string literals are blanked, in evaluation order.
# In these patterns \w and \W are ASCII-only.
_VIOLATION_PATTERNS = {
    "undetermined": r"\A(?-u:(?![a-z]))",
    "not_select": r"\A(?-u:(?!(?:select|with)(?![a-z])))",
    "prohibited_keyword": any_word_pattern(*PROHIBITED_KEYWORDS),
    "system_schema": rf"{any_word_pattern(*SYSTEM_SCHEMAS)}{SPACE}*+\.",
    "select_star": rf"{keyword_pattern('select')}{SPACE}++(?:distinct{SPACE}++)?\*",
    "alias_star": rf"(?:\W|\A)(?={_IDENTIFIER}{SPACE}*+\.{SPACE}*+\*){WORD_START}",
    "sensitive_column": rf"\W{any_of_pattern(*SENSITIVE_NAME_PARTS, *SENSITIVE_EXACT_NAMES)}(?!\w)",
    "unapproved_table": (
        rf"{any_of_pattern(keyword_pattern('from'), keyword_pattern('join'))}{SPACE}++`?+(?!{any_of_pattern(*BUSINESS_TABLE_NAMES)}(?!\w)){_IDENTIFIER}"
    ),
}


def extract_statement(response: Column) -> Column:
    """Extract the SQL from a model's free-text response, stripping code fences, a label and text before SELECT."""
    sql_block = extract_first_group(
        response, f"(?s){IGNORE_CASE}{_CODE_FENCE}sql(.*?){_CODE_FENCE}"
    )
    code_block = extract_first_group(response, f"(?s){_CODE_FENCE}(.*?){_CODE_FENCE}")
    body = trimmed(coalesce(sql_block, code_block, response))
    unlabelled = regexp_replace(
        body, rf"{IGNORE_CASE}\A(?:sql query|sql|query){SPACE}*+:", ""
    )
    statement = regexp_replace(
        unlabelled,
        rf"(?s){IGNORE_CASE}\A.*?(?={keyword_pattern('select')}{WORD_END})",
        "",
    )
    return trimmed(replace(statement, lit(_CODE_FENCE)))


def with_guard_verdict(df: DataFrame, statement: Column, output_col: str) -> DataFrame:
    """Add ``output_col`` with the first ``STATEMENT_REJECTION_REASONS`` key that applies, or ``passed``.

    The rules match text without parsing it, so they miss a table after a comma and reject references to a common
    table expression. Any code that executes statements must therefore sandbox them as well.
    """
    text = col("_text")
    body = col("_body")
    masked_sql = col("_bare")
    verdict = (
        when(text.isNull() | (text == ""), "empty")
        .when(body.contains(";"), "multiple_statements")
        .when(
            body.contains("--") | body.contains("/*") | body.contains("*/"), "comment"
        )
    )
    for violation, pattern in _VIOLATION_PATTERNS.items():
        verdict = verdict.when(matches(masked_sql, pattern), violation)
    return (
        df.withColumn("_text", trimmed(statement))
        .withColumn(
            "_body",
            when(text.endswith(";"), left(text, length(text) - 1)).otherwise(text),
        )
        .withColumn(
            "_bare",
            regexp_replace(regexp_replace(body, "'[^']*+'", "''"), '"[^"]*+"', '""'),
        )
        .withColumn(output_col, verdict.otherwise(PASSED))
        .drop("_text", "_body", "_bare")
    )


def with_row_limit(
    df: DataFrame, statement: Column, max_rows: int = ROW_LIMIT
) -> DataFrame:
    """Add ``limited_sql``, which ends in a LIMIT of at most ``max_rows``, and the ``action`` taken.

    An existing trailing LIMIT is ``kept`` or ``clamped``; otherwise one is ``appended``.
    """
    if max_rows <= 0:
        raise ValueError("max_rows must be positive")
    limit_pattern = rf"{IGNORE_CASE}{keyword_pattern('limit')}{SPACE}++([0-9]++)\z"
    body = col("_body")
    requested_limit = col("_asked")
    action = col("action")
    limited_sql = (
        when(action == "kept", body)
        .when(
            action == "clamped",
            regexp_replace(body, limit_pattern, f"LIMIT {max_rows}"),
        )
        .otherwise(concat(body, lit(f"\nLIMIT {max_rows}")))
    )
    return (
        df.withColumn("_body", trimmed(rtrim(trimmed(statement), lit(";"))))
        .withColumn("_asked", extract_first_group(body, limit_pattern).cast("double"))
        .withColumn(
            "action",
            when(requested_limit <= max_rows, "kept")
            .when(requested_limit > max_rows, "clamped")
            .otherwise("appended"),
        )
        .withColumn("limited_sql", concat(limited_sql, lit(";")))
        .drop("_body", "_asked")
    )
