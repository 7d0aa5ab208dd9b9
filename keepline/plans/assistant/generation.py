"""SQL generation for data questions using a language model."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from keepline.functions import routing
from keepline.functions.privacy import PASSED
from keepline.operators.audit import with_route
from keepline.operators.joins import join_lookup
from keepline.operators.statements import (
    extract_statement,
    with_guard_verdict,
    with_row_limit,
)
from keepline.settings import ROW_LIMIT
from keepline.sources import files
from keepline.sources.tables import read_table
from keepline.sources.workspace import checkpoint

# Takes prompts and returns one response for each. It is sent to the executors, so it must be picklable.
type LanguageModel = Callable[[Sequence[str]], Sequence[str | None]]

PROMPTS_PER_CALL = 32

_INSTRUCTIONS = f"""Answer the question at the end with one Spark SQL SELECT statement and nothing else.
Name every column, use only the tables and columns below, and ask for {ROW_LIMIT} rows at most.
Churn means subscribers.churn_flag_30d and ARPU means subscribers.arpu_last_month_inr, unless the question is
about the company's monthly figures, which are in circle_monthly_kpi. A circle is a service region."""


def build_prompt_preamble(spark: SparkSession, schema_dir: str) -> str:
    """Build the prompt text that precedes each question: the instructions and the published safe schema."""
    safe_schema = files.read_json(
        spark, files.join_path(schema_dir, "safe_schema.json")
    )
    table_defs = []
    for name, table in safe_schema["tables"].items():
        table_defs.append(
            f"{name}({', '.join('{name} {type}'.format_map(column) for column in table['safe_columns'])})"
        )
    return "\n".join([_INSTRUCTIONS, "", *table_defs, "", "Question: "])


def generate_sql_for_questions(
    spark: SparkSession, source_dir: str, schema_dir: str, language_model: LanguageModel
) -> DataFrame:
    """Generate one read-only SQL statement for each allowed data question using ``language_model``.

    No model ships with the library. The caller's model receives the schema that ``publish_safe_schema`` wrote to
    ``schema_dir``, is prompted once per distinct question, and never sees a refused question. ``sql_text`` is the
    row-limited statement if the guard's ``verdict`` is ``passed``, and null otherwise.
    """
    requests_df = with_route(
        read_table(spark, source_dir, "assistant_requests")
    ).filter(col("route") == routing.DATA)
    questions_df = requests_df.select("request_id", "question").distinct()
    responses_df = _query_language_model(
        questions_df.select("question").distinct(),
        build_prompt_preamble(spark, schema_dir),
        language_model,
    )

    statement = col("statement")
    extracted_df = responses_df.select(
        "question", extract_statement(col("llm_response")).alias("statement")
    )
    checked_df = with_row_limit(
        with_guard_verdict(extracted_df, statement, "verdict"), statement
    )
    sql_text = when(col("verdict") == PASSED, col("limited_sql")).alias("sql_text")
    generated_sql_df = checkpoint(checked_df.select("question", "verdict", sql_text))
    return join_lookup(
        questions_df, generated_sql_df, ["question"], spread_by="request_id"
    ).drop("question")


def _query_language_model(
    questions_df: DataFrame, preamble: str, language_model: LanguageModel
) -> DataFrame:
    def generate_responses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PROMPTS_PER_CALL):
                chunk = batch.slice(start, PROMPTS_PER_CALL)
                responses = language_model(
                    [preamble + question for question in chunk["question"].to_pylist()]
                )
                yield chunk.append_column(
                    "llm_response", pa.array(responses, pa.string())
                )

    # Model calls are slow and their input is tiny, so partition by core count rather than data size.
    repartitioned_df = questions_df.repartition(
        questions_df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(
        generate_responses, "question string, llm_response string"
    )
