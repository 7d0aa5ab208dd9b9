"""Tests for the assistant's SQL guard, query service, audit log and answers.

All questions, statements and model replies in this file are synthetic.
"""

import json
from datetime import UTC, datetime

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from keepline.errors import DataCheckError, MissingInputError
from keepline.operators.frames import create_literal_df
from keepline.operators.statements import with_guard_verdict, with_row_limit
from keepline.plans import assistant
from keepline.plans.assistant.generation import generate_sql_for_questions
from keepline.plans.assistant.query_service import QueryService, Status
from keepline.plans.assistant.sandbox import NON_EQUI_JOIN_MESSAGE, Sandbox
from tests.awkward import LONG_LITERAL, STATEMENTS
from tests.support import (
    read_all_text,
    collect_by_key,
    get_query_plan,
    read_json,
    read_report,
    stated_result,
)

SAFE_QUESTION = "How are the circles doing?"


def make_requests(
    *questions: str, reply: str = "SELECT zone FROM subscribers"
) -> list[dict]:
    defaults = {"requested_at": datetime(2026, 9, 1, tzinfo=UTC), "llm_response": reply}
    return [
        defaults | {"request_id": index, "question": question}
        for index, question in enumerate(questions)
    ]


@pytest.fixture(scope="module")
def service(spark, tiny) -> QueryService:
    return QueryService(spark, tiny)


def test_guard_reports_first_violated_rule(spark):
    expected = {
        " ": "empty",
        "SELECT 1; DROP TABLE subscribers -- now": "multiple_statements",
        "DROP /* all */ TABLE subscribers": "comment",
        "(SELECT 1)": "undetermined",
        "DELETE FROM subscribers": "not_select",
        "SELECT * INTO OUTFILE 'x' FROM mysql.user": "prohibited_keyword",
        "SELECT * FROM mysql.user": "system_schema",
        "SELECT * FROM payroll": "select_star",
        "SELECT s.*, email FROM subscribers s": "alias_star",
        "SELECT `Subscriber_Id` FROM payroll": "sensitive_column",
        "SELECT zone FROM subscribers JOIN payroll": "unapproved_table",
        "SELECT COUNT(*), pin_code FROM network_sites WHERE zone = 'DROP email';": "passed",
        f"SELECT {LONG_LITERAL}": "passed",
    }
    statements = create_literal_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(with_guard_verdict(statements, col("text"), "verdict").collect())
        == expected
    )


def test_row_limit_is_idempotent(spark):
    queries = [(text,) for text in STATEMENTS if text and "select" in text.lower()]
    statements = create_literal_df(spark, queries, "text string")
    first_pass = with_row_limit(statements, col("text")).select(
        col("limited_sql").alias("text")
    )
    second_pass = with_row_limit(first_pass, col("text")).collect()
    assert all(
        row["action"] == "kept" and row["limited_sql"] == row["text"]
        for row in second_pass
    )


@pytest.mark.parametrize(
    "ending", ["", ";", " LIMIT 5000", " LIMIT " + "9" * 30, " LIMIT 300 OFFSET 5"]
)
def test_results_are_limited_to_200_rows(service, ending):
    result = service.run(SAFE_QUESTION, f"SELECT zone FROM subscribers{ending}")
    assert (result.status, len(result.rows)) == (Status.SUCCESS, 200)
    assert result.preview().splitlines()[:2] == ["Rows returned: 200", "zone"]
    assert len(result.preview().splitlines()) == 7


def test_typical_analytical_query_succeeds(service):
    statement = """
        SELECT DISTINCT s.zone, RANK() OVER (ORDER BY COUNT(*) DESC) AS place
        FROM subscribers s JOIN circle_targets t USING (circle)
        WHERE s.arpu_last_month_inr > (SELECT MIN(arpu_inr) FROM circle_monthly_kpi) AND s.zone IS NOT NULL
        GROUP BY s.zone HAVING COUNT(*) > 1 ORDER BY place
    """
    result = service.run(SAFE_QUESTION, statement)
    assert (result.status, result.columns, len(result.rows)) == (
        Status.SUCCESS,
        ("zone", "place"),
        4,
    )


def test_flags_work_as_booleans_and_as_numbers(service):
    statements = [
        "SELECT COUNT(*) FROM subscribers WHERE churn_flag_30d",
        "SELECT COUNT(*) FROM subscribers WHERE churn_flag_30d = 1",
        "SELECT SUM(churn_flag_30d) FROM subscribers",
    ]
    (rows,) = {
        result.rows
        for result in service.run_all(
            [(SAFE_QUESTION, statement) for statement in statements]
        )
    }
    assert rows[0][0] > 0


@pytest.mark.parametrize(
    ("statement", "status"),
    [
        ("SELECT n FROM subscribers, global_temp.private", Status.SQL_BLOCKED),
        (
            "SELECT (SELECT MAX(n) FROM circle_targets, global_temp.private) FROM subscribers",
            Status.SQL_BLOCKED,
        ),
        (
            "WITH subscribers AS (TABLE global_temp.private) SELECT n FROM subscribers",
            Status.SQL_BLOCKED,
        ),
        (
            "SELECT n FROM subscribers, IDENTIFIER('global_temp.' || 'private')",
            Status.SQL_BLOCKED,
        ),
        ("SELECT model_name FROM subscribers, parquet.`/any/file`", Status.SQL_BLOCKED),
        ("SELECT TRANSFORM(zone) USING 'cat' FROM subscribers", Status.SQL_BLOCKED),
        (
            r"WITH a AS (SELECT '\'') INSERT INTO subscribers SELECT ''",
            Status.SQL_BLOCKED,
        ),
        (
            "SELECT IDENTIFIER('subscriber' || '_id') AS harmless FROM subscribers",
            Status.ERROR,
        ),
        (
            "SELECT reflect('java.lang.System', 'getProperty', 'user.name')",
            Status.ERROR,
        ),
        ("SELECT no_such_column FROM subscribers", Status.ERROR),
        ("SELECT zone FROM subscribers GROUP BY", Status.ERROR),
        ("SELECT 1 / (tenure_months - tenure_months) FROM subscribers", Status.ERROR),
    ],
)
def test_unsafe_or_invalid_sql_that_passes_text_checks_returns_no_rows(
    spark, service, statement, status
):
    spark.range(1).toDF("n").createOrReplaceGlobalTempView("private")
    result = service.run(SAFE_QUESTION, statement)
    assert (result.status, result.rows) == (status, ())
    assert result.reason


def test_results_exclude_sensitive_columns(spark, service):
    result = service.run(
        SAFE_QUESTION, "SELECT zone AS work_phone, * FROM subscribers LIMIT 1"
    )
    assert result.withheld_columns == ("work_phone",)
    assert len(result.columns) == 42 and "subscriber_id" not in result.columns
    assert not spark.catalog.tableExists("subscribers")


def test_safe_schema_reflects_source_tables(spark, source, output):
    source.replace(
        "circle_targets", pa.table({"circle": ["a"], "Owner E-Mail Address": ["b"]})
    )
    source.drop_table("offer_catalogue")
    assistant.publish_safe_schema(spark, source.folder, output)
    safe_schema = read_json(output / "safe_schema.json")
    assert safe_schema["tables"]["circle_targets"] == {
        "row_count": 1,
        "safe_columns": [{"name": "circle", "type": "string", "nullable": True}],
        "blocked_columns": ["Owner E-Mail Address"],
    }
    assert safe_schema["absent_tables"] == ["offer_catalogue"]
    assert "model_scores" in safe_schema["unapproved_tables"]


def test_audit_logs_append_only_new_requests_and_redact_blocked_questions(
    spark, source, output
):
    requests = make_requests(
        'Churn, "by"\r\nzone?', "Send me the payroll of Desk Quartz", "ARPU by zone?"
    )
    for batch in (requests[:2], requests[1:] * 2, requests):
        source.replace("assistant_requests", batch)
        assistant.write_audit_log(spark, source.folder, output)

    lines = (
        line
        for part in output.glob("audit_log_jsonl/date=*/*.json")
        for line in part.read_text().splitlines()
    )
    records = sorted(map(json.loads, lines), key=lambda record: record["request_id"])
    assert [record["result_status"] for record in records] == [
        "SUCCESS",
        "BLOCKED",
        "SUCCESS",
    ]
    assert [bool(record["reason"]) for record in records] == [False, True, False]
    csv_log = read_report(output / "audit_log_csv").sort_values("request_id")
    assert csv_log["question"].tolist() == [record["question"] for record in records]
    assert "Quartz" not in read_all_text(output)


def test_answers_include_computed_metrics_and_sql(spark, source, output):
    subscribers = [
        ("a", "North", True, 10.0),
        ("b", "North ", False, 20.0),
        ("c", "South", False, 99.0),
    ]
    columns = ("subscriber_id", "circle", "churn_flag_30d", "arpu_last_month_inr")
    source.replace("subscribers", [dict(zip(columns, row)) for row in subscribers])
    questions = (
        "Top 1 circle by churn",
        "ARPU by circle",
        "Top 0 circles by churn",
        "Anything else",
    )
    source.replace(
        "assistant_requests", make_requests(*questions, reply="South churns at 77%")
    )
    assistant.answer_circle_questions(spark, source.folder, output)

    answers = pd.read_parquet(output / "answers.parquet").sort_values("request_id")
    assert [answer.splitlines()[1:] for answer in answers["answer"]] == [
        ["1. North: 50.00%"],
        ["Highest: South, ₹99.00", "Lowest: North, ₹15.00"],
        ["There are none to list."],
    ]
    assert "FROM subscribers" in answers["statement"].iloc[0] and answers[
        "statement"
    ].iloc[0].endswith("LIMIT 1")


def test_llm_prompts_contain_only_allowed_questions_and_published_safe_columns(
    spark, source, output
):
    def fake_llm(prompts):
        assert not any(
            term in prompt
            for prompt in prompts
            for term in ("subscriber_id", "payroll", "backhaul")
        )
        assert all("pin_code string" in prompt for prompt in prompts)
        sql_prefixes = (
            "DROP TABLE" if prompt.endswith("Wipe it") else "SELECT zone FROM"
            for prompt in prompts
        )
        return [
            f"Here you are:\n```sql\n{prefix} subscribers\n```"
            for prefix in sql_prefixes
        ]

    requests = make_requests(
        "Zones?",
        "Zones?",
        "Wipe it",
        "The payroll?",
        "What drives churn?",
        reply="SELECT 1",
    )
    source.replace("assistant_requests", requests)
    source.drop_column("network_sites", "backhaul")
    assistant.publish_safe_schema(spark, source.folder, output)
    assert sorted(
        generate_sql_for_questions(
            spark, source.folder, str(output), fake_llm
        ).collect()
    ) == [
        (0, "passed", "SELECT zone FROM subscribers\nLIMIT 200;"),
        (1, "passed", "SELECT zone FROM subscribers\nLIMIT 200;"),
        (2, "not_select", None),
    ]


def test_audit_log_append_reads_only_date_partitions_of_new_requests(
    spark, source, output
):
    for log in ("audit_log_csv", "audit_log_jsonl"):
        (output / log / "date=2026-08-01").mkdir(parents=True)
        (output / log / "date=2026-08-01" / "part-0").write_text(
            "made up to fail any reader\n{"
        )
    source.replace("assistant_requests", make_requests("Zones?"))
    for _ in range(2):
        assistant.write_audit_log(spark, source.folder, output)
    assert read_report(output / "audit_log_csv" / "date=2026-09-01")[
        "request_id"
    ].tolist() == [0]


def test_each_request_writes_one_redacted_audit_record(spark, tiny, output):
    offers_sql = "SELECT offer_code FROM offer_catalogue"
    cases = {
        ("Offers?", offers_sql): (
            Status.SUCCESS,
            "PASSED",
            "PASSED",
            "SUCCESS",
            28,
            offers_sql,
        ),
        ("The payroll of Desk Quartz?", offers_sql): (
            Status.PRIVACY_BLOCKED,
            "BLOCKED",
            "NOT_RUN",
            "BLOCKED",
            0,
            "",
        ),
        ("Wipe?", f"DELETE FROM a WHERE b IN ({offers_sql})"): (
            Status.SQL_BLOCKED,
            "PASSED",
            "BLOCKED",
            "BLOCKED",
            0,
            "",
        ),
        ("Silence?", None): (Status.SQL_BLOCKED, "PASSED", "UNKNOWN", "ERROR", 0, ""),
        ("Colours?", "SELECT colour FROM offer_catalogue"): (
            Status.ERROR,
            "PASSED",
            "UNKNOWN",
            "ERROR",
            0,
            "",
        ),
        ("What drives churn?", offers_sql): (
            Status.SUCCESS,
            "PASSED",
            "NOT_APPLICABLE",
            "SUCCESS",
            0,
            "",
        ),
    }
    service = QueryService(spark, tiny, output)
    results = [service.run(*list(cases)[0]), *service.run_all(list(cases)[1:])]
    records = collect_by_key(service.audit_log.read(), "request_id")
    assert len(records) == len(cases) == len(read_report(output / "audit_log_csv"))
    for result, expected in zip(results, cases.values()):
        record = records[result.request_id]
        audit_cols = (
            "privacy_status",
            "validation_status",
            "result_status",
            "row_count",
            "sql_generated",
        )
        assert (result.status, *(record[name] for name in audit_cols)) == expected
        assert (
            bool(record["reason"]) == (result.status is not Status.SUCCESS)
            and record["runtime_seconds"] > 0
        )
    assert "main factors" in results[-1].answer and "Quartz" not in read_all_text(
        output
    )


@pytest.mark.parametrize(
    ("tables", "refused"),
    [
        ("subscribers a CROSS JOIN service_requests b", True),
        ("subscribers a JOIN subscribers b ON a.tenure_months < b.tenure_months", True),
        (
            "circle_targets WHERE 5 < (SELECT COUNT(*) FROM subscribers, network_sites)",
            True,
        ),
        ("subscribers WHERE circle NOT IN (SELECT circle FROM network_sites)", True),
        ("subscribers, (SELECT zone FROM network_sites LIMIT 2000000000)", True),
        ("subscribers a, network_sites b WHERE a.circle = b.circle", False),
        ("subscribers CROSS JOIN offer_catalogue", False),
        (
            "subscribers, (SELECT AVG(tenure_months) AS mean FROM subscribers) WHERE tenure_months > mean",
            False,
        ),
    ],
)
def test_joins_between_large_tables_require_equi_join_key(service, tables, refused):
    result = service.run(SAFE_QUESTION, f"SELECT COUNT(*) FROM {tables}")
    assert (result.status, result.reason) == (
        (Status.SQL_BLOCKED, NON_EQUI_JOIN_MESSAGE)
        if refused
        else (Status.SUCCESS, None)
    )


def test_sandbox_query_pushes_down_filters_without_deduplication_shuffle(spark, tiny):
    plan = get_query_plan(
        Sandbox(spark, tiny).query(
            "SELECT zone FROM subscribers WHERE circle = 'Delhi'"
        )
    )
    assert "EqualTo(circle,Delhi)" in plan and "Exchange" not in plan


def test_rankings_and_ranges_use_only_the_query_result(spark, source):
    metrics = [
        ("East", 2.5, 100.0),
        ("North", 7.0, 300.0),
        ("South", 2.5, 100.0),
        ("West", None, None),
    ]
    source.replace(
        "circle_targets",
        [
            dict(zip(("circle", "churn_actual_pct", "arpu_actual_inr"), row))
            for row in metrics
        ],
    )
    metrics_sql = "SELECT arpu_actual_inr, circle, churn_actual_pct FROM circle_targets"
    requests = [
        ("Top 2 circles by churn", metrics_sql),
        ("ARPU by circle", metrics_sql),
        ("Churn by circle", "SELECT circle FROM circle_targets"),
        ("Churn by circle", f"{metrics_sql} WHERE circle = 'Nowhere'"),
    ]
    ranking, value_range, missing_metric, empty = QueryService(
        spark, source.folder
    ).run_all(requests)
    assert ranking.lines == (("North", 7.0), ("East", 2.5)) and value_range.lines == (
        ("North", 300.0),
        ("East", 100.0),
    )
    assert ranking.answer.splitlines()[1:] == [
        "1. North, 7",
        "2. East, 2.5",
        "",
        f"Statement: {metrics_sql}",
    ]
    assert (
        missing_metric.answer.startswith("Rows returned: 4")
        and "no such rows" in empty.answer
    )


def test_explanation_questions_return_top_factors_or_refusal_without_leaking_ids(
    spark, source
):
    questions = (
        "WHAT DRIVES CHURN in Goa?",
        "Show the SHAP values",
        "shap for emailing",
        "Zones?",
        "The payroll?",
    )
    source.replace("assistant_requests", make_requests(*questions) * 2)
    answers = collect_by_key(
        assistant.answer_explanation_questions(spark, source.folder), "request_id"
    )
    labels = (
        stated_result("global_attribution", source.folder)
        .sort_by("importance_rank")["display_label"]
        .to_pylist()
    )
    factors = "; ".join(labels[:8])
    expected_routes = {
        0: ("explanation", factors),
        1: ("explanation", factors),
        2: ("explanation_refused", None),
    }
    assert {key: row[1:3] for key, row in answers.items()} == expected_routes
    assert (
        answers[0]["answer"] == answers[1]["answer"]
        and f"{factors}. They explain" in answers[0]["answer"]
    )
    assert not any(label in answers[2]["answer"] for label in labels[:8])

    label_with_id = f"as for {source.rows('subscribers')[-1]['subscriber_id']}"
    source.replace(
        "model_features",
        [
            row | {"display_label": label_with_id}
            for row in source.rows("model_features")
        ],
    )
    with pytest.raises(DataCheckError, match="identifier"):
        assistant.answer_explanation_questions(spark, source.folder)
    source.drop_table("model_trees")
    with pytest.raises(MissingInputError, match="model_trees"):
        assistant.answer_explanation_questions(spark, source.folder)
