"""Fuzz the assistant's text rules against their reference SQL using random sequences of synthetic tokens."""

import random
from datetime import UTC, datetime

import pytest

from keepline.plans import assistant
from tests.support import SourceFolder, assert_same_table, stated_result

SEPARATORS = [" ", " ", " ", " ", "", "\n", "\xa0", "_", "é", "1", "(", ","]
SQL_WORDS = """
    select SELECT with distinct * . s sys MySQL from JOIN ` subscribers network_sites other ' '' " drop Set pin
    api_key limit LIMIT 200 0201 ; ``` ```sql Query :
""".split()
QUESTION_WORDS = """
    top TOP 0 3 250 highest lowest circle churn ARPU shap what drives phone s es bonus staff id email salary
""".split()


@pytest.fixture(scope="module")
def scrambled(tiny, tmp_path_factory) -> str:
    rng = random.Random(5)
    timestamp = datetime(2026, 9, 1, tzinfo=UTC)

    def make_text(words: list[str]) -> str:
        return "".join(
            rng.choice(SEPARATORS) + rng.choice(words) for _ in range(rng.randint(0, 7))
        )

    source = SourceFolder(tiny, tmp_path_factory.mktemp("scrambled") / "source")
    requests = (
        {
            "request_id": n,
            "requested_at": timestamp,
            "question": make_text(QUESTION_WORDS),
            "llm_response": make_text(SQL_WORDS),
        }
        for n in range(20_000)
    )
    source.replace("assistant_requests", requests)
    prefixes = enumerate(rng.choices(["SELECT", "with", ""], [8, 1, 1], k=40_000))
    submissions = (
        {"submission_id": n, "sql_text": prefix + make_text(SQL_WORDS)}
        for n, prefix in prefixes
    )
    source.replace("sql_submissions", submissions)
    return source.folder


@pytest.mark.parametrize(
    "name", ["route_questions", "extract_sql", "guard_sql", "limit_sql_rows"]
)
def test_rule_matches_reference_sql(spark, scrambled, name):
    assert_same_table(
        getattr(assistant, name)(spark, scrambled), stated_result(name, scrambled)
    )
