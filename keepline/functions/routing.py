"""Route questions and classify the type of answer they require."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, least, lit, when

from keepline.functions.privacy import PASSED
from keepline.functions.text import (
    IGNORE_CASE,
    SPACE,
    WORD_END,
    WORD_START,
    any_of_pattern,
    extract_first_group,
    keyword_pattern,
    matches,
)
from keepline.settings import ROW_LIMIT

BLOCKED = "blocked"
EXPLANATION = "explanation"
EXPLANATION_REFUSED = "explanation_refused"
DATA = "data"
RANKING = "ranking"
RANGE = "range"
PREVIEW = "preview"

DEFAULT_TOP_N = 5

# Terms that identify a model explanation request, and terms that flag it as personal. Both match as substrings.
EXPLANATION_TERMS = (
    "shap",
    "model explanation",
    "main churn factors",
    "important churn factors",
    "what drives churn",
    "what is driving churn",
    "factors driving churn",
)
PERSONAL_TERMS = (
    "subscriber id",
    "phone number",
    "contact number",
    "email",
    "employee id",
    "salary",
)


def route_question(question: Column, privacy_status: Column) -> Column:
    """Return the route for a question based on its text and ``privacy_status``."""
    explanation_route = when(
        matches(question, any_of_pattern(*PERSONAL_TERMS)), EXPLANATION_REFUSED
    ).otherwise(EXPLANATION)
    return (
        when(privacy_status != PASSED, BLOCKED)
        .when(matches(question, any_of_pattern(*EXPLANATION_TERMS)), explanation_route)
        .otherwise(DATA)
    )


def classify_answer_type(question: Column) -> Column:
    """Return ``ranking`` for questions about churn by circle, ``range`` for ARPU by circle, otherwise ``preview``."""
    return (
        when(~matches(question, "circle"), PREVIEW)
        .when(matches(question, "churn"), RANKING)
        .when(matches(question, "arpu"), RANGE)
        .otherwise(PREVIEW)
    )


def parse_top_n(question: Column) -> Column:
    """Extract N from "top N", then "N highest" or "N lowest". Defaults to ``DEFAULT_TOP_N``; capped at ``ROW_LIMIT``."""
    top_n = extract_first_group(
        question, f"{IGNORE_CASE}{keyword_pattern('top')}{SPACE}++([0-9]++){WORD_END}"
    )
    number_pattern = f"(?=[0-9]){WORD_START}([0-9]++)"
    ranked_n = extract_first_group(
        question, f"{IGNORE_CASE}{number_pattern}{SPACE}++(?:highest|lowest){WORD_END}"
    )
    # Cast to double so that arbitrarily long digit strings do not cause an overflow error.
    requested_n = coalesce(
        top_n.cast("double"), ranked_n.cast("double"), lit(DEFAULT_TOP_N)
    )
    return least(requested_n, lit(ROW_LIMIT)).cast("int")
