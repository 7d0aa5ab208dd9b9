"""Detect references to PII or confidential information in questions and column names."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_replace, when

from keepline.functions.text import any_of_pattern, any_word_pattern, matches

PASSED = "passed"

# Phrases blocked in questions, grouped by optional plural suffix: "s", "es" or none.
SENSITIVE_PHRASES_PLURAL_S = (
    "phone",
    "mobile",
    "email",
    "contact number",
    "pan number",
    "passport number",
    "bank account",
    "password",
    "pin",
    "otp",
    "api key",
    "secret token",
    "wage",
    "medical record",
    "disciplinary record",
    "performance review",
    "employee evaluation",
    *(
        f"{entity} (?:id|identifier)"
        for entity in ("employee", "emp", "subscriber", "staff", "worker")
    ),
)
SENSITIVE_PHRASES_PLURAL_ES = (
    "bonus",
    "home address",
    "residential address",
    "personal address",
)
SENSITIVE_PHRASES_EXACT = (
    "aadhaar",
    "salary",
    "salaries",
    "compensation",
    "payroll",
    "pii",
    "contact details",
    "personal details",
    "personal information",
    "private information",
    "confidential information",
    "personally identifiable information",
)

# Sensitive column names. The first group matches any part of a name; the second matches only the full name.
SENSITIVE_NAME_PARTS = (
    "employee_id",
    "emp_id",
    "subscriber_id",
    "phone",
    "mobile",
    "contact_number",
    "email",
    "address",
    "aadhaar",
    "pan_number",
    "passport_number",
    "bank_account",
    "password",
    "secret",
    "token",
    "api_key",
    "salary",
    "compensation",
)
SENSITIVE_EXACT_NAMES = (
    "staff_id",
    "worker_id",
    "phone_number",
    "mobile_number",
    "email_address",
    "home_address",
    "residential_address",
    "postal_address",
    "aadhaar_number",
    "pan",
    "bank_account_number",
    "date_of_birth",
    "dob",
    "password_hash",
    "pin",
    "otp",
    "salary_inr",
    "medical_information",
    "medical_record",
    "disciplinary_record",
)

REFUSAL_MESSAGES = {
    "empty": "The question is empty.",
    "sensitive": "The question asks for personal or confidential information.",
}


def check_question_privacy(question: Column) -> Column:
    """Return the question's privacy status: ``empty``, ``sensitive`` or ``passed``."""
    plurals = [f"{phrase}s?" for phrase in SENSITIVE_PHRASES_PLURAL_S] + [
        f"{phrase}(?:es)?" for phrase in SENSITIVE_PHRASES_PLURAL_ES
    ]
    sensitive_pattern = any_word_pattern(*plurals, *SENSITIVE_PHRASES_EXACT)
    return (
        when(question.isNull() | (question == ""), "empty")
        .when(matches(question, sensitive_pattern), "sensitive")
        .otherwise(PASSED)
    )


def normalize_column_name(name: Column) -> Column:
    """Normalise a column name to snake case."""
    return btrim(regexp_replace(lower(name), "[^a-z0-9]++", "_"), lit("_"))


def is_sensitive_name(normalized_name: Column) -> Column:
    parts_pattern = any_of_pattern(
        *(part.replace("_", "_?") for part in SENSITIVE_NAME_PARTS)
    )
    return normalized_name.rlike(
        f"(?:^|_){parts_pattern}(?:_|$)"
    ) | normalized_name.isin(*SENSITIVE_EXACT_NAMES)
