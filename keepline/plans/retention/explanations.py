"""SHAP attributions and anonymised explanations of the saved model's churn scores."""

import re
from collections.abc import Iterable, Sequence
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, posexplode_outer, row_number, when

from keepline.errors import ensure
from keepline.models.scoring import ChurnModel, load_churn_model
from keepline.operators.frames import create_literal_df, melt
from keepline.operators.priority import RISK
from keepline.sources.outputs import Outputs
from keepline.sources.tables import read_table

HIGH_RISK_CASES = 20
REASONS_PER_CASE = 5
NUM_TOP_FACTORS = 8

# Carries the same information as ``circle`` but is less readable.
REDUNDANT_FEATURE = "circle_code"

CASE_PREFIX = "HIGH_RISK_"
CAUSALITY_DISCLAIMER = (
    "This explains the model's score and does not prove a cause of churn."
)


def subscriber_attributions(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Decompose each subscriber's margin into exact SHAP values, one row per subscriber and feature."""
    model = load_churn_model(spark, source_dir, model_dir)
    return _compute_attributions(model, read_table(spark, source_dir, "subscribers"))


def _compute_attributions(model: ChurnModel, subscribers: DataFrame) -> DataFrame:
    shap_df = model.shap_values(subscribers, ["subscriber_id"])
    exploded_df = shap_df.select("subscriber_id", posexplode_outer("shap_values"))
    feature = lit(list(model.features))[col("pos")]
    return exploded_df.select(
        "subscriber_id", feature.alias("feature"), col("col").alias("shap_value")
    )


def global_attribution(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank features by mean absolute SHAP value over all subscribers.

    Writes the ranking and a short summary of the top factors for the assistant to quote.
    """
    model = load_churn_model(spark, source_dir, model_dir)
    writer = Outputs.of(spark, output_dir, "global-attribution")
    ranked_df = rank_features(model, read_table(spark, source_dir, "subscribers"))
    lines = [
        f"{rank}. {label}"
        for rank, label in enumerate(get_top_factors(ranked_df), start=1)
    ]
    writer.text(
        "main_factors",
        "\n".join(
            ["The churn model relies most on:", *lines, CAUSALITY_DISCLAIMER, ""]
        ),
    )
    return writer.report("global_attribution", ranked_df, ["importance_rank"])


def rank_features(model: ChurnModel, subscribers: DataFrame) -> DataFrame:
    """Rank features by mean absolute SHAP value using a single aggregation. Means are 0 for empty input."""
    mean_exprs = (
        f"array({', '.join(f'zeroifnull(avg({sql_func}(shap_values[{i}])))' for i in range(len(model.features)))})"
        for sql_func in ("abs", "positive")
    )
    abs_means, signed_means = (
        model.shap_values(subscribers, ["subscriber_id"])
        .selectExpr(*mean_exprs)
        .first()
    )
    ranked = sorted(
        zip(model.features.values(), abs_means, signed_means),
        key=lambda entry: (-entry[1], entry[0].name),
    )
    rows = [
        (feature.name, feature.label, rank, *means)
        for rank, (feature, *means) in enumerate(ranked, start=1)
    ]
    ddl = "feature string, display_label string, importance_rank int, mean_abs_shap double, mean_signed_shap double"
    return create_literal_df(subscribers.sparkSession, rows, ddl)


def get_top_factors(ranked_df: DataFrame) -> list[str]:
    return [
        row["display_label"]
        for row in ranked_df.orderBy("importance_rank").limit(NUM_TOP_FACTORS).collect()
    ]


def explain_high_risk_subscribers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the top five reasons for each of the 20 highest scores, keyed by anonymous case ID.

    Writes the reasons and the scores. Subscriber IDs are never returned or written.
    """
    model = load_churn_model(spark, source_dir, model_dir)
    subscribers = read_table(spark, source_dir, "subscribers")
    writer = Outputs.of(spark, output_dir, "high-risk-reasons")
    reasons = writer.report(
        "reasons",
        _compute_risk_reasons(
            model, subscribers, _collect_highest_risk(model, subscribers)
        ),
    )
    writer.reports(
        {"high_risk_scores": reasons.select("explanation_id", RISK).distinct()}
    )
    return reasons


def _collect_highest_risk(model: ChurnModel, subscribers: DataFrame) -> list[Row]:
    scores = (
        model.score(subscribers, ["subscriber_id"])
        .select("subscriber_id", RISK)
        .distinct()
    )
    return scores.orderBy(desc(RISK), "subscriber_id").limit(HIGH_RISK_CASES).collect()


def _compute_risk_reasons(
    model: ChurnModel, subscribers: DataFrame, high_risk_cases: Sequence[Row]
) -> DataFrame:
    """Compute the top reasons for ``high_risk_cases`` only. The subscriber ID filter is pushed down to the scan."""
    case_rows = [
        (f"{CASE_PREFIX}{case_no:03d}", *case)
        for case_no, case in enumerate(high_risk_cases, start=1)
    ]
    cases = create_literal_df(
        subscribers.sparkSession,
        case_rows,
        f"explanation_id string, subscriber_id string, {RISK} double",
    )
    high_risk_df = subscribers.filter(
        col("subscriber_id").isin([case["subscriber_id"] for case in high_risk_cases])
    )

    # Cast numeric and categorical values to string so they can share a column. Doubles round-trip losslessly.
    string_exprs = {
        name: f"string({feature.filled()})" for name, feature in model.features.items()
    }
    feature_values = melt(
        high_risk_df, string_exprs, "feature", "value", keep=["subscriber_id"]
    ).distinct()
    is_numeric = col("feature").isin(
        [name for name, feature in model.features.items() if feature.is_numeric]
    )

    rank_window = Window.partitionBy("subscriber_id").orderBy(
        desc(F.abs("shap_value")), "feature"
    )
    direction = when(col("shap_value") > 0, "increases churn risk").otherwise(
        "decreases churn risk"
    )
    return (
        _compute_attributions(model, high_risk_df)
        .filter(col("feature") != REDUNDANT_FEATURE)
        .join(feature_values, ["subscriber_id", "feature"])
        .join(cases, "subscriber_id")
        .select(
            "explanation_id",
            row_number().over(rank_window).alias("reason_rank"),
            RISK,
            "feature",
            when(is_numeric, col("value").try_cast("double")).alias("numeric_value"),
            when(~is_numeric, col("value")).alias("category_value"),
            "shap_value",
            direction.alias("direction"),
        )
        .filter(col("reason_rank") <= REASONS_PER_CASE)
    )


def narrate_risk_explanations(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Generate text explanations for the 20 highest-risk cases. Fail if any would leak an identifier."""
    model = load_churn_model(spark, source_dir, model_dir)
    subscribers = read_table(spark, source_dir, "subscribers")
    high_risk_cases = _collect_highest_risk(model, subscribers)
    reasons = sorted(
        _compute_risk_reasons(model, subscribers, high_risk_cases).collect()
    )

    texts = [
        text
        for row in reasons
        for text in (model.features[row["feature"]].label, row["category_value"])
    ]
    identifiers = [case["subscriber_id"] for case in high_risk_cases] + [
        row["explanation_id"] for row in reasons
    ]
    ensure(
        not contains_any_identifier(filter(None, texts), identifiers),
        "An explanation would reveal an identifier",
    )

    cases = (
        list(rows) for _, rows in groupby(reasons, lambda row: row["explanation_id"])
    )
    explanations = [
        (case_no, *_build_case_explanation(model, case))
        for case_no, case in enumerate(cases, start=1)
    ]
    ddl = "case_no int, risk_pct double, raising string, lowering string, explanation string"
    return create_literal_df(spark, explanations, ddl)


def contains_any_identifier(texts: Iterable[str], identifiers: Iterable[str]) -> bool:
    """Return whether any of ``identifiers`` appears as a whole word in any of ``texts``."""
    patterns = [
        re.compile(rf"(?<!\w){re.escape(name.strip())}(?!\w)")
        for name in set(identifiers)
        if name.strip()
    ]
    return any(pattern.search(text) for text in set(texts) for pattern in patterns)


def _build_case_explanation(
    model: ChurnModel, reasons: Sequence[Row]
) -> tuple[float, str, str, str]:
    """Return one case's risk percentage, risk-raising labels, risk-lowering labels and explanation text."""

    def get_label(reason: Row) -> str:
        return model.features[reason["feature"]].label

    def format_reason(reason: Row) -> str:
        number = reason["numeric_value"]
        return f"{get_label(reason)} ({reason['category_value'] if number is None else format(number, '.15g')})"

    risk_pct = (Decimal(reasons[0][RISK]) * 100).quantize(Decimal("0.1"), ROUND_HALF_UP)
    raising = [reason for reason in reasons if reason["shap_value"] > 0]
    lowering = [reason for reason in reasons if reason["shap_value"] <= 0]
    sentences = [f"The model puts this subscriber's 30-day churn risk at {risk_pct}%."]
    for direction, factors in (("increase", raising), ("decrease", lowering)):
        if factors:
            sentences.append(
                f"Factors that {direction} the risk: {'; '.join(map(format_reason, factors))}."
            )
    explanation = " ".join([*sentences, CAUSALITY_DISCLAIMER])
    return (
        float(risk_pct),
        "; ".join(map(get_label, raising)),
        "; ".join(map(get_label, lowering)),
        explanation,
    )
