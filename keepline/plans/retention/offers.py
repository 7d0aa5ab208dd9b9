"""Retention offers: modelling feasibility, association with churn, and eligibility matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc_nulls_last,
    explode,
    inline,
    least,
    lit,
    size,
    split,
    struct,
    transform,
    try_divide,
)

from keepline.concurrency import run_concurrently
from keepline.functions.parsing import UNSIGNED_DECIMAL
from keepline.functions.ratios import ratio_or_zero
from keepline.functions.text import (
    extract_first_group,
    names_containing,
    trim_to_null,
    trimmed,
)
from keepline.models.targets import OFFER_RESPONSE
from keepline.operators.cleaning import normalize_text_columns
from keepline.operators.frames import collect_bounded, create_literal_df, melt
from keepline.operators.ordering import number_rows_single_partition
from keepline.operators.rates import CHURN_FLAG
from keepline.settings import SNAPSHOT_DATE
from keepline.sources.outputs import Outputs
from keepline.sources.tables import read_table
from keepline.sources.workspace import checkpoint

EXPOSED = OFFER_RESPONSE.asked_of
REDEEMED = OFFER_RESPONSE.flag

# Minimum sample sizes for a response model, overall and per class.
MIN_EXPOSED = 100
MIN_PER_RESPONSE = 30

# The catalogue is maintained manually, and its active offers are broadcast to every task.
MAX_ACTIVE_OFFERS = 10_000

# Column name substrings that indicate random assignment, offer timing and offer identifiers.
RANDOMISATION_HINTS = ("random", "control", "experiment", "ab_test", "a_b", "holdout")
TIMING_HINTS = (
    "offer_date",
    "exposure_date",
    "assigned_date",
    "assignment_date",
    "redeem_date",
    "redemption_date",
    "treatment_date",
)
OFFER_LINK_HINTS = ("offer_id", "campaign_id", "offer_code", "campaign_code")


def _read_offer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(
        spark, source_dir, "subscribers", requires=[EXPOSED, REDEEMED, CHURN_FLAG]
    )


def assess_offer_feasibility(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure offer exposure and redemption, and determine which model types the data supports.

    A response model needs enough examples of both classes. A causal model needs columns that record random assignment
    and timing. Writes the summary, the association with churn, the feasibility result and the response population.
    """
    subscribers = _read_offer_history(spark, source_dir)
    writer = Outputs.of(spark, output_dir, "offer-feasibility")
    detected_cols = {
        "randomisation_columns": names_containing(
            subscribers.columns, RANDOMISATION_HINTS
        ),
        "timing_columns": names_containing(subscribers.columns, TIMING_HINTS),
        "offer_link_columns": names_containing(subscribers.columns, OFFER_LINK_HINTS),
    }

    is_exposed = col(EXPOSED)
    is_redeemed = col(REDEEMED)
    exposed = count_if(is_exposed)
    redeemed = count_if(is_exposed & is_redeemed)
    declined = count_if(is_exposed & ~is_redeemed)
    metrics = {
        "valid_subscribers": count(is_exposed),
        "exposed": exposed,
        "not_exposed": count_if(~is_exposed),
        "exposure_rate": ratio_or_zero(exposed, count(is_exposed)),
        "redeemed": redeemed,
        "not_redeemed": declined,
        "redemption_rate": ratio_or_zero(redeemed, redeemed + declined),
        "redeemed_without_exposure": count_if(is_redeemed & ~is_exposed),
    }
    checks = {
        "response_model_feasible": (exposed >= MIN_EXPOSED)
        & (least(redeemed, declined) >= MIN_PER_RESPONSE),
        "causal_uplift_ready": lit(
            bool(
                detected_cols["randomisation_columns"]
                and detected_cols["timing_columns"]
            )
        ),
    }

    def assess() -> DataFrame:
        summary_df = checkpoint(
            subscribers.agg(
                *(expr.alias(name) for name, expr in (metrics | checks).items())
            )
        )
        writer.json(
            "feasibility", summary_df.select(*checks).first().asDict() | detected_cols
        )
        writer.reports(
            {
                "summary": melt(
                    summary_df,
                    {name: f"string({name})" for name in metrics},
                    "metric",
                    "value",
                )
            }
        )
        return summary_df

    assessment, _, _ = run_concurrently(
        spark,
        assess,
        lambda: writer.reports({"churn_association": _churn_association(subscribers)}),
        lambda: writer.table(
            "response_population", OFFER_RESPONSE.population(subscribers)
        ),
    )
    return assessment


def offer_churn_association(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare churn rates by exposure and, among exposed subscribers, by redemption. Results are not causal."""
    return _churn_association(_read_offer_history(spark, source_dir))


def _churn_association(subscribers: DataFrame) -> DataFrame:
    def aggregate_segment(analysis: str, name: str, condition: Column) -> Column:
        customer_count = count_if(condition)
        churn_count = count_if(condition & col(CHURN_FLAG))
        return struct(
            lit(analysis).alias("analysis"),
            lit(name).alias("segment"),
            customer_count.alias("customers"),
            churn_count.alias("churners"),
            try_divide(100 * churn_count, customer_count).alias("churn_pct"),
        )

    is_exposed = col(EXPOSED)
    is_redeemed = col(REDEEMED)
    segments = array(
        aggregate_segment("Offer Exposure", "Not Exposed", ~is_exposed),
        aggregate_segment("Offer Exposure", "Exposed", is_exposed),
        aggregate_segment(
            "Offer Redemption", "Exposed - Not Redeemed", is_exposed & ~is_redeemed
        ),
        aggregate_segment(
            "Offer Redemption", "Exposed - Redeemed", is_exposed & is_redeemed
        ),
    )
    return subscribers.agg(segments.alias("segments")).select(inline("segments"))


def _rank_by_uplift(offers: DataFrame) -> DataFrame:
    return number_rows_single_partition(
        offers, [desc_nulls_last("expected_uplift_pct"), "offer_code"], "uplift_rank"
    )


def offers_by_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all catalogue offers by expected uplift, regardless of approval status or validity dates."""
    catalogue = read_table(spark, source_dir, "offer_catalogue")
    return _rank_by_uplift(
        normalize_text_columns(
            catalogue, "offer_name", "target_segment", "approval_status"
        )
    ).select(
        "offer_code",
        "uplift_rank",
        "offer_name",
        "target_segment",
        "discount_pct",
        "cost_per_sub_inr",
        "approval_status",
        "expected_uplift_pct",
    )


def match_retention_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the offers that each subscriber is eligible for, and recommend the one with the highest uplift."""
    return match_offers(
        read_table(spark, source_dir, "subscribers"),
        read_table(spark, source_dir, "offer_catalogue"),
    )


def match_offers(subscribers: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per distinct subscriber with the ``eligible_offers`` count and the best eligible offer.

    Active offers are aggregated into one national array and one array per circle. The two arrays for each
    subscriber are filtered by ARPU band, which avoids materialising a row per subscriber-offer pair.
    """
    spark = catalogue.sparkSession
    active_df = _get_active_offers(catalogue)
    offers = create_literal_df(
        spark,
        collect_bounded(active_df, MAX_ACTIVE_OFFERS, "live offers"),
        active_df.schema.toDDL(),
    )
    is_national = col("approved_circles") == "ALL"
    national_offers = offers.filter(is_national).select(collect_list("offer")).scalar()
    circles = array_distinct(transform(split("approved_circles", ","), trimmed))
    regional_offers = (
        offers.filter(~is_national)
        .select("offer", explode(circles).alias("circle_code"))
        .groupBy("circle_code")
        .agg(collect_list("offer").alias("regional"))
    )

    arpu = col("arpu_last_month_inr")

    def matches_arpu_band(offer: Column) -> Column:
        in_range = arpu.between(offer["lowest"], offer["highest"])
        return (
            offer["any_arpu"]
            | (arpu < offer["below"])
            | (arpu > offer["above"])
            | in_range
        )

    matched_df = (
        subscribers.select(
            "subscriber_id", trim_to_null("circle_code").alias("circle_code"), arpu
        )
        .distinct()
        .join(broadcast(regional_offers), "circle_code", "left")
        .withColumn("approved", concat(national_offers, coalesce("regional", array())))
        .withColumn("eligible", F.filter("approved", matches_arpu_band))
        .withColumn("best", array_min("eligible"))
    )
    return matched_df.select(
        "subscriber_id",
        size("eligible").alias("eligible_offers"),
        col("best.offer_code").alias("recommended_offer"),
        "best.expected_uplift_pct",
        "best.cost_per_sub_inr",
    )


def _get_active_offers(catalogue: DataFrame) -> DataFrame:
    """Return ``approved_circles`` and an ``offer`` struct for each offer active on the snapshot date.

    The struct sorts by uplift rank, so the best offer comes first.
    """
    arpu_band = col("arpu_band_inr")
    amount_pattern = UNSIGNED_DECIMAL

    def parse_bound(pattern: str) -> Column:
        return extract_first_group(arpu_band, rf"\A{pattern}\z").cast("double")

    offer = struct(
        "uplift_rank",
        "offer_code",
        "expected_uplift_pct",
        "cost_per_sub_inr",
        (arpu_band == "Any").alias("any_arpu"),
        parse_bound(f"<({amount_pattern})").alias("below"),
        parse_bound(f">({amount_pattern})").alias("above"),
        parse_bound(f"({amount_pattern})-{amount_pattern}").alias("lowest"),
        parse_bound(f"{amount_pattern}-({amount_pattern})").alias("highest"),
    )
    in_validity_period = lit(SNAPSHOT_DATE).between(col("valid_from"), col("valid_to"))
    active_df = normalize_text_columns(catalogue).filter(
        (col("approval_status") == "Active") & in_validity_period
    )
    return _rank_by_uplift(active_df).select("approved_circles", offer.alias("offer"))
