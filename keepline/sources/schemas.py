"""Schemas and primary keys of the source tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """A table's name, primary key and schema. The warehouse requires every column not listed in ``optional``.

    ``grows`` indicates whether the table's size scales with the number of subscribers.
    """

    name: str
    key: tuple[str, ...]
    ddl: str
    optional: tuple[str, ...] = ()
    grows: bool = True

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    def columns_of(self, *type_names: str) -> list[str]:
        return [
            field.name
            for field in self.schema
            if field.dataType.simpleString() in type_names
        ]


SUBSCRIBERS = TableSpec(
    name="subscribers",
    key=("subscriber_id",),
    ddl="""
        subscriber_id string, circle string, circle_code string, zone string, join_date date,
        tenure_months int, plan_type string, plan_price_inr double, plan_validity_days int,
        arpu_last_month_inr double, arpu_3m_avg_inr double, arpu_6m_avg_inr double,
        recharge_count_6m int, avg_recharge_gap_days double, days_since_last_recharge int,
        payment_failures_6m int, autopay_enabled boolean, data_gb_last_month double,
        data_gb_3m_avg double, voice_minutes_last_month int, sms_count_last_month int,
        device_brand string, is_5g_device boolean, is_5g_active boolean, avg_sinr_db double,
        drop_call_rate_pct double, site_congestion_score double, complaints_6m int,
        unresolved_complaints int, avg_resolution_days double, home_product string, num_services int,
        family_plan_flag boolean, app_logins_30d int, outgoing_to_competitor_pct double,
        roaming_user_flag boolean, offer_exposed_90d boolean, offer_redeemed_90d boolean,
        mnp_enquiry_flag boolean, churn_flag_30d boolean, churn_flag_90d boolean,
        churn_reason string, churn_date date
    """,
    optional=("home_product", "churn_reason", "churn_date"),
)

SERVICE_REQUESTS = TableSpec(
    name="service_requests",
    key=("sr_id",),
    ddl="""
        sr_id string, subscriber_id string, circle string, circle_code string, product string,
        sr_category string, sr_subcategory string, channel string, raised_date date, sla_days int,
        resolution_days double, resolved_date timestamp_ntz, sla_breach_flag boolean,
        reopened_flag boolean, status string, csat_score double
    """,
    optional=("resolution_days", "resolved_date", "csat_score"),
)

NETWORK_SITES = TableSpec(
    name="network_sites",
    key=("site_id",),
    ddl="""
        site_id string, circle string, circle_code string, zone string, pin_code string,
        technology string, subscribers_served int, prb_utilisation_pct double, avg_sinr_db double,
        drop_call_rate_pct double, avg_throughput_mbps double, congestion_flag boolean, backhaul string
    """,
)

CIRCLE_MONTHLY_KPI = TableSpec(
    name="circle_monthly_kpi",
    key=("month_end", "circle_code"),
    grows=False,
    ddl="""
        month_end date, circle string, circle_code string, zone string, closing_base bigint,
        gross_adds bigint, churned_subscribers bigint, net_adds bigint, monthly_churn_pct double,
        arpu_inr double, data_traffic_pb double, port_in_requests bigint, port_out_requests bigint,
        complaints_logged int
    """,
)

CIRCLE_TARGETS = TableSpec(
    name="circle_targets",
    key=("circle_code",),
    grows=False,
    ddl="""
        circle string, circle_code string, zone string, base_aug_2026 bigint, churn_actual_pct double,
        arpu_actual_inr double, churn_ceiling_fy27_pct double, arpu_target_fy27_inr double,
        retention_budget_lakh double, budget_utilised_lakh double, circle_owner string,
        review_status string
    """,
)

OFFER_CATALOGUE = TableSpec(
    name="offer_catalogue",
    key=("offer_code",),
    grows=False,
    ddl="""
        offer_code string, offer_name string, target_segment string, arpu_band_inr string,
        discount_pct int, bonus_data_gb int, validity_days int, cost_per_sub_inr double,
        approval_status string, approved_circles string, valid_from date, valid_to date, owner string,
        expected_uplift_pct double
    """,
)

ASSISTANT_REQUESTS = TableSpec(
    name="assistant_requests",
    key=("request_id",),
    ddl="""
        request_id bigint, requested_at timestamp, user_id bigint, session_id bigint, question string,
        llm_name string, llm_response string, runtime_seconds double, db_rows int, db_error string
    """,
)

# The warehouse tables, which also form the allowlist for assistant queries.
BUSINESS_TABLES = (
    SUBSCRIBERS,
    SERVICE_REQUESTS,
    NETWORK_SITES,
    CIRCLE_MONTHLY_KPI,
    CIRCLE_TARGETS,
    OFFER_CATALOGUE,
)
BUSINESS_TABLE_NAMES = tuple(table.name for table in BUSINESS_TABLES)
