"""Source data ingestion: profiling, validation, cleaning and warehouse loading."""

from keepline.plans.intake.cleaning import churn_date_mismatches, clean_source_tables
from keepline.plans.intake.profiles import (
    approx_column_cardinality,
    numeric_summary,
    profile_source_tables,
    table_summary,
    top_category_values,
)
from keepline.plans.intake.quality import (
    orphan_service_requests,
    subscriber_logic_checks,
    subscriber_range_checks,
    validate_source_tables,
)
from keepline.plans.intake.refresh import refresh_warehouse
from keepline.plans.intake.text_export import (
    date_ranges,
    flag_spellings,
    load_subscriber_csv,
    reconcile_subscriber_copies,
)
from keepline.plans.intake.warehouse import export_load_files, load_warehouse_tables
from keepline.plans.intake.warehouse_checks import (
    table_key_checks,
    verify_warehouse_churn,
)

__all__ = [
    "approx_column_cardinality",
    "churn_date_mismatches",
    "clean_source_tables",
    "date_ranges",
    "export_load_files",
    "flag_spellings",
    "load_subscriber_csv",
    "load_warehouse_tables",
    "numeric_summary",
    "orphan_service_requests",
    "profile_source_tables",
    "reconcile_subscriber_copies",
    "refresh_warehouse",
    "subscriber_logic_checks",
    "subscriber_range_checks",
    "table_key_checks",
    "table_summary",
    "top_category_values",
    "validate_source_tables",
    "verify_warehouse_churn",
]
