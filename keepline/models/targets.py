"""Prediction targets and their labels, eligible populations and feature columns."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from keepline.operators.frames import columns_of
from keepline.sources.tables import require_columns

# Columns that cause target leakage, mapped to the reason.
LEAKAGE_COLUMNS = {
    "mnp_enquiry_flag": "Asking to move the number is already part of leaving",
    "churn_reason": "Known only after the subscriber has left",
    "churn_date": "Known only after the subscriber has left",
}

_ALWAYS_EXCLUDED_COLUMNS = {
    "subscriber_id": "Identifies the subscriber and says nothing about behaviour",
    "join_date": "Already expressed by tenure_months",
    **LEAKAGE_COLUMNS,
    "churn_flag_30d": "An outcome that lies after the snapshot",
    "churn_flag_90d": "An outcome that lies after the snapshot",
}


@dataclass(frozen=True)
class Features:
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical


@dataclass(frozen=True)
class Target:
    """A prediction target: the subscriber column ``flag``, predicted from all columns not in ``excluded``.

    If ``asked_of`` is set, the population is limited to rows where that column is true and the label is not null.
    """

    outcome: str
    flag: str
    excluded: Mapping[str, str]
    asked_of: str | None = None

    @property
    def actual(self) -> str:
        return f"actual_{self.outcome}"

    @property
    def probability(self) -> str:
        return f"{self.outcome}_probability"

    @property
    def predicted(self) -> str:
        return f"predicted_{self.outcome}"

    @property
    def membership(self) -> str:
        """The SQL predicate that selects the population."""
        return (
            f"{self.asked_of} and {self.flag} is not null" if self.asked_of else "true"
        )

    def features(self, subscribers: DataFrame) -> Features:
        """Split the feature columns into numeric and categorical (strings and booleans)."""
        features_df = subscribers.drop(*self.excluded)
        numeric_cols = tuple(columns_of(features_df, NumericType))
        return Features(
            numeric_cols,
            tuple(name for name in features_df.columns if name not in numeric_cols),
        )

    def population(self, subscribers: DataFrame) -> DataFrame:
        require_columns(
            subscribers, filter(None, (self.flag, self.asked_of)), "subscribers"
        )
        return subscribers.filter(self.membership)

    def labelled(self, subscribers: DataFrame) -> DataFrame:
        """Return ``subscriber_id``, the 0/1 ``label`` and the features for the population, without deduplicating."""
        label = col(self.flag).cast("int").alias("label")
        return self.population(subscribers).select(
            "subscriber_id", label, *self.features(subscribers).names
        )


CHURN = Target(
    outcome="churn", flag="churn_flag_30d", excluded=_ALWAYS_EXCLUDED_COLUMNS
)

OFFER_RESPONSE = Target(
    outcome="response",
    flag="offer_redeemed_90d",
    excluded={
        **_ALWAYS_EXCLUDED_COLUMNS,
        "offer_exposed_90d": "True for the whole population",
        "offer_redeemed_90d": "The outcome to be predicted",
    },
    asked_of="offer_exposed_90d",
)
