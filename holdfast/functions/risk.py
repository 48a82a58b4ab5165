"""Map churn probabilities to the class names and risk tiers used by the retention team."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, when

# Class and tier names used in scored output.
WILL_CHURN = "WILL CHURN"
WILL_RETAIN = "WILL RETAIN"
HIGH_RISK = "HIGH RISK"
MEDIUM_RISK = "MEDIUM RISK"
LOW_RISK = "LOW RISK"

PROBABILITY_PLACES = 4


@dataclass(frozen=True)
class TierThresholds:
    """Minimum rounded probabilities for the high and medium risk tiers."""

    high: float = 0.75
    medium: float = 0.5

    def __post_init__(self) -> None:
        if not 0 <= self.medium <= self.high <= 1:
            raise ValueError(
                f"tier limits must satisfy 0 <= medium <= high <= 1, got {self}"
            )


DEFAULT_TIERS = TierThresholds()


def rounded_probability(probability: Column | str) -> Column:
    """Round a probability half up by its decimal representation, so 0.74995 becomes 0.75.

    Comparing against the double nearest to the midpoint gives the same result as ``round`` but
    avoids its per-row string and BigDecimal conversions.
    """
    value = col(probability) if isinstance(probability, str) else probability
    factor = 10**PROBABILITY_PLACES
    floored = floor(value * factor)
    return (
        when(value >= (floored + 0.5) / factor, floored + 1).otherwise(floored) / factor
    )


def is_predicted_churn(probability: Column) -> Column:
    """Return whether churn is the predicted class. Exactly 0.5 is classified as retained."""
    return probability > 0.5


def predicted_label(probability: Column) -> Column:
    return is_predicted_churn(probability).cast("double")


def predicted_class_name(probability: Column) -> Column:
    return when(is_predicted_churn(probability), WILL_CHURN).otherwise(WILL_RETAIN)


def risk_tier(
    rounded_prob: Column, thresholds: TierThresholds = DEFAULT_TIERS
) -> Column:
    """Assign a risk tier from the rounded probability, so it matches the displayed value."""
    return (
        when(rounded_prob >= thresholds.high, HIGH_RISK)
        .when(rounded_prob >= thresholds.medium, MEDIUM_RISK)
        .otherwise(LOW_RISK)
    )


def is_high_risk() -> Column:
    """Return whether a scored row's stored ``risk_tier`` is high risk."""
    return col("risk_tier") == HIGH_RISK
