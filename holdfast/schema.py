"""Column roles and explicit schemas for all job inputs."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE, _INSTANT = DoubleType(), TimestampType()


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles of a labelled table, used for cleaning, encoding and training.

    ``median_filled`` lists the numeric columns that arrive as strings and are imputed with the
    median during training. ``missing_text`` is the fill value for null strings.
    """

    id_column: str
    label_column: str
    categoricals: tuple[str, ...]
    numerics: tuple[str, ...]
    median_filled: tuple[str, ...] = ()
    positive_label: str = "Yes"
    negative_label: str = "No"
    missing_text: str = "No"

    def __post_init__(self) -> None:
        if not (self.categoricals and self.numerics):
            raise ValueError(
                "a model needs at least one categorical and one numeric feature"
            )
        if not set(self.median_filled) <= set(self.numerics):
            raise ValueError("only numerics can be filled with their median")

    @property
    def features(self) -> tuple[str, ...]:
        return self.categoricals + self.numerics


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# The columns of a customer record, in CSV delivery order.
_RECORD_FIELDS = {
    "customer_id": _TEXT,
    "gender": _TEXT,
    "senior_citizen": _INT,
    "partner": _TEXT,
    "dependents": _TEXT,
    "tenure": _INT,
    "phone_service": _TEXT,
    "multiple_lines": _TEXT,
    "internet_service": _TEXT,
    "online_security": _TEXT,
    "online_backup": _TEXT,
    "device_protection": _TEXT,
    "tech_support": _TEXT,
    "streaming_tv": _TEXT,
    "streaming_movies": _TEXT,
    "contract": _TEXT,
    "paperless_billing": _TEXT,
    "payment_method": _TEXT,
    "monthly_charges": _DOUBLE,
    "total_charges": _DOUBLE,
}
_DELIVERY_FIELDS = {"batch_id": _LONG, "exported_at": _INSTANT}

# The columns of a scored record, in output order.
_SCORED_FIELDS = {
    "customer_id": _TEXT,
    "tenure": _INT,
    "contract": _TEXT,
    "monthly_charges": _DOUBLE,
    "internet_service": _TEXT,
    "churn_probability": _DOUBLE,
    "churn_prediction": _TEXT,
    "risk_tier": _TEXT,
    "processed_at": _INSTANT,
}

DELIVERY_COLUMNS = tuple(_DELIVERY_FIELDS)

RECORD_SCHEMA = _build_schema(_RECORD_FIELDS)
EXTRACT_SCHEMA = _build_schema(
    _RECORD_FIELDS | {"total_charges": _TEXT, "churn": _TEXT}
)
FEED_SCHEMA = _build_schema(_RECORD_FIELDS | _DELIVERY_FIELDS)
SCORED_SCHEMA = _build_schema(_SCORED_FIELDS)
ALERT_SCHEMA = _build_schema({"customer_id": _TEXT, "alert_date": DateType()})
LANDING_SCHEMA = _build_schema(
    {"file_path": _TEXT, "modified_at": _INSTANT, "file_text": _TEXT}
)
HOLDOUT_SCHEMA = _build_schema(
    {
        "example_id": _LONG,
        "model_name": _TEXT,
        "churned": _DOUBLE,
        "raw_prediction": ArrayType(_DOUBLE),
        "probability": ArrayType(_DOUBLE),
    }
)
NODE_SCHEMA = _build_schema(
    {
        "node_id": _LONG,
        "tree_id": _LONG,
        "node_depth": _INT,
        "feature": _TEXT,
        "category": _TEXT,
        "threshold": _DOUBLE,
        "left_id": _LONG,
        "right_id": _LONG,
        "gain": _DOUBLE,
        "retain_weight": _DOUBLE,
        "churn_weight": _DOUBLE,
    }
)

SUBSCRIBER_SPEC = FeatureSpec(
    id_column="customer_id",
    label_column="churn",
    categoricals=tuple(
        name
        for name, dtype in _RECORD_FIELDS.items()
        if dtype == _TEXT and name != "customer_id"
    ),
    numerics=tuple(name for name, dtype in _RECORD_FIELDS.items() if dtype != _TEXT),
    median_filled=("total_charges",),
)

# Numeric features whose distributions are profiled in the exploration reports.
CONTINUOUS_FEATURES = ("tenure", "monthly_charges", "total_charges")


def build_scored_schema(extra_columns: tuple[str, ...] = ()) -> StructType:
    """Return the scored output schema plus ``extra_columns`` (``model_name`` or feed columns)."""
    column_types = _RECORD_FIELDS | _DELIVERY_FIELDS | {"model_name": _TEXT}
    return _build_schema(
        _SCORED_FIELDS | {name: column_types[name] for name in extra_columns}
    )
