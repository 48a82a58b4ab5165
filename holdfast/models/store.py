"""Save and load models along with the metadata needed to score in another process."""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from holdfast.models.forest import Forest
from holdfast.models.mllib_pipeline import import_pipeline, is_saved_pipeline
from holdfast.models.naive_bayes import NaiveBayes
from holdfast.schema import NODE_SCHEMA, FeatureSpec
from holdfast.sources.snapshots import SnapshotStore
from holdfast.sources.tables import read_files

Model = Forest | NaiveBayes

_KINDS = {"forest": Forest, "naive_bayes": NaiveBayes}

# Default name for models saved without one.
STORED = "stored"


@dataclass(frozen=True)
class Deployment:
    """A named model and the medians used to impute its training data."""

    name: str
    model: Model
    medians: dict[str, float] = field(default_factory=dict)


def save_model(spark: SparkSession, deployment: Deployment, path: str) -> None:
    """Replace the model at ``path``. The previous version stays active until the save completes."""
    model = deployment.model
    SnapshotStore(spark, path).publish(
        model.tables(),
        kind=next(
            kind
            for kind, model_class in _KINDS.items()
            if isinstance(model, model_class)
        ),
        name=deployment.name,
        medians=deployment.medians,
        spec=vars(model.spec),
    )


def load_model(spark: SparkSession, path: str) -> Deployment:
    """Load a ``save_model`` snapshot, a saved MLlib pipeline, or a plain table of forest nodes."""
    store = SnapshotStore(spark, path)
    if snapshot := store.latest():
        metadata = snapshot.properties
        spec = FeatureSpec(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in metadata["spec"].items()
            }
        )
        model = _KINDS[metadata["kind"]](**snapshot.tables, spec=spec)
        return Deployment(metadata["name"], model, metadata["medians"])

    if is_saved_pipeline(spark, path):
        return Deployment(STORED, import_pipeline(spark, path))

    not_found_error = FileNotFoundError(
        f"no saved model at {path}; run the training job first"
    )
    if store.has_versions():
        raise not_found_error
    try:
        return Deployment(STORED, Forest(read_files(spark, path, NODE_SCHEMA)))
    except FileNotFoundError:
        raise not_found_error from None


def load_forest(spark: SparkSession, path: str) -> Forest:
    model = load_model(spark, path).model
    if not isinstance(model, Forest):
        raise ValueError(f"the model at {path} is no forest")
    return model
