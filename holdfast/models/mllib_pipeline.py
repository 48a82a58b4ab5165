"""Import a random forest from a saved MLlib pipeline."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import OneHotEncoderModel, StringIndexerModel, VectorAssembler
from pyspark.sql import SparkSession

from holdfast.models.forest import Forest
from holdfast.models.mllib_nodes import NodeExporter
from holdfast.schema import NODE_SCHEMA, SUBSCRIBER_SPEC, FeatureSpec
from holdfast.sources.storage import Location
from holdfast.sources.tables import create_small_df

Slot = tuple[str, str | None]


def is_saved_pipeline(spark: SparkSession, path: str) -> bool:
    return all(
        (Location(spark, path) / subdir).exists() for subdir in ("metadata", "stages")
    )


def import_pipeline(
    spark: SparkSession, path: str, spec: FeatureSpec = SUBSCRIBER_SPEC
) -> Forest:
    """Load the forest from a pipeline of indexers, one-hot encoders, an assembler and a forest.

    Input columns are matched to features ignoring case and underscores, so a pipeline fitted on
    ``MonthlyCharges`` can score ``monthly_charges``.
    """
    *feature_stages, classifier = PipelineModel.load(path).stages
    slots = _trace_slots(feature_stages)
    if (
        not isinstance(classifier, RandomForestClassificationModel)
        or classifier.numClasses != 2
    ):
        raise ValueError(
            f"the pipeline at {path} does not end in a forest of two classes"
        )
    if len(slots) != classifier.numFeatures:
        raise ValueError(
            f"the slots of the pipeline at {path} cannot be traced to their columns"
        )

    features = {_normalize_name(name): name for name in spec.features}
    if unknown := sorted(
        {column for column, _ in slots if _normalize_name(column) not in features}
    ):
        raise ValueError(
            f"the pipeline at {path} uses unknown columns: {', '.join(unknown)}"
        )
    layout = create_small_df(
        spark,
        [
            (i, features[_normalize_name(column)], category)
            for i, (column, category) in enumerate(slots)
        ],
        "slot_no int, feature string, category string",
    )
    with NodeExporter(layout) as exporter:
        exporter.add(classifier)
        return Forest(exporter.table().select(*NODE_SCHEMA.names), layout, spec)


def _trace_slots(stages: list) -> list[Slot]:
    """Return the input column and category for each slot of the last assembled feature vector."""
    indexed: dict[str, list[Slot]] = {}
    encoded: dict[str, list[Slot]] = {}
    slots: list[Slot] = []
    for stage in stages:
        if isinstance(stage, StringIndexerModel):
            for (input_col, output_col), labels in zip(
                _column_pairs(stage), stage.labelsArray
            ):
                indexed[output_col] = [(input_col, category) for category in labels]
        elif isinstance(stage, OneHotEncoderModel):
            for (input_col, output_col), size in zip(
                _column_pairs(stage), stage.categorySizes
            ):
                encoded[output_col] = indexed.get(input_col, [])[
                    : size - stage.getDropLast()
                ]
        elif isinstance(stage, VectorAssembler):
            columns = stage.getInputCols()
            slots = [
                slot
                for column in columns
                for slot in encoded.get(column, [(column, None)])
            ]
        else:
            raise ValueError(
                f"a pipeline with a {type(stage).__name__} cannot be imported"
            )
    return slots


def _column_pairs(
    stage: StringIndexerModel | OneHotEncoderModel,
) -> list[tuple[str, str]]:
    if stage.isSet("inputCols"):
        return list(zip(stage.getInputCols(), stage.getOutputCols()))
    return [(stage.getInputCol(), stage.getOutputCol())]


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()
