"""One-hot encoding: map each category and numeric feature to a slot in the feature vector."""

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    col,
    concat,
    desc,
    expr,
    lit,
    nullifzero,
    size,
    when,
)

from holdfast.operators.lookup import FeatureLookup
from holdfast.operators.ordering import rank_materialized_rows
from holdfast.schema import SUBSCRIBER_SPEC, FeatureSpec
from holdfast.sources.storage import materialize
from holdfast.sources.tables import create_small_df

# MLlib rejects infinities, so clip to this limit. Two such values average without overflow.
_MAX_NUMERIC_VALUE = 1e300


def nominal_metadata(n_values: int) -> dict:
    """Build MLlib metadata for a nominal column with indices 0 to ``n_values`` - 1."""
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}


def unpivot_categoricals(
    df: DataFrame, id_cols: Sequence[str] = (), spec: FeatureSpec = SUBSCRIBER_SPEC
) -> DataFrame:
    """Unpivot categoricals into ``feature, category`` rows so one aggregation covers them all."""
    return df.unpivot(list(id_cols), list(spec.categoricals), "feature", "category")


def assign_slot_indices(
    materialized_df: DataFrame, spec: FeatureSpec = SUBSCRIBER_SPEC
) -> DataFrame:
    """Add ``slot_no``, ordered by feature position, then ``n_rows`` descending, then category."""
    feature_order = array_position(lit(list(spec.features)), col("feature"))
    order_by = [feature_order, desc("n_rows"), "category"]
    slots_df = rank_materialized_rows(materialized_df, order_by, "slot_no", start=0)
    return slots_df.withColumn("slot_no", col("slot_no").cast("int"))


def fit_slots(train_df: DataFrame, spec: FeatureSpec = SUBSCRIBER_SPEC) -> DataFrame:
    """Fit the vector layout: ``slot_no, feature, category, n_rows``; numerics have no category."""
    null_numeric_cols = dict.fromkeys(spec.numerics, lit(None).cast("string"))
    numeric_placeholders_df = create_small_df(
        train_df.sparkSession,
        [(name, None, 0) for name in spec.numerics],
        "feature string, category string, n_rows long",
    )
    counts_df = (
        train_df.withColumns(null_numeric_cols)
        .unpivot([], list(spec.features), "feature", "category")
        .withColumn("n_rows", lit(1))
        .unionByName(numeric_placeholders_df)
        .groupBy("feature", "category")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return assign_slot_indices(materialize(counts_df), spec)


class Encoding:
    """Applies a fitted slot layout to cleaned rows. Unseen categories encode as all zeros."""

    def __init__(self, slots: DataFrame, spec: FeatureSpec = SUBSCRIBER_SPEC) -> None:
        self.slots = slots
        self.spec = spec

    @classmethod
    def fit(
        cls, train_df: DataFrame, spec: FeatureSpec = SUBSCRIBER_SPEC
    ) -> "Encoding":
        return cls(fit_slots(train_df, spec), spec)

    @cached_property
    def _lookup(self) -> FeatureLookup:
        return FeatureLookup(self.slots.withColumnRenamed("slot_no", "value"))

    @property
    def widths(self) -> list[int]:
        return [self._lookup.n_categories(name) for name in self.spec.categoricals]

    @property
    def n_slots(self) -> int:
        return sum(self.widths) + len(self.spec.numerics)

    def _suffixed(self, suffix: str) -> list[str]:
        return [f"{name}_{suffix}" for name in self.spec.categoricals]

    def _with_slot_numbers(
        self, df: DataFrame, output_cols: Sequence[str]
    ) -> DataFrame:
        return self._lookup.attach(df, dict(zip(self.spec.categoricals, output_cols)))

    def index(self, df: DataFrame) -> DataFrame:
        """Replace each categorical with ``<name>_idx``: its rank from 0 to k-1, or k if unseen."""
        index_cols = self._suffixed("idx")
        offsets = accumulate(self.widths, initial=0)
        index_exprs = {
            index_col: expr(f"coalesce(`{index_col}` - {offset}, {width})")
            for index_col, offset, width in zip(index_cols, offsets, self.widths)
        }
        indexed_df = self._with_slot_numbers(df, index_cols).withColumns(index_exprs)
        return indexed_df.drop(*self.spec.categoricals)

    def with_sparse_arrays(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector as plain columns: ``n_slots``, ``slot_nos`` and ``slot_values``."""
        slot_cols = self._suffixed("slot")
        numeric_offset = sum(self.widths)
        numeric_values = [
            nullifzero(col(name).cast("double")) for name in self.spec.numerics
        ]
        numeric_slots = [
            when(value.isNotNull(), slot_no)
            for slot_no, value in enumerate(numeric_values, numeric_offset)
        ]
        ones = array_repeat(lit(1.0), size("_hot"))
        return (
            self._with_slot_numbers(df, slot_cols)
            .withColumn("_hot", array_compact(array(*slot_cols)))
            .select(
                *df.columns,
                lit(numeric_offset + len(numeric_values)).alias("n_slots"),
                concat("_hot", array_compact(array(*numeric_slots))).alias("slot_nos"),
                concat(ones, array_compact(array(*numeric_values))).alias(
                    "slot_values"
                ),
            )
        )

    def assemble(self, indexed_df: DataFrame) -> DataFrame:
        """Replace the columns added by ``index`` with the MLlib vector ``features``."""
        index_cols = self._suffixed("idx")
        one_hot_cols = self._suffixed("block")
        finite_cols = [f"{name}_finite" for name in self.spec.numerics]
        limit = _MAX_NUMERIC_VALUE
        clipped_cols = [
            expr(f"greatest(least(`{name}`, {limit}), -{limit}) AS `{finite_col}`")
            for name, finite_col in zip(self.spec.numerics, finite_cols)
        ]
        # Declaring the cardinality saves the encoder a pass over the data. The last index, which
        # the encoder drops, is reserved for unseen categories.
        nominal_cols = [
            indexed_df[index_col].alias(index_col, metadata=nominal_metadata(width + 1))
            for index_col, width in zip(index_cols, self.widths)
        ]
        other_cols = [name for name in indexed_df.columns if name not in index_cols]
        input_df = indexed_df.select(*other_cols, *nominal_cols, *clipped_cols)
        stages = [
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*one_hot_cols, *finite_cols], outputCol="features"
            ),
        ]
        return (
            Pipeline(stages=stages)
            .fit(input_df)
            .transform(input_df)
            .select(*other_cols, "features")
        )
