"""Gradient-boosted ceiling model, trained on unconstrained outlets and applied to constrained ones."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from brimline.enrichment.external import EXTERNAL_PREFIXES
from brimline.estimation.rules import (
    MAX_VOLUME_COLUMN,
    P95_VOLUME_COLUMN,
    ConstraintRule,
    has_history,
)
from brimline.functions.numbers import clip, is_finite
from brimline.operators.boosted_trees import fit_boosted_trees
from brimline.operators.forest import Forest
from brimline.operators.frames import (
    explode_records,
    materialize,
    materialize_with_metrics,
    training_task_count,
)
from brimline.operators.quantiles import column_quantiles
from brimline.session import computed_once

log = logging.getLogger(__name__)

FEATURE_PREFIXES = (
    "txn_",
    "outlet_",
    "geo_",
    "dist_",
    "province_",
    "cal_",
    *EXTERNAL_PREFIXES,
)
# Near-proxies for the target, excluded to prevent target leakage.
LEAKING_FEATURES = (
    P95_VOLUME_COLUMN,
    "txn_p90_monthly_volume",
    MAX_VOLUME_COLUMN,
    "txn_total_volume_all",
)


@dataclass(frozen=True)
class BoostingSettings:
    """Model hyperparameters. ``input_share`` is the fraction of features sampled at each split."""

    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    input_share: float = 0.8
    seed: int = 42


def select_feature_columns(features: DataFrame) -> list[str]:
    """Return the numeric and boolean columns eligible as model features, in schema order."""
    return [
        field.name
        for field in features.schema
        if field.name.startswith(FEATURE_PREFIXES)
        and field.name not in LEAKING_FEATURES
        and isinstance(field.dataType, (NumericType, BooleanType))
    ]


@dataclass(frozen=True)
class CeilingModel:
    """Predicts an outlet's p95 monthly volume. Has no trees if the training set was empty."""

    fitted: PipelineModel

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        train_filter: Column,
        inputs: Sequence[str] | None = None,
        settings: BoostingSettings = BoostingSettings(),
    ) -> CeilingModel:
        """Fit on the rows that match ``train_filter`` and have a finite target."""
        inputs = select_feature_columns(features) if inputs is None else list(inputs)
        assembler = VectorAssembler(
            inputCols=[_get_input_alias(name) for name in inputs], outputCol="_vector"
        )
        flagged_df = features.withColumn(
            "_train", train_filter & is_finite(col(P95_VOLUME_COLUMN))
        )
        feature_array = _build_finite_feature_array(inputs).alias("_values")
        vectors_df, counts = materialize_with_metrics(
            flagged_df.select("outlet_id", "_train", feature_array, P95_VOLUME_COLUMN),
            training=count_if("_train"),
            others=count_if(~col("_train")),
        )
        train_count = counts["training"]
        log.info(
            "Training on %d outlets; %d are constrained or held back",
            train_count,
            counts["others"],
        )
        if not train_count:
            return cls(PipelineModel([assembler]))

        # Each tree is a Spark job, so use few, large partitions. Fixed partitioning and
        # row order make the fit reproducible.
        num_partitions = training_task_count(
            train_count, fewest_rows=8_000, most_rows=500_000
        )
        train_df = vectors_df.where("_train").repartition(num_partitions, "outlet_id")
        sorted_df = materialize(train_df.sortWithinPartitions("outlet_id"))
        gbt_model = fit_boosted_trees(
            sorted_df, col("_values"), col(P95_VOLUME_COLUMN), **asdict(settings)
        )
        gbt_model.setFeaturesCol("_vector").setPredictionCol("ml_prediction")
        return cls(PipelineModel([assembler, gbt_model]))

    @classmethod
    def load(cls, path: str) -> CeilingModel:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model and its ordered feature names. ``path`` must not already exist."""
        self.fitted.save(path)

    @property
    def inputs(self) -> list[str]:
        return [
            name.removeprefix(_get_input_alias(""))
            for name in self.fitted.stages[0].getInputCols()
        ]

    @property
    def is_trained(self) -> bool:
        return len(self.fitted.stages) > 1

    @property
    def trees(self) -> GBTRegressionModel:
        return self.fitted.stages[1]

    @computed_once
    def forest(self) -> Forest:
        return Forest.of(self.trees)

    def input_values(self) -> Column:
        """Return the preprocessed feature array used for scoring."""
        return _build_finite_feature_array(self.inputs)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``ml_prediction``, which is null if the model is untrained."""
        missing_columns = [name for name in self.inputs if name not in features.columns]
        if missing_columns:
            raise ValueError(f"The feature table lacks model inputs: {missing_columns}")
        if not self.is_trained:
            return features.withColumn("ml_prediction", lit(None).cast("double"))
        return features.withColumn(
            "ml_prediction", self.forest.prediction(self.input_values())
        )

    def ceilings(self, features: DataFrame) -> DataFrame:
        """Add ``ml_prediction`` and ``m4_ml_ceiling``, flooring the latter at the outlet's p95."""
        return self.predict(features).withColumns(
            {
                "ml_prediction": coalesce("ml_prediction", P95_VOLUME_COLUMN),
                "m4_ml_ceiling": greatest("ml_prediction", P95_VOLUME_COLUMN),
            }
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return (feature, gain-based importance) pairs, most important first."""
        scores = self.trees.featureImportances.toArray() if self.is_trained else []
        return sorted(
            zip(self.inputs, map(float, scores)), key=lambda pair: (-pair[1], pair[0])
        )

    def top_inputs(self, spark: SparkSession, top_n: int = 5) -> DataFrame:
        """Return the ``top_n`` most important features as a DataFrame."""
        rows = [
            (rank, *entry)
            for rank, entry in enumerate(self.importances()[:top_n], start=1)
        ]
        return spark.createDataFrame(
            rows, "feature_rank int, feature string, importance double"
        )


def is_unconstrained() -> Column:
    """Return the training filter: outlets whose purchases reflect their true demand."""
    return ~ConstraintRule().constrained()


def predict_held_out(
    features: DataFrame,
    held_out: Column,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Score unconstrained outlets with a model trained without the ``held_out`` rows.

    ``baseline`` is a naive prediction: the median target of the training split.
    """
    unconstrained_df = features.where(is_unconstrained()).withColumn(
        "held_out", held_out
    )
    model = CeilingModel.fit(unconstrained_df, ~col("held_out"), settings=settings)
    (median,) = column_quantiles(
        unconstrained_df.where(~col("held_out")), P95_VOLUME_COLUMN, [0.5]
    )
    return model.predict(unconstrained_df).withColumn(
        "baseline", lit(median).cast("double")
    )


def held_out_errors(scored_df: DataFrame) -> DataFrame:
    """Compute MAE and RMSE for the model and baseline on the training and held-out splits."""
    errors_df = scored_df.select(
        "held_out",
        explode_records(
            {"predictor": name, "error": col(name) - col(P95_VOLUME_COLUMN)}
            for name in ("ml_prediction", "baseline")
        ),
    )
    return errors_df.groupBy("held_out", "predictor").agg(
        count("*").alias("outlets"),
        avg(F.abs("error")).alias("mean_absolute_error"),
        sqrt(avg(col("error") ** 2)).alias("root_mean_squared_error"),
    )


def predict_cold_start(
    features: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Add each outlet's ``cohort`` and a ``cold_ceiling`` predicted from non-transaction features."""
    established_cohort = when(is_unconstrained(), "training").otherwise("constrained")
    cohorts_df = features.withColumn(
        "cohort", when(has_history(), established_cohort).otherwise("cold")
    )
    inputs = [
        name for name in select_feature_columns(features) if not name.startswith("txn_")
    ]
    model = CeilingModel.fit(cohorts_df, col("cohort") == "training", inputs, settings)
    ceiling = clip(col("ml_prediction"), 0.0, math.inf)
    return model.predict(cohorts_df).withColumn("cold_ceiling", ceiling)


def _get_input_alias(name: str) -> str:
    return f"_input_{name}"


def _build_finite_feature_array(columns: Sequence[str]) -> Column:
    """Build an array of doubles from ``columns``, replacing null, NaN and infinity with 0."""
    # A separate condition per column would make codegen exceed the JVM method size limit.
    values = array(*[col(name).cast("double") for name in columns])
    return transform(values, lambda x: when(is_finite(x), x).otherwise(0.0))
