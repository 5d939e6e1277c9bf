"""The survival ensemble as a stage of a Spark ML pipeline."""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsecast.models.ensemble import Ensemble
from lapsecast.models.recipe import Recipe
from lapsecast.operators.sampling import assign_folds
from lapsecast.settings import LABEL_COLUMNS
from lapsecast.sources.scratch import materialize


class _EnsembleParams(HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    folder = Param(
        Params._dummy(),
        "folder",
        "where the trees and baselines are stored",
        TypeConverters.toString,
    )

    def _with_features(self, dataset: DataFrame, *passthrough_cols: str) -> DataFrame:
        return dataset.select(
            "account_id",
            *passthrough_cols,
            vector_to_array(self.getFeaturesCol(), "float32").alias("features"),
        )


class SurvivalEnsembleModel(Model, _EnsembleParams):
    """Predicts risk, p30, p60 and p90, averaged across folds, with one row per account and model.

    Saving this stage persists the folder path; the trees in that folder are not copied.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ensemble = Ensemble.load(dataset.sparkSession, self.getOrDefault(self.folder))
        return ensemble.predict(self._with_features(dataset)).drop("split", "fold")


class SurvivalEnsemble(Estimator, _EnsembleParams):
    """Cross-validates a recipe on rows with account_id, duration_days, event_flag and a feature vector."""

    recipe = Param(
        Params._dummy(),
        "recipe",
        "the training recipe as JSON",
        TypeConverters.toString,
    )

    def __init__(
        self,
        folder: str | None = None,
        recipe: Recipe = Recipe(),
        features_col: str = "features",
    ):
        super().__init__()
        self._set(
            folder=folder,
            recipe=json.dumps(recipe.to_document()),
            featuresCol=features_col,
        )

    def _fit(self, dataset: DataFrame) -> SurvivalEnsembleModel:
        folder = self.getOrDefault(self.folder)
        if not folder:
            raise ValueError("SurvivalEnsemble needs a folder to store its models in")
        recipe = Recipe.from_document(json.loads(self.getOrDefault(self.recipe)))
        folds = assign_folds(
            dataset.select("account_id", *LABEL_COLUMNS), recipe.folds, recipe.seed
        )
        training_data = materialize(
            folds.join(self._with_features(dataset), "account_id")
        )
        num_features = training_data.agg(F.max(F.size("features"))).first()[0] or 0
        Ensemble.fit(
            training_data,
            [f"{self.getFeaturesCol()}_{i}" for i in range(num_features)],
            recipe,
            folder,
        )
        return self._copyValues(SurvivalEnsembleModel())
