"""``pyspark.ml`` wrappers for the boosted trees, for use in a ``Pipeline`` or a hyperparameter search."""

from __future__ import annotations

import json
from dataclasses import asdict, astuple, fields

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from roadpulse.models.boosting import fit_boosted
from roadpulse.models.ensemble import ModelInput, Node, TreeModel
from roadpulse.models.settings import BoostingSettings


class BoostedTreesRegressor(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Regressor trained directly on the numeric ``inputCols``. Hyperparameters mirror :class:`BoostingSettings`."""

    trees = Param(Params._dummy(), "trees", "number of trees", TypeConverters.toInt)
    learning_rate = Param(
        Params._dummy(),
        "learning_rate",
        "factor on every leaf value",
        TypeConverters.toFloat,
    )
    max_depth = Param(
        Params._dummy(),
        "max_depth",
        "most splits from root to leaf",
        TypeConverters.toInt,
    )
    row_share = Param(
        Params._dummy(), "row_share", "share of rows per tree", TypeConverters.toFloat
    )
    feature_share = Param(
        Params._dummy(),
        "feature_share",
        "share of features per tree",
        TypeConverters.toFloat,
    )
    l1 = Param(
        Params._dummy(), "l1", "L1 penalty on leaf values", TypeConverters.toFloat
    )
    l2 = Param(
        Params._dummy(), "l2", "L2 penalty on leaf values", TypeConverters.toFloat
    )
    max_bins = Param(
        Params._dummy(), "max_bins", "most bins per feature", TypeConverters.toInt
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**asdict(BoostingSettings()))
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        settings = BoostingSettings(
            *(self.getOrDefault(field.name) for field in fields(BoostingSettings))
        )
        model = fit_boosted(
            dataset, self.getInputCols(), self.getLabelCol(), settings
        ).model
        return BoostedTreesModel(
            ensemble=json.dumps(astuple(model)), predictionCol=self.getPredictionCol()
        )


class BoostedTreesModel(
    Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fitted ensemble. The trees are stored in a JSON param, so they are saved and loaded with the pipeline."""

    ensemble = Param(
        Params._dummy(), "ensemble", "the fitted model as JSON", TypeConverters.toString
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    @property
    def tree_model(self) -> TreeModel:
        inputs, trees, *scalar_fields = json.loads(self.getOrDefault(self.ensemble))
        nodes = tuple(tuple(map(Node._make, tree)) for tree in trees)
        return TreeModel(tuple(map(ModelInput._make, inputs)), nodes, *scalar_fields)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.tree_model.predict(dataset, self.getPredictionCol())
