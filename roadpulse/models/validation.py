"""Model evaluation on held-out data: cross-validation and staged errors per boosting iteration."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.models.boosting import fit_cv_models
from roadpulse.models.ensemble import TreeModel
from roadpulse.models.kernels import feature_columns, tree_outputs
from roadpulse.models.settings import BoostingSettings
from roadpulse.operators.metrics import regression_metrics
from roadpulse.sources.scratch import scratch_scope
from roadpulse.sources.tables import create_small_df


def out_of_fold_predictions(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings,
    k: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return each materialized row in folds 1 to ``k`` once, with its out-of-fold ``prediction``."""
    models = fit_cv_models(rows, features, label, settings, k, keys)
    fold_predictions = (
        model.predict(rows.filter(F.col("fold") == fold))
        for fold, model in models.items()
    )
    # The explode blocks predicate pushdown on the prediction, which would evaluate every tree a second time.
    return reduce(DataFrame.union, fold_predictions).withColumn(
        "prediction", F.explode(F.array("prediction"))
    )


@scratch_scope()
def cross_validate(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings,
    k: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return regression metrics per ``fold``, all from the same ``k`` models. Empty input gives an empty result."""
    if rows.isEmpty():
        predictions_df = rows.withColumn("prediction", F.lit(None).cast("double"))
    else:
        predictions_df = out_of_fold_predictions(
            rows, features, label, settings, k, keys
        )
    metrics_df = regression_metrics(predictions_df, ["fold"], label)
    return create_small_df(
        rows.sparkSession, metrics_df.collect(), metrics_df.schema.toDDL()
    )


def staged_errors(model: TreeModel, rows: DataFrame, label: str) -> DataFrame:
    """Compute ``n``, ``mae`` and ``rmse`` per ``split`` using the first ``n_trees`` trees, for each count from 0.

    Each tree is evaluated once, and each batch emits only partial sums. Rows with no label or split are excluded.
    """
    trees = model.plain_trees()
    label_span = model.label_span
    base_prediction = model.label_min + model.label_span * model.base_score

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch["split"].unique().to_pylist():
                _, labels, *features = batch.filter(
                    pc.equal(batch["split"], split)
                ).columns
                contributions = (
                    label_span * values
                    for values in tree_outputs(trees, feature_columns(features))
                )
                partial_sums = [
                    dict(
                        split=split,
                        n_trees=n_trees,
                        n=len(error),
                        sizes=abs(error).sum(),
                        squares=error @ error,
                    )
                    for n_trees, error in enumerate(
                        accumulate(
                            contributions, initial=base_prediction - labels.to_numpy()
                        )
                    )
                ]
                yield pa.RecordBatch.from_pylist(partial_sums)

    eval_df = rows.dropna(subset=["split", label]).select(
        "split", F.col(label).cast("double"), *model.prepared_inputs()
    )
    sums_df = eval_df.mapInArrow(
        sum_errors,
        "split string, n_trees bigint, n bigint, sizes double, squares double",
    )
    n = F.sum("n")
    return sums_df.groupBy("split", F.col("n_trees").cast("int").alias("n_trees")).agg(
        n.alias("n"),
        (F.sum("sizes") / n).alias("mae"),
        F.sqrt(F.sum("squares") / n).alias("rmse"),
    )
