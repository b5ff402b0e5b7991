"""Training, explanation and validation of the forecast models.

Each call trains anew and writes its run (models with their feature lists, scaler, metrics)
into a fresh folder. A run that is to serve forecasts is published in a model registry, from
which :mod:`barsmith.plans.serving` loads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.models import sequence, shapley, trees
from barsmith.models.registry import Registry
from barsmith.operators import scaling
from barsmith.operators.forecasts import feature_importance, prune_features
from barsmith.operators.features import feature_table
from barsmith.plans import jobs
from barsmith.schema import HORIZON_STEPS, MODEL_FEATURES
from barsmith.session import materialize, work_folder
from barsmith.sources.tables import load

TREE_PARAMS = trees.TreeParams()
TREES, SEQUENCE = "horizon-trees", "sequence"  # names in the registry


def _features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scaled feature rows of the stored bars and the scaler fitted to them."""
    return jobs.fitted_features(load(spark, base_dir, "stored_bars"))


def _parts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Training rows, validation rows with a next close, and the scaler."""
    scaled, scaler = _features(spark, base_dir)
    rows = trees.prepare_training(scaled)
    return (rows.where("split = 'train'"), rows.where("split = 'validation' and target_1 is not null"), scaler)


def train_multi_horizon(spark: SparkSession, scaled: DataFrame, scaler: DataFrame, folder: str,
                        params: trees.TreeParams = TREE_PARAMS, steps: int = HORIZON_STEPS) -> DataFrame:
    """One model per step; writes models, scaler, validation predictions and metrics to ``folder``."""
    sup = trees.prepare_training(scaled, steps)
    models = trees.fit_horizons(sup.where("split = 'train'"), range(1, steps + 1), params)
    trees.save_horizons(spark, models, MODEL_FEATURES, f"{folder}/models")
    scaler.write.parquet(f"{folder}/scaler")
    trees.validation_predictions(sup, models, MODEL_FEATURES, scaler).write.parquet(f"{folder}/validation_predictions")
    pred = spark.read.parquet(f"{folder}/validation_predictions")
    trees.metrics_by_step(pred).write.parquet(f"{folder}/validation_metrics")
    return pred


def train_multi_horizon_trees(spark: SparkSession, base_dir: str, params: trees.TreeParams = TREE_PARAMS,
                              registry: Registry | None = None) -> DataFrame:
    """One boosted-tree model per horizon 1-12, validated on the later part of each series and published."""
    folder = work_folder(spark, "horizon-trees")
    pred = train_multi_horizon(spark, *_features(spark, base_dir), folder, params)
    (registry or Registry.of_tables(spark, base_dir)).publish(TREES, folder)
    return pred


def explain_next_bar(spark: SparkSession, base_dir: str, folder: str, params: trees.TreeParams = TREE_PARAMS):
    """Fit the next-bar model and write its attributions for all validation rows.

    Returns training rows, validation rows, scaler and the model.
    """
    train, val, scaler = _parts(spark, base_dir)
    model = trees.fit_horizons(train, [1], params)[1]
    trees.save_horizons(spark, {1: model}, MODEL_FEATURES, f"{folder}/first")
    shapley.shapley_values(val, train, f"{folder}/first/step_1", MODEL_FEATURES).write.parquet(f"{folder}/attributions")
    return train, val, scaler, model


def train_single_step_trees(spark: SparkSession, base_dir: str, params: trees.TreeParams = TREE_PARAMS) -> DataFrame:
    """Next-bar model, explained, pruned of weak features and refitted; validation predictions."""
    folder = work_folder(spark, "next-bar-trees")
    train, val, scaler, first = explain_next_bar(spark, base_dir, folder, params)
    places = spark.createDataFrame(list(zip(MODEL_FEATURES, range(len(MODEL_FEATURES)))),
                                   "feature string, feature_pos int")
    phi = spark.read.parquet(f"{folder}/attributions").join(places, "feature").withColumn("run_id", F.lit(1).cast("long"))
    prune_features(feature_importance(phi)).write.parquet(f"{folder}/pruning")
    kept = [r.feature for r in spark.read.parquet(f"{folder}/pruning").where("not dropped").orderBy("feature_pos").collect()]
    refit = trees.fit_horizons(train, [1], params, features=kept)[1]
    trees.save_horizons(spark, {1: refit}, kept, f"{folder}/refit")
    predictions = {"first": trees.validation_predictions(val, {1: first}, MODEL_FEATURES, scaler),
                   "refit": trees.validation_predictions(val, {1: refit}, kept, scaler)}
    for name, pred in predictions.items():
        pred.write.parquet(f"{folder}/validation_predictions/model={name}")
    saved = spark.read.parquet(f"{folder}/validation_predictions")
    for name in predictions:
        trees.metrics_by_step(saved.where(F.col("model") == name)).write.parquet(f"{folder}/validation_metrics/model={name}")
    return saved.where("model = 'refit'").drop("model")


def shap_attributions(spark: SparkSession, base_dir: str, params: trees.TreeParams = TREE_PARAMS) -> DataFrame:
    """Shapley attributions of the next-bar model on its validation rows."""
    folder = work_folder(spark, "attributions")
    explain_next_bar(spark, base_dir, folder, params)
    return spark.read.parquet(f"{folder}/attributions").select("symbol", "timestamp", "feature", "phi")


def early_stopping_trees(spark: SparkSession, base_dir: str, patience: int = 5, min_gain: float = 1e-4,
                         params: trees.TreeParams = TREE_PARAMS) -> DataFrame:
    """Losses per boosting round, ended after ``patience`` rounds without a gain of over ``min_gain``.

    Trees are added one by one to those that exist; the model of the best round is saved.
    """
    folder = work_folder(spark, "early-stopping")
    train, val, _ = _parts(spark, base_dir)
    model, curve = trees.boost_until_stalled(train, val, "target_1", params, patience, min_gain)
    trees.save_horizons(spark, {1: model}, MODEL_FEATURES, f"{folder}/best")
    best = min(curve, key=lambda row: (row[2], row[0]))[0]
    rows = [(number, train_loss, loss, number == best) for number, train_loss, loss in curve]
    spark.createDataFrame(rows, "round int, train_loss double, validation_loss double, is_best boolean").write.parquet(
        f"{folder}/curve")
    return spark.read.parquet(f"{folder}/curve")


def train_sequence_forecaster(spark: SparkSession, base_dir: str, registry: Registry | None = None) -> DataFrame:
    """Learn the next 12 closes from 48-bar windows of scaled features under absolute loss, and publish."""
    folder = work_folder(spark, "sequence")
    scaled, scaler = _features(spark, base_dir)
    pred = sequence.train_job(spark, scaled, scaler, folder)
    scaler.write.parquet(f"{folder}/scaler")
    (registry or Registry.of_tables(spark, base_dir)).publish(SEQUENCE, folder)
    return pred


def tune_sequence_forecaster(spark: SparkSession, base_dir: str, trials: int = 100, seed: int = 42) -> DataFrame:
    """Seeded search over sequence-forecaster settings, scored on the validation windows."""
    scaled, _ = _features(spark, base_dir)
    return sequence.tune_job(spark, scaled, work_folder(spark, "sequence-tuning"), trials, seed)


def planted_signal_importance(spark: SparkSession, bars: DataFrame, extra_features=("noise",),
                              params: trees.TreeParams = TREE_PARAMS) -> DataFrame:
    """Train the horizon models on ``bars`` plus extra input columns; rank inputs by attribution.

    ``bars`` carries the bar columns and ``extra_features``. Features are
    built and scaled as in the feature store (extras scaled too), the twelve
    step models are trained as in :func:`train_multi_horizon`, and each
    input's importance is its mean absolute Shapley value for the next-bar
    model over the validation rows. Per-step validation MAE and the MAE of
    predicting each series' mean training target are written beside the models.
    """
    folder = work_folder(spark, "planted-signal")
    extra = list(extra_features)
    feats = MODEL_FEATURES + extra
    rows = scaling.complete_rows(feature_table(bars)).join(
        bars.select("symbol", "timestamp", *extra), ["symbol", "timestamp"])
    rows = materialize(rows)
    scaler = materialize(scaling.scaler_fit(rows, columns=feats))
    scaled = scaling.scaler_transform(rows, scaler, columns=feats)
    sup = trees.prepare_training(scaled)
    train = sup.where(F.col("split") == "train")
    models = trees.fit_horizons(train, range(1, HORIZON_STEPS + 1), params, features=feats)
    trees.save_horizons(spark, models, feats, f"{folder}/models")
    pred = trees.validation_predictions(sup, models, feats, scaler)
    base = train.select("symbol", *[F.col(f"target_{k}") for k in range(1, HORIZON_STEPS + 1)])
    base = base.groupBy("symbol").agg(*[F.avg(f"target_{k}").alias(f"b_{k}") for k in range(1, HORIZON_STEPS + 1)])
    base = trees.to_price(base, scaler, [f"b_{k}" for k in range(1, HORIZON_STEPS + 1)])
    base_long = base.select("symbol", F.posexplode(F.array(*[f"b_{k}" for k in range(1, HORIZON_STEPS + 1)]))
                            .alias("_p", "baseline")).select("symbol", (F.col("_p") + 1).alias("step"), "baseline")
    mae = (pred.join(base_long, ["symbol", "step"])
           .groupBy("step").agg(F.avg(F.abs(F.col("prediction") - F.col("actual"))).alias("mae"),
                                F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_mae")))
    mae.write.parquet(f"{folder}/validation_mae")
    val = sup.where((F.col("split") == "validation") & F.col("target_1").isNotNull())
    phi = shapley.shapley_values(val, train, f"{folder}/models/step_1", feats)
    phi.write.parquet(f"{folder}/attributions")
    return (spark.read.parquet(f"{folder}/attributions").groupBy("feature")
            .agg(F.avg(F.abs("phi")).alias("importance")))
