"""Preprocessing statistics, feature matrices and the train-and-score flows.

Training tables are written to the shared folder before fitting: MLlib reads
them many times, and a stored table survives lost executors where a cache
would be recomputed.  Fitted pipelines are saved beside them and scoring
loads the saved model, so predictions never refit anything.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.jobs import drives as D
from wearline.jobs import trucks as T
from wearline.learn.decisions import add_decisions
from wearline.learn.pipeline import (
    FEATURES, CostEvaluator, PreprocessConfig, add_balanced_weight, balanced_weights, generic_pipeline, one_part_per_core,
    preprocess_stages, random_forest, with_label_double,
)
from wearline.learn.stages import MedianFillAndScale, MedianImputer, ModeImputer, most_frequent
from wearline.metrics.evaluation import PRED, TRUE, classification_report, confusion_matrix, run_summary
from wearline.operators.keys import ASSET
from wearline.operators.quality import column_roles, empty_columns
from wearline.operators.quantiles import quantile_table
from wearline.profiles import DRIVES, TRUCKS, get_profile
from wearline.sources.writers import output_dir, shared_dir, write_predictions, write_table
from wearline.streaming.tables import VersionedTable

TRUCK_SNAPSHOT_NUMERIC = [c for c in TRUCKS.value_cols if c != "split"]
DRIVE_FEATURES = list(D.FEATURES)


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """(column_name, q, n) per column with a value: exact quantiles of non-missing values."""
    return quantile_table(df, cols, probs)


def _train_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.snapshot_splits(spark, data_dir).where(F.col("split") == "train")


def truck_train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    q = column_quantiles(_train_snapshots(spark, data_dir), TRUCK_SNAPSHOT_NUMERIC, [0.5])
    return q.select("column_name", F.col("q")[0].alias("median"))


def truck_validation_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation snapshots with numeric gaps filled by the training medians."""
    model = MedianImputer(inputCols=TRUCK_SNAPSHOT_NUMERIC).fit(_train_snapshots(spark, data_dir))
    val = T.snapshot_splits(spark, data_dir).where(F.col("split") == "validation")
    kept = model.getInputCols()
    return model.transform(val).select("vehicle_id", *[c for c in TRUCK_SNAPSHOT_NUMERIC if c in kept])


def truck_spec_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_frequent(_train_snapshots(spark, data_dir), list(TRUCKS.spec_cols))


def _trend_roles(table: DataFrame) -> tuple[list[str], list[str]]:
    feats = T.feature_names(table)
    empty = set(empty_columns(table, feats))
    return column_roles(table.select(*[c for c in feats if c not in empty]))


def truck_robust_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, quartiles and scale of each numeric trend-table feature, after median fill."""
    table = T.training_table(spark, data_dir)
    num = [c for c in T.feature_names(table) if c not in TRUCKS.spec_cols]
    scaler = MedianFillAndScale(inputCols=num).fit(table).stages[1]
    return spark.createDataFrame([(c, *found) for c, found in scaler.statistics().items()],
                                 "column_name string, median double, q25 double, q75 double, scale double")


def _fit_trend_preprocess(spark: SparkSession, data_dir: str):
    table = T.training_table(spark, data_dir)
    num, cat = _trend_roles(table)
    model = Pipeline(stages=preprocess_stages(num, cat)).fit(table)
    return model, num, cat


def truck_robust_scaled_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    model, num, _ = _fit_trend_preprocess(spark, data_dir)
    scaled = model.stages[0].transform(T.scoring_table(spark, data_dir))
    return scaled.select(ASSET, "split", *num)


def truck_spec_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spec column, its training categories after mode fill, numbered in code-point order."""
    table = T.training_table(spark, data_dir)
    spec = [c for c in TRUCKS.spec_cols if c in table.columns]
    filled = ModeImputer(inputCols=spec).fit(table).transform(table)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category"))
                                for c in spec]))
    vocab = filled.select(pairs.alias("p")).select("p.*").where(F.col("category").isNotNull()).distinct()
    pos = F.row_number().over(Window.partitionBy("column_name").orderBy("category")) - 1
    return vocab.select("column_name", pos.cast("int").alias("position"), "category")


def truck_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, _ = _fit_trend_preprocess(spark, data_dir)
    out = model.transform(T.scoring_table(spark, data_dir))
    return out.select(ASSET, "split", vector_to_array("features").alias("features"), "label")


def horizon_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_weights(D.horizon_set(spark, data_dir))


def _drive_feature_roles(train: DataFrame) -> tuple[list[str], list[str]]:
    empty = set(empty_columns(train, DRIVE_FEATURES))
    return column_roles(train.select(*[c for c in DRIVE_FEATURES if c not in empty]))


def drive_impute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    train = D.horizon_set(spark, data_dir)
    num, cat = _drive_feature_roles(train)
    med = column_quantiles(train, num, [0.5]).select("column_name", F.col("q")[0].alias("median"),
                                                     F.lit(None).cast("string").alias("mode"))
    modes = most_frequent(train, cat).select("column_name", F.lit(None).cast("double").alias("median"), "mode")
    return med.unionByName(modes)


def drive_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    train = D.horizon_set(spark, data_dir)
    num, cat = _drive_feature_roles(train)
    model = Pipeline(stages=preprocess_stages(num, cat, config=PreprocessConfig(scale=False))).fit(train)
    out = model.transform(D.eval_split(spark, data_dir))
    return out.select("split", "id", vector_to_array("features").alias("features"), "label")


# ----------------------------------------------------------------- flows


def _stored(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, str]:
    base = output_dir(spark, name)
    return write_table(df, os.path.join(base, "training_table")), base


#: Depth and bins of the flows' forests unless a call sets others; large tables can use deeper trees, up to 30.
MAX_DEPTH, MAX_BINS = 12, 64


def _fit_forest(train: DataFrame, profile, num: list[str], cat: list[str], trees: int, *, scale: bool,
                weight: bool = False, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS) -> PipelineModel:
    rf = random_forest(trees, seed=0, max_depth=max_depth, max_bins=max_bins, weight_col="weight" if weight else None)
    pipe = generic_pipeline(rf, profile, num, cat, scale=scale)
    data = one_part_per_core(with_label_double(train))
    if weight:
        data = add_balanced_weight(data)
    return pipe.fit(data)


def _predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn(PRED, F.col("prediction").cast("int"))


def _model_list(spark: SparkSession, flow: str, data_dir: str) -> VersionedTable:
    """Paths of the models that a flow has fitted on a data folder, the newest version last."""
    data = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    return VersionedTable(spark, os.path.join(shared_dir(spark), "wearline", "models", flow, data))


def _save_model(spark: SparkSession, flow: str, data_dir: str, model: PipelineModel, base: str) -> PipelineModel:
    """Save a fitted pipeline, list it once it is complete, and load it back."""
    path = os.path.join(base, "model")
    model.save(path)
    _model_list(spark, flow, data_dir).commit(spark.createDataFrame([(path,)], "path string"))
    return PipelineModel.load(path)


def _saved_model(spark: SparkSession, flow: str, data_dir: str) -> PipelineModel | None:
    known = _model_list(spark, flow, data_dir).read()
    return None if known is None else PipelineModel.load(known.first().path)


def _truck_main_model(spark: SparkSession, data_dir: str, *, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS) -> PipelineModel:
    train, base = _stored(spark, T.training_table(spark, data_dir), "truck_train_and_score")
    num, cat = _trend_roles(train)
    return _save_model(spark, "truck_main", data_dir, _fit_forest(train, TRUCKS, num, cat, 50, scale=True, max_depth=max_depth, max_bins=max_bins), base)


def truck_train_and_score(spark: SparkSession, data_dir: str, *, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS) -> DataFrame:
    """Main truck flow: trend training table, empty-column pruning, preprocessing with
    scaling, 50-tree forest; saves the fitted pipeline and writes test predictions."""
    model = _truck_main_model(spark, data_dir, max_depth=max_depth, max_bins=max_bins)
    test = T.scoring_table(spark, data_dir).where(F.col("split") == "test")
    preds = _predict(model, test).select(F.col(ASSET).alias("id"), F.col(PRED).alias("label"))
    return write_predictions(preds, os.path.join(output_dir(spark, "truck_predictions"), "predictions"))


def truck_model_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved main-flow truck model and the all-zero baseline on validation trucks; fits only if none is saved."""
    model = _saved_model(spark, "truck_main", data_dir) or _truck_main_model(spark, data_dir)
    val = T.scoring_table(spark, data_dir).where(F.col("split") == "validation")
    scored = _predict(model, val)
    pairs = scored.select(F.lit("model").alias("run"), F.col(ASSET).alias("id"),
                          F.col("label").cast("int").alias(TRUE), PRED)
    zero = val.select(F.lit("all_zero").alias("run"), F.col(ASSET).alias("id"),
                      F.col("label").cast("int").alias(TRUE), F.lit(0).alias(PRED))
    s = run_summary(pairs.unionByName(zero), TRUCKS.cost_matrix)
    return s.select(F.col("run").alias("predictor"), F.col("pairs").alias("trucks"), "accuracy",
                    "macro_f1", "total_cost")


def truck_cost_aware_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of lowest expected cost for each validation and test truck, by the saved main-flow model.

    Beside the scores it writes what this choice and the likeliest class cost on the validation trucks, and the test
    trucks' predictions.  Fits a model only if none is saved.
    """
    model = _saved_model(spark, "truck_main", data_dir) or _truck_main_model(spark, data_dir)
    base = output_dir(spark, "truck_cost_aware_scoring")
    decided = add_decisions(model.transform(T.scoring_table(spark, data_dir)), TRUCKS.cost_matrix)
    scores = write_table(decided.select(F.col(ASSET).alias("id"), "split", "probabilities", "likeliest", F.col("cheapest").alias("label"),
                                        "expected_cost", F.col("label").cast("int").alias(TRUE)), os.path.join(base, "scores"))
    rules = F.inline(F.array(*[F.struct(F.lit(c).alias("run"), F.col(c).alias(PRED)) for c in ("label", "likeliest")]))
    pairs = scores.where(F.col(TRUE).isNotNull()).select("id", TRUE, rules)
    write_table(run_summary(pairs, TRUCKS.cost_matrix), os.path.join(base, "validation_costs"))
    write_predictions(scores.where("split = 'test'"), os.path.join(base, "predictions"))
    return scores.drop(TRUE)


NOTEBOOK_EXCLUDE = ("split", "vehicle_id", "time_step", "in_study_repair", "length_of_study_time_step",
                    "rul", "label")


def truck_notebook_forest(spark: SparkSession, data_dir: str, *, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS) -> DataFrame:
    """Truck notebook flow: 200 trees on snapshots, validation report, two CSV exports."""
    splits = T.snapshot_splits(spark, data_dir)
    train, base = _stored(spark, splits.where(F.col("split") == "train"), "truck_notebook_forest")
    feats = [c for c in train.columns if c not in NOTEBOOK_EXCLUDE]
    empty = set(empty_columns(train, feats))
    num, cat = column_roles(train.select(*[c for c in feats if c not in empty]))
    model = _fit_forest(train, TRUCKS, num, cat, 200, scale=False, max_depth=max_depth, max_bins=max_bins)
    model.save(os.path.join(base, "model"))
    val = splits.where(F.col("split") == "validation")
    scored = _predict(model, val)
    pairs = scored.select(F.lit("model").alias("run"), F.col("vehicle_id").alias("id"),
                          F.col("label").cast("int").alias(TRUE), PRED)
    zero = val.select(F.lit("all_zero").alias("run"), F.col("vehicle_id").alias("id"),
                      F.col("label").cast("int").alias(TRUE), F.lit(0).alias(PRED))
    write_table(run_summary(pairs.unionByName(zero), TRUCKS.cost_matrix),
                os.path.join(base, "validation_report"))
    test = splits.where(F.col("split") == "test")
    preds = _predict(model, test).select(F.col("vehicle_id").alias("id"), F.col(PRED).alias("label"))
    write_predictions(test.select(F.col("vehicle_id").alias("id"), F.lit(0).alias("label")),
                      os.path.join(base, "all_zero_predictions"))
    return write_predictions(preds, os.path.join(base, "predictions"))


def _drive_forest(spark: SparkSession, data_dir: str, *, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS) -> PipelineModel:
    train, base = _stored(spark, D.horizon_set(spark, data_dir), "drive_train_and_score")
    num, cat = _drive_feature_roles(train)
    model = _fit_forest(train, DRIVES, num, cat, 200, scale=False, weight=True, max_depth=max_depth, max_bins=max_bins)
    return _save_model(spark, "drive_horizon", data_dir, model, base)


def drive_train_and_score(spark: SparkSession, data_dir: str, *, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS) -> DataFrame:
    """Drive notebook flow: class-balanced 200-tree forest on the 60-day run-up set,
    scored on validation and test drives with cost-sensitive metrics."""
    model, base = _drive_forest(spark, data_dir, max_depth=max_depth, max_bins=max_bins), output_dir(spark, "drive_evaluation")
    evals = D.eval_split(spark, data_dir)
    scored = _predict(model, evals)
    pairs = scored.select("split", F.lit("model").alias("run"), "id",
                          F.col("label").cast("int").alias(TRUE), PRED)
    write_table(confusion_matrix(pairs, DRIVES.cost_matrix, by=["split"]), os.path.join(base, "confusion"))
    write_table(classification_report(pairs, DRIVES.cost_matrix, by=["split"]), os.path.join(base, "report"))
    s = run_summary(pairs, DRIVES.cost_matrix, by=["split"])
    return s.select("split", F.col("pairs").alias("rows"), "accuracy", "macro_f1", "total_cost")


def drive_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest record of every test drive with the saved drive model; fits one only if none is saved."""
    model = _saved_model(spark, "drive_horizon", data_dir) or _drive_forest(spark, data_dir)
    test = D.eval_split(spark, data_dir).where(F.col("split") == "test")
    preds = _predict(model, test).select("id", F.col(PRED).alias("label"))
    return write_predictions(preds, os.path.join(output_dir(spark, "drive_batch_scoring"), "predictions"))


DRIVE_MAIN_EXCLUDE = (ASSET, "time", "failure", "failure_date", "days_to_failure", "label")


def drive_main_flow_train(spark: SparkSession, data_dir: str, *, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS) -> DataFrame:
    """Main drive flow: one row per drive, scaled preprocessing, 50-tree forest."""
    train, base = _stored(spark, D.training_table(spark, data_dir), "drive_main_flow")
    feats = [c for c in train.columns if c not in DRIVE_MAIN_EXCLUDE]
    empty = set(empty_columns(train, feats))
    num, cat = column_roles(train.select(*[c for c in feats if c not in empty]))
    model = _fit_forest(train, DRIVES, num, cat, 50, scale=True, max_depth=max_depth, max_bins=max_bins)
    model.save(os.path.join(base, "model"))
    evals = D.eval_trend_table(spark, data_dir)
    return _predict(model, evals).select("split", "id", F.col(PRED).alias("label"))


def main_flow(spark: SparkSession, data_dir: str, profile_name: str) -> DataFrame:
    """The main flow of the fleet that a profile name stands for."""
    flows = {TRUCKS.name: truck_train_and_score, DRIVES.name: drive_main_flow_train}
    return flows[get_profile(profile_name).name](spark, data_dir)


def parameter_search(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Cross-validated forest settings with truck-grouped folds, scored by total cost.

    Each truck's fold is a hash of its id, so no truck is split across folds.
    Preprocessing is fitted once per fold and serves every setting.
    """
    train, base = _stored(spark, T.training_table(spark, data_dir), "parameter_search")
    num, cat = _trend_roles(train)
    rf = random_forest(20, seed=0)
    grid = ParamGridBuilder().addGrid(rf.numTrees, [20, 50]).addGrid(rf.maxDepth, [5, 10]).build()
    data = with_label_double(train).withColumn("_fold", F.pmod(F.xxhash64(ASSET), F.lit(folds)).cast("int"))
    evaluator, costs = CostEvaluator(TRUCKS.cost_matrix), [0.0] * len(grid)
    for fold in range(folds):
        held = F.col("_fold") == fold
        prepared = Pipeline(stages=preprocess_stages(num, cat)).fit(data.where(~held))
        ready = write_table(prepared.transform(data).select("_fold", FEATURES, "label_d"), os.path.join(base, f"fold_{fold}"))
        for i, settings in enumerate(grid):
            model = rf.fit(one_part_per_core(ready.where(~held)), settings)
            costs[i] += evaluator.evaluate(model.transform(ready.where(held))) / folds
    best = costs.index(min(costs))
    rows = [(int(g[rf.numTrees]), int(g[rf.maxDepth]), cost, i == best) for i, (g, cost) in enumerate(zip(grid, costs))]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, mean_fold_cost double, chosen boolean")
