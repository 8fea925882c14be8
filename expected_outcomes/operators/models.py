"""Make-probability models on MLlib: L2 logistic regression and random forest.

Training is distributed by MLlib: executors send gradients (logistic) or
split statistics (forest) to the driver, never attempt rows. Model outputs
(coefficients, importances, tuning scores) are a few dozen numbers and are
turned into small DataFrames.

Two choices keep the models equal in meaning to the classic formulation:

* Logistic regression minimises 0.5 |w|^2 + sum of log-losses (C = 1, the
  intercept unpenalised). MLlib averages the loss and by default penalises
  standardised coefficients, so the job passes regParam = 1 / (C n) and
  standardization=False, which is the same objective divided by n.
* The forest is a `RandomForestRegressor` on the 0/1 label. Variance
  reduction on a 0/1 label is proportional to the Gini decrease, and a leaf
  mean is the leaf's make share, so the prediction is a probability. The
  classifier would merge sibling leaves that vote the same class and flatten
  the probabilities. Each split considers floor(sqrt(14)) = 3 features. Its
  trees are grown from counts, see `operators.trees`: MLlib's own fit keeps a
  number per row and tree, which outgrows the executors' memory.
"""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from expected_outcomes.operators.trees import grid_accuracy, grow, probability, to_model
from expected_outcomes.schema import FEATURES, LABEL
from expected_outcomes.sources.storage import materialize

log = logging.getLogger(__name__)

TREE_GRID = [200, 300, 400, 500]
DEPTH_GRID = [2, 3, 4, 5]
TUNED_TREES = 200
TUNED_DEPTH = 5
FOREST_SEED = 7
BOOSTED_TREES = 50
BOOSTED_DEPTH = 4
BOOSTED_RATE = 0.2


def with_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def assembler(features: list[str] = FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


#: Training rows in a partition, from which the number of partitions follows.
ROWS_PER_PARTITION = 50_000


def stable_layout(df: DataFrame, partitions: int | None = None, key: str = "id") -> DataFrame:
    """Hash-partition by key and sort within partitions.

    A seeded forest draws its bootstrap per partition in row order, so the
    same seed reproduces the same forest only on the same layout; this fixes
    the layout independently of how the input arrived and of the session's
    settings. The rows are written first, so that counting them costs nothing.
    """
    rows = materialize(df, "training-rows")
    n = partitions or max(8, -(-rows.count() // ROWS_PER_PARTITION))
    return rows.repartition(n, key).sortWithinPartitions(key)


# ---------------------------------------------------------------- logistic

@dataclass
class LogisticFit:
    """Coefficients of a fitted logistic regression over named features."""
    features: list[str]
    coefficients: list[float]
    intercept: float
    newton_steps: int = 0

    def logit(self) -> Column:
        terms = [F.lit(w) * F.col(f).cast("double") for f, w in zip(self.features, self.coefficients)]
        return F.lit(self.intercept) + sum(terms[1:], terms[0])

    def probability(self) -> Column:
        """Make probability as a Spark expression, evaluated on executors."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit()))


def _newton_step_sums(rows: DataFrame, fit: LogisticFit,
                      label: str) -> tuple[float, np.ndarray, np.ndarray]:
    """One pass: the log-loss, its gradient and its Hessian, summed over rows.

    Each task turns its Arrow batches into a NumPy matrix and emits its
    partial sums as (entry, value) rows, 1 loss, 15 gradient and 225 Hessian
    entries; Spark adds them per entry with a partial aggregation, so the
    driver receives 241 numbers whatever the data size.
    """
    features = list(fit.features)
    beta = np.array(list(fit.coefficients) + [fit.intercept])
    k = len(beta)

    def partial_sums(batches):
        loss = 0.0
        grad = np.zeros(k)
        hess = np.zeros((k, k))
        for pdf in batches:
            x = np.column_stack([pdf[features].to_numpy(dtype=float), np.ones(len(pdf))])
            y = pdf[label].to_numpy(dtype=float)
            z = x @ beta
            p = 1.0 / (1.0 + np.exp(-z))
            loss += float(np.sum(np.logaddexp(0.0, z) - y * z))
            grad += x.T @ (p - y)
            hess += (x * (p * (1.0 - p))[:, None]).T @ x
        values = np.concatenate([[loss], grad, hess.ravel()])
        yield pd.DataFrame({"entry": np.arange(len(values), dtype=np.int32), "value": values})

    narrow = rows.select(*[F.col(f).cast("double") for f in features], F.col(label).cast("double"))
    sums = (narrow.mapInPandas(partial_sums, "entry int, value double")
            .groupBy("entry").agg(F.sum("value").alias("value")).collect())
    values = np.zeros(1 + k + k * k)
    for row in sums:
        values[row["entry"]] = row["value"]
    return float(values[0]), values[1:k + 1], values[k + 1:].reshape(k, k)


def newton_refine(rows: DataFrame, fit: LogisticFit, label: str = LABEL, c: float = 1.0,
                  max_steps: int = 50, tol: float = 1e-12, enough: float = 1e-6) -> LogisticFit:
    """Polish a logistic fit with Newton steps on
    0.5 |w|^2 + C * sum(log-loss), the intercept unpenalised.

    L-BFGS stalls in nearly flat directions (elapsed clock is a linear
    function of period and end clock, so only the penalty pins that
    direction down); a Newton step solves the curvature exactly. Each trial
    point costs one distributed aggregation that also gives the gradient and
    Hessian for the next step; the 15 x 15 system is solved locally.

    A step is halved until the objective falls (Armijo's rule), so a start
    far from the minimum still converges; near it the full step is taken
    and convergence is quadratic. The tolerance is on each step relative to
    max(1, |coefficient|); summing millions of rows leaves noise not far
    below it, so a tighter one would only spend passes. After `max_steps`
    trial points a fit whose next step is within `enough` is still returned;
    otherwise the fit has not converged and an error says so.
    """
    k = len(fit.features) + 1
    penalty = np.eye(k)
    penalty[-1, -1] = 0.0

    def objective(beta: np.ndarray, loss: float) -> float:
        return 0.5 * float(beta[:-1] @ beta[:-1]) + c * loss

    def at(beta: np.ndarray, steps: int) -> LogisticFit:
        return LogisticFit(fit.features, [float(v) for v in beta[:-1]], float(beta[-1]), steps)

    beta = np.array(list(fit.coefficients) + [fit.intercept])
    loss, grad, hess = _newton_step_sums(rows, fit, label)
    value = objective(beta, loss)
    steps = 0
    while steps < max_steps:
        g = penalty @ beta + c * grad
        step = np.linalg.solve(penalty + c * hess, g)
        left = np.max(np.abs(step) / np.maximum(1.0, np.abs(beta)))
        small = left < tol
        t = 1.0
        while True:
            steps += 1
            trial = beta - t * step
            fit = at(trial, steps)
            if small:
                return fit
            t_loss, t_grad, t_hess = _newton_step_sums(rows, fit, label)
            t_value = objective(trial, t_loss)
            # Armijo: the objective must fall by a share of the predicted
            # decrease; a rounding-level allowance keeps noise from
            # rejecting the final tiny steps.
            if t_value <= value - 1e-4 * t * float(g @ step) + 1e-12 * abs(value) or steps >= max_steps:
                break
            t *= 0.5
        beta, loss, grad, hess, value = trial, t_loss, t_grad, t_hess, t_value
        if np.max(np.abs(t * step) / np.maximum(1.0, np.abs(beta))) < tol:
            return fit
    if left > enough:
        raise RuntimeError(f"the logistic fit did not converge in {steps} steps; its last step was {left:.1e}")
    return fit


def fit_logistic(train: DataFrame, features: list[str] = FEATURES, label: str = LABEL,
                 c: float = 1.0, max_iter: int = 20, tol: float = 1e-8,
                 refine: bool = True) -> LogisticFit:
    """L2 logistic regression with C = `c` on raw (unscaled) features.

    MLlib's L-BFGS finds the neighbourhood of the unique minimum; Newton
    steps then make it exact (see `newton_refine`), so L-BFGS needs only a
    few dozen passes. With `refine=False`, pass a larger `max_iter`.
    """
    n = train.count()
    if n == 0:
        raise ValueError("no training rows")
    lr = LogisticRegression(featuresCol="features", labelCol="label",
                            regParam=1.0 / (c * n), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol)
    model = Pipeline(stages=[assembler(features), lr]).fit(with_label(train, label)).stages[-1]
    fit = LogisticFit(list(features), [float(v) for v in model.coefficients.toArray()],
                      float(model.intercept))
    return newton_refine(train, fit, label, c) if refine else fit


def logistic_probability(fit: LogisticFit, df: DataFrame, out: str = "pred") -> DataFrame:
    """Make probability of each row under a fitted logistic regression."""
    return df.withColumn(out, fit.probability())


def logistic_terms(spark: SparkSession, fit: LogisticFit) -> DataFrame:
    """One row per feature and one for the intercept: (term, coefficient)."""
    rows = list(zip(fit.features, fit.coefficients)) + [("intercept", fit.intercept)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def odds_ratios(spark: SparkSession, fit: LogisticFit) -> DataFrame:
    """Per feature: coefficient and odds ratio e^coefficient, no intercept."""
    terms = logistic_terms(spark, fit).where(F.col("term") != "intercept")
    return terms.select(F.col("term").alias("feature"), "coefficient",
                        F.exp("coefficient").alias("odds_ratio"))


# ------------------------------------------------------------------ forest

def forest(trees: int, depth: int, seed: int = FOREST_SEED, n_features: int = len(FEATURES),
           max_bins: int = 32, out: str = "pred") -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features", labelCol="label", predictionCol=out,
        numTrees=trees, maxDepth=depth, impurity="variance", bootstrap=True,
        subsamplingRate=1.0, featureSubsetStrategy=str(int(math.sqrt(n_features))),
        maxBins=max_bins, seed=seed, checkpointInterval=10)


def fit_forest(train: DataFrame, trees: int = TUNED_TREES, depth: int = TUNED_DEPTH,
               seed: int = FOREST_SEED, features: list[str] = FEATURES, label: str = LABEL,
               max_bins: int = 32, partitions: int | None = None) -> PipelineModel:
    """Random forest of `trees` trees of depth at most `depth`. `train` is read
    three times, so it should be a stored table."""
    settings = forest(trees, depth, seed, len(features), max_bins)
    grown = grow(with_label(train, label), features, trees, depth, seed, int(settings.getFeatureSubsetStrategy()), max_bins, partitions)
    model = PipelineModel([assembler(features), to_model(train.sparkSession, grown, settings)])
    model.probability = probability(grown, features)
    return model


def forest_probability(model: PipelineModel, df: DataFrame, out: str = "pred") -> DataFrame:
    """Make probability of each row under a fitted forest pipeline. One that
    `fit_forest` returned scores many rows at once, a stored one row by row."""
    if hasattr(model, "probability"):
        return df.withColumn(out, model.probability)
    scored = model.transform(df)
    if out != "pred":
        scored = scored.withColumnRenamed("pred", out)
    return scored.drop("features", "pred_label")


def fit_boosted(train: DataFrame, trees: int = BOOSTED_TREES, depth: int = BOOSTED_DEPTH,
                rate: float = BOOSTED_RATE, seed: int = FOREST_SEED, features: list[str] = FEATURES,
                label: str = LABEL) -> PipelineModel:
    """Gradient-boosted trees: each tree is fitted to what the earlier ones
    leave unexplained and added with weight `rate`."""
    boosted = GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=depth,
                            stepSize=rate, seed=seed, checkpointInterval=10)
    return Pipeline(stages=[assembler(features), boosted]).fit(stable_layout(with_label(train, label)))


def boosted_probability(model: PipelineModel, df: DataFrame, out: str = "pred") -> DataFrame:
    """Make probability of each row under fitted boosted trees."""
    scored = model.transform(df).withColumn(out, vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction")


def feature_importances(spark: SparkSession, model: PipelineModel,
                        features: list[str] = FEATURES) -> DataFrame:
    """Mean impurity decrease per feature, normalised to sum to 1."""
    rf = [s for s in model.stages if hasattr(s, "featureImportances")][-1]
    values = rf.featureImportances.toArray()
    rows = [(f, float(v)) for f, v in zip(features, values)]
    return spark.createDataFrame(rows, "feature string, importance double")


def tune_forest(train_with_folds: DataFrame, trees_grid: list[int] = TREE_GRID,
                depth_grid: list[int] = DEPTH_GRID, seed: int = FOREST_SEED,
                features: list[str] = FEATURES, label: str = LABEL, fold_col: str = "fold",
                k: int = 5, parallelism: int = 4, partitions: int | None = None):
    """Cross-validated accuracy for every (trees, depth) point, and the best
    point refitted on all rows.

    For each fold, forests are fitted on the other folds and the held fold is
    scored with the hard label pred > 0.5; a point's accuracy is the mean over
    folds. Folds come from `fold_col` (see `stratified_folds`), so they are
    class-balanced and repeatable. The largest forest holds all others of the
    grid, as its first trees and their first levels, so it alone is grown. The
    folds run `parallelism` at a time as concurrent Spark jobs.
    Returns (scores DataFrame [trees, depth, accuracy], best PipelineModel).
    """
    spark = train_with_folds.sparkSession
    data = with_label(train_with_folds, label)
    tried = int(forest(1, 1, seed, len(features)).getFeatureSubsetStrategy())

    def of_fold(fold: int) -> dict[tuple[int, int], float]:
        grown = grow(data.where(F.col(fold_col) != fold), features, max(trees_grid), max(depth_grid), seed + fold, tried,
                     partitions=partitions)
        return grid_accuracy(data.where(F.col(fold_col) == fold), features, grown, trees_grid, depth_grid)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(of_fold, range(k)))
    per_point = {point: [found[point] for found in results] for point in results[0]}
    rows = [(t, d, sum(v) / len(v)) for (t, d), v in sorted(per_point.items())]
    scores = spark.createDataFrame(rows, "trees int, depth int, accuracy double")
    best_trees, best_depth, _ = sorted(rows, key=lambda r: (-r[2], r[1], r[0]))[0]
    best = fit_forest(train_with_folds, best_trees, best_depth, seed, features, label,
                      partitions=partitions)
    return scores, best


def best_point(scores: DataFrame) -> DataFrame:
    """Highest accuracy; ties go to the lower depth, then fewer trees."""
    return (scores.orderBy(F.col("accuracy").desc(), F.col("depth").asc(), F.col("trees").asc())
            .limit(1).select("trees", "depth", "accuracy"))


# ------------------------------------------------------------- calibration

def platt_targets(df: DataFrame, label: str = "label") -> DataFrame:
    """Two weighted rows per attempt carrying Platt's smoothed targets.

    The positive target is (N+ + 1)/(N+ + 2) and the negative 1/(N- + 2);
    a soft target t is exactly a label-1 row of weight t plus a label-0 row
    of weight 1 - t in the log-loss.
    """
    counts = df.agg(F.sum(F.col(label)).alias("pos"), F.sum(1 - F.col(label)).alias("neg")).first()
    pos, neg = float(counts["pos"] or 0.0), float(counts["neg"] or 0.0)
    target = F.when(F.col(label) == 1, F.lit((pos + 1) / (pos + 2))).otherwise(F.lit(1 / (neg + 2)))
    with_t = df.withColumn("_t", target)
    return with_t.select(
        "*", F.inline(F.array(F.struct(F.lit(1.0).alias("platt_label"), F.col("_t").alias("platt_weight")),
                              F.struct(F.lit(0.0).alias("platt_label"), (1 - F.col("_t")).alias("platt_weight")))))


def fit_sigmoid(scored: DataFrame, score: str = "pred") -> PipelineModel:
    """One-feature logistic map from a score to a calibrated probability."""
    rows = platt_targets(scored)
    lr = LogisticRegression(featuresCol="score_vec", labelCol="platt_label", weightCol="platt_weight",
                            regParam=0.0, standardization=False, maxIter=200, tol=1e-10)
    vec = VectorAssembler(inputCols=[score], outputCol="score_vec")
    return Pipeline(stages=[vec, lr]).fit(rows)


def sigmoid_probability(model: PipelineModel, df: DataFrame, out: str) -> DataFrame:
    scored = model.transform(df)
    return (scored.withColumn(out, vector_to_array("probability")[1])
            .drop("score_vec", "rawPrediction", "probability", "prediction"))


def sigmoid_calibrated(train_with_folds: DataFrame, test: DataFrame, trees: int = TUNED_TREES,
                       depth: int = TUNED_DEPTH, seed: int = FOREST_SEED, k: int = 5,
                       fold_col: str = "fold") -> DataFrame:
    """Five-fold Platt scaling of the forest, averaged over folds.

    For each fold: fit a forest on the other folds, fit a sigmoid from its
    score to the outcome on this fold, and apply both to the test rows. Each
    fold adds a column to the test rows, which get `calibrated`, the mean of
    the k columns, without a shuffle.
    """
    folds = [f"_fold{fold}" for fold in range(k)]
    for fold in range(k):
        model = fit_forest(train_with_folds.where(F.col(fold_col) != fold), trees, depth, seed + fold)
        held = materialize(forest_probability(model, train_with_folds.where(F.col(fold_col) == fold)).select(LABEL, "pred"))
        sigmoid = fit_sigmoid(with_label(held), "pred")
        test = sigmoid_probability(sigmoid, forest_probability(model, test), folds[fold]).drop("pred")
    return test.withColumn("calibrated", sum(map(F.col, folds), F.lit(0.0)) / k).drop(*folds)
