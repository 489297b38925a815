"""The response model: fitting with Spark ML, scoring as column expressions,
saving and loading.

A fitted model is four small values (feature order, coefficients, intercept,
threshold), so scoring is a projection with the weights as literals: it runs
in generated code, needs no shuffle and gives the same numbers in batch and in
streaming queries.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..session import path_exists
from .archive import FEATURES

# Training settings of the production model: elastic-net logistic regression
# with at most 1000 iterations, penalty 1e-5 of which 10% is L1, tolerance
# 1e-6, standardised features, an unpenalised intercept and threshold 0.1.
DEFAULT_PARAMS = {
    "maxIter": 1000,
    "regParam": 1e-5,
    "elasticNetParam": 0.1,
    "tol": 1e-6,
    "threshold": 0.1,
    "standardization": True,
    "fitIntercept": True,
}


@dataclass(frozen=True)
class ResponseModel:
    """A logistic model over named feature columns."""

    feature_cols: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    threshold: float = 0.1
    model_id: str | None = None
    extra: dict = field(default_factory=dict, compare=False)

    def margin(self) -> Column:
        """intercept + sum_i coefficients[i] * feature_i, summed in that order
        (the weighted features first, then the intercept)."""
        terms = [F.lit(float(w)) * F.col(name).cast("double")
                 for name, w in zip(self.feature_cols, self.coefficients)]
        total = terms[0] if terms else F.lit(0.0)
        for t in terms[1:]:
            total = total + t
        return F.lit(float(self.intercept)) + total

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def prediction(self) -> Column:
        return (self.probability() > F.lit(float(self.threshold))).cast("double")

    def score(self, df: DataFrame, keep_margin: bool = False) -> DataFrame:
        """Adds `probability` and `prediction` (and `margin` if asked)."""
        out = df.withColumn("margin", self.margin())
        out = out.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
        out = out.withColumn("prediction", (F.col("probability") > F.lit(float(self.threshold))).cast("double"))
        return out if keep_margin else out.drop("margin")


def model_from_registry_row(row) -> ResponseModel:
    """A model from one row of a model registry table."""
    return ResponseModel(tuple(row["feature_cols"]), tuple(float(c) for c in row["coefficients"]),
                         float(row["intercept"]), float(row["threshold"]), row["model_id"])


def select_registry_model(registry: DataFrame, model_id: str | None = None) -> ResponseModel:
    """The registry row named `model_id`, or the newest one. Only that one row
    reaches the driver."""
    if model_id is not None:
        rows = registry.filter(F.col("model_id") == model_id).limit(1).collect()
    else:
        rows = registry.orderBy(F.col("created_at").desc(), F.col("model_id").desc()).limit(1).collect()
    if not rows:
        raise LookupError(f"no saved model {model_id or ''}".strip())
    return model_from_registry_row(rows[0].asDict())


def fit_pipeline(train: DataFrame, cols: list[str] = FEATURES, label_col: str = "label",
                 **params) -> PipelineModel:
    """Assembler plus elastic-net logistic regression, fitted on `train`."""
    settings = {**DEFAULT_PARAMS, **params}
    assembler = VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="error")
    lr = LogisticRegression(featuresCol="features", labelCol=label_col, **settings)
    return Pipeline(stages=[assembler, lr]).fit(train)


def model_from_pipeline(pm: PipelineModel, model_id: str | None = None) -> ResponseModel:
    """The coefficients, intercept and threshold of a fitted pipeline."""
    assembler, lr = pm.stages[0], pm.stages[-1]
    return ResponseModel(tuple(assembler.getInputCols()), tuple(float(c) for c in lr.coefficients),
                         float(lr.intercept), float(lr.getThreshold()), model_id)


def fit_classifier(train: DataFrame, cols: list[str] = FEATURES, label_col: str = "label",
                   **params) -> tuple[ResponseModel, int]:
    """Fits the elastic-net logistic model on `train`; returns it with the
    number of training rows.

    With few features, many rows share the same (features, label). The rows
    are first reduced to those distinct points with a count, combined
    map-side, so the optimiser iterates over a table whose size is bounded by
    the distinct points rather than the rows. The objective is unchanged:

    * the weighted mean log-loss over the points equals the mean over rows;
    * the penalty r * (a * sum |s_j w_j| + (1 - a) / 2 * sum (s_j w_j)^2) uses
      s_j, the sample standard deviation of feature j over the rows, computed
      exactly from the points. Features are divided by s_j and fitted without
      further standardisation, so the penalty applies to s_j * w_j; the
      fitted weights are divided by s_j again. A constant feature gets weight 0.
    """
    settings = {**DEFAULT_PARAMS, **params}
    threshold = settings.pop("threshold")
    settings.pop("standardization", None)
    points = (train.groupBy(*[F.col(c).cast("double").alias(c) for c in cols],
                            F.col(label_col).cast("double").alias("_label"))
              .agg(F.count(F.lit(1)).cast("double").alias("_n"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        totals = points.agg(F.sum("_n").alias("_n"),
                            *[F.sum(F.col(c) * F.col("_n")).alias(c) for c in cols]).first()
        n_rows = int(totals["_n"] or 0)
        if n_rows == 0:
            raise ValueError("no training rows")
        means = {c: totals[c] / n_rows for c in cols}
        sq = points.agg(*[F.sum(F.col("_n") * (F.col(c) - F.lit(means[c])) ** 2).alias(c) for c in cols]).first()
        scales = {c: math.sqrt(sq[c] / (n_rows - 1)) if n_rows > 1 else 0.0 for c in cols}
        used = [c for c in cols if scales[c] > 0]
        coefficients = {c: 0.0 for c in cols}
        if used:
            scaled = points.select(*[(F.col(c) / F.lit(scales[c])).alias(c) for c in used], "_label", "_n")
            assembler = VectorAssembler(inputCols=used, outputCol="_features")
            lr = LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_n",
                                    standardization=False, **settings)
            fitted = lr.fit(assembler.transform(scaled))
            for c, w in zip(used, fitted.coefficients):
                coefficients[c] = float(w) / scales[c]
            intercept = float(fitted.intercept)
        else:
            rate = points.agg(F.sum(F.col("_label") * F.col("_n"))).first()[0] / n_rows
            intercept = math.log(rate / (1 - rate)) if 0 < rate < 1 else 0.0
    finally:
        points.unpersist()
    model = ResponseModel(tuple(cols), tuple(coefficients[c] for c in cols), intercept, float(threshold))
    return model, n_rows


def fit_summary(spark: SparkSession, model: ResponseModel, n_rows: int) -> DataFrame:
    """One row: n_rows and the fitted weights named by feature."""
    return spark.createDataFrame(
        [(int(n_rows), float(model.coefficients[0]), float(model.coefficients[1]), float(model.intercept))],
        "n_rows bigint, coef_lat double, coef_lon double, intercept double")


def save_model(spark: SparkSession, model: ResponseModel | PipelineModel, path: str,
               overwrite: bool = False) -> str:
    """Writes a model folder. An existing path raises FileExistsError and is
    left unchanged unless `overwrite` is set."""
    if path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"model path exists: {path}")
    if isinstance(model, PipelineModel):
        writer = model.write()
        (writer.overwrite() if overwrite else writer).save(path)
        return path
    meta = {k: v for k, v in asdict(model).items() if k != "extra"}
    meta["format"] = "rsvplens.response_model/1"
    (spark.createDataFrame([(json.dumps(meta),)], "model string").coalesce(1)
     .write.mode("overwrite" if overwrite else "errorifexists").text(path))
    return path


def load_model(spark: SparkSession, path: str) -> ResponseModel:
    """Reads a model folder written by `save_model`, either format."""
    if path_exists(spark, path.rstrip("/") + "/stages"):
        return model_from_pipeline(PipelineModel.load(path))
    rows = spark.read.text(path).collect()
    meta = json.loads(rows[0]["value"])
    return ResponseModel(tuple(meta["feature_cols"]), tuple(meta["coefficients"]),
                         float(meta["intercept"]), float(meta["threshold"]), meta.get("model_id"))
