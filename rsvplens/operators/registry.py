"""The model registry: a folder of numbered versions, each added whole or not at all.

Every version is a folder `version=<n>` of model rows. Adding one renames a finished folder
to the next number, which the file system grants to a single writer; of two that try at
the same time, the other learns that the registry has changed and can look again.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .model import DEFAULT_PARAMS, ResponseModel

COLUMNS = ["model_id", "created_at", "feature_cols", "coefficients", "intercept", "threshold", "reg_param",
           "elastic_net_param", "max_iter", "train_rows", "notes"]


def create_registry(models: DataFrame, path: str) -> None:
    """Start a registry at the new folder `path` with the rows of `models`."""
    models.select(*COLUMNS).write.parquet(f"{path}/version=0")


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """All models of the registry, with the version that brought each."""
    return spark.read.parquet(path)


def current_version(registry: DataFrame) -> int:
    return registry.agg(F.max("version")).first()[0]


def registry_rows(spark: SparkSession, model: ResponseModel, train_rows: int, notes: str | None = None, **params) -> DataFrame:
    """A fitted model and the settings that it was trained with, as a registry row
    that still lacks its id and time."""
    settings = {**DEFAULT_PARAMS, **params}
    return spark.createDataFrame(
        [(list(model.feature_cols), list(model.coefficients), model.intercept, model.threshold,
          settings["regParam"], settings["elasticNetParam"], settings["maxIter"], train_rows, notes)],
        "feature_cols array<string>, coefficients array<double>, intercept double, threshold double, "
        "reg_param double, elastic_net_param double, max_iter int, train_rows bigint, notes string")


def promote(model: DataFrame, path: str, seen: int) -> bool:
    """Add the one row of `model` to the registry as its newest model, under an id and a time of its own.

    `seen` is the version that the decision was based on. False, with the registry
    unchanged, if another writer has added one since.
    """
    spark = model.sparkSession
    latest = read_registry(spark, path).agg(F.unix_micros(F.max("created_at"))).first()[0]
    new = (model.withColumn("model_id", F.lit(f"response-model-{seen + 1}"))
           .withColumn("created_at", F.greatest(F.current_timestamp(), F.timestamp_micros(F.lit(latest + 1000)))))
    # Readers skip names that start with an underscore.
    staged = f"{path}/_{scratch_path(spark, 'version').rsplit('/', 1)[-1]}"
    new.select(*COLUMNS).coalesce(1).write.parquet(staged)
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = fs.Path(f"{path}/version={seen + 1}")
    files = fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()) \
        if target.toUri().getScheme() else fs.FileContext.getFileContext(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(fs.Path(staged), target, spark.sparkContext._gateway.new_array(fs.Options.Rename, 0))
        return True
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
