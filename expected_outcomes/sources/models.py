"""A store of fitted models: one folder per version, none ever overwritten."""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def versions(spark: SparkSession, store: str) -> list[str]:
    """The complete versions in a store, oldest first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = [s.getPath() for s in files.listStatus(folder) if re.fullmatch(r"v\d+", s.getPath().getName())]
    # The marker is written last, so a save that broke off is no version.
    return sorted((p.getName() for p in found if files.exists(path(p, "complete/_SUCCESS"))), key=lambda v: int(v[1:]))


def save_model(model: PipelineModel, store: str, version: str | None = None) -> str:
    """Store a fitted model and return its version: v1, v2, ... unless named.

    A version that is there already is refused, also one that is being saved.
    """
    spark = SparkSession.getActiveSession()
    if version is None:
        last = versions(spark, store)
        version = f"v{int(last[-1][1:]) + 1 if last else 1}"
    if not re.fullmatch(r"v\d+", version):
        raise ValueError("a version is the letter v and a number")
    model.write().save(f"{store}/{version}/model")
    spark.range(1).coalesce(1).write.parquet(f"{store}/{version}/complete")
    return version


def load_model(spark: SparkSession, store: str, version: str) -> PipelineModel:
    if version not in versions(spark, store):
        raise ValueError(f"there is no complete version {version} in {store}")
    return PipelineModel.load(f"{store}/{version}/model")


def tree_nodes(spark: SparkSession, store: str, version: str) -> DataFrame:
    """The nodes of a stored forest: one row per node, with its tree, number,
    value, children (-1 for leaves), and the feature and threshold of its split."""
    nodes = spark.read.parquet(f"{store}/{version}/model/stages/*RandomForest*/data")
    split = F.col("nodeData.split")
    return nodes.select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("node"), F.col("nodeData.prediction").alias("value"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        split["featureIndex"].alias("feature"), F.get(split["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"))
