"""Model store, registry lookup and run log.

A saved model is a folder holding the fitted ``PipelineModel`` (``model/``),
its registry entry (``entry/``: name, alias, kind, threshold, version) and
optionally an input example (``input_example/``). Everything is written with
Spark writers, so the store can live on any shared file system.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

ENTRY_SCHEMA = ("model_name string, model_alias string, kind string, decision_threshold double, "
                "version bigint, params string")


def save_model(spark: SparkSession, model: PipelineModel, path: str, name: str, alias: str | None, kind: str,
               threshold: float, version: int | None = None, params: dict | None = None,
               input_example: DataFrame | None = None) -> None:
    """Persist the pipeline with its name, alias and threshold beside it."""
    model.write().overwrite().save(f"{path}/model")
    entry = spark.createDataFrame([Row(model_name=name, model_alias=alias, kind=kind,
                                       decision_threshold=float(threshold), version=version,
                                       params=json.dumps(params or {}, sort_keys=True))], ENTRY_SCHEMA)
    entry.coalesce(1).write.mode("overwrite").json(f"{path}/entry")
    if input_example is not None:
        input_example.coalesce(1).write.mode("overwrite").json(f"{path}/input_example")


def model_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{path}/entry/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """The pipeline and its registry entry."""
    model = PipelineModel.load(f"{path}/model")
    entry = spark.read.schema(ENTRY_SCHEMA).json(f"{path}/entry").collect()[0].asDict()
    return model, entry


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of the files under
    ``path``: it changes whenever the table is rewritten."""
    import hashlib

    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    digest = hashlib.sha1(path.encode())
    files = fs.listFiles(hadoop_path, True)
    entries = []
    while files.hasNext():
        status = files.next()
        entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    for entry in sorted(entries):
        digest.update(entry.encode())
    return digest.hexdigest()


def registry_entry(model_versions: DataFrame, alias: str) -> dict:
    """The registered version holding ``alias`` (the latest if several do)."""
    rows = (model_versions.filter(F.col("alias") == F.lit(alias))
            .orderBy(F.desc("registered_at"), F.desc("version")).limit(1).collect())
    if not rows:
        raise LookupError(f"no model version carries alias {alias!r}")
    return rows[0].asDict()


def registered_version(model_versions: DataFrame, model_uri: str | None = None) -> dict:
    """The registered version at ``model_uri``; by default the last one before
    the champion under the champion's name."""
    if model_uri is not None:
        found = model_versions.filter(F.col("model_uri") == F.lit(model_uri))
    else:
        live = registry_entry(model_versions, "champion")
        found = model_versions.filter((F.col("model_name") == F.lit(live["model_name"])) & (F.col("version") < live["version"]))
    rows = found.orderBy(F.desc("version")).limit(1).collect()
    if not rows:
        raise LookupError(f"no such model version: {model_uri or 'one before the champion'}")
    return rows[0].asDict()


def write_registry(model_versions: DataFrame, path: str) -> str:
    """Write a whole registry to a new folder; one that is there already is never replaced."""
    model_versions.coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def append_run_log(report: DataFrame, params: dict, path: str) -> None:
    """Append a run's report row(s) with its hyperparameters as JSON."""
    (report.withColumn("params", F.lit(json.dumps(params, sort_keys=True)))
     .withColumn("logged_at", F.current_timestamp())
     .coalesce(1).write.mode("append").json(path))
