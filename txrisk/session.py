"""Session settings and shared folders the jobs rely on."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Transaction times are zone-less wall clock and broker times are instants;
    hours, weekdays and dates are only the stored ones in a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    It is the one named in ``spark.checkpoint.dir``, or set on the Spark
    context; where neither is set, a folder in the warehouse, which every
    executor can read as well.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_txrisk"
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/txrisk/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Cuts the lineage: a lost executor costs later steps a re-read, not a
    recomputation, and every reader sees the same rows.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_dir(spark: SparkSession, name: str) -> str:
    """A stable folder (models, run logs) under the shared checkpoint folder,
    unless ``txrisk.store.dir`` names another shared location."""
    root = spark.conf.get("txrisk.store.dir", None) or f"{checkpoint_dir(spark)}/txrisk/store"
    return f"{root.rstrip('/')}/{name}"


def at_once(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """The results of ``steps`` that do not need each other, run side by side.

    A fit is a long row of short jobs, between which the cores wait for the next
    one; the jobs of a second fit fill these gaps. If several steps fail, the error of the first is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [r.result() for r in running]
