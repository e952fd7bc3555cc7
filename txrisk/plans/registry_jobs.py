"""Jobs over the model registry: promotion of the challenger, and scoring with a chosen version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import config
from txrisk.operators import evaluation
from txrisk.operators import training as tr
from txrisk.operators.validation import decode_feature_messages, split_feature_errors
from txrisk.plans.model_jobs import registered_model
from txrisk.session import use_utc, work_dir
from txrisk.sources import models as store
from txrisk.sources.tables import read_table


def promote_challenger(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """Compare challenger and champion on the labelled events both have scored, and swap their aliases if the
    challenger's F1 is higher.

    The whole registry is written anew with the aliases after the run, to the
    new folder ``registry`` or one under the job's work folder. The registry that
    was read stays as it is.
    """
    use_utc(spark)
    versions = read_table(spark, data_dir, "model_versions")
    pair = (config.CHAMPION_ALIAS, config.CHALLENGER_ALIAS)
    held = versions.filter(F.col("alias").isin(*pair)).limit(3).collect()
    if sorted(r["alias"] for r in held) != sorted(pair):
        raise LookupError("champion and challenger must each be the alias of exactly one model version")
    by_alias = {r["alias"]: r for r in held}
    quality = evaluation.compare_versions(read_table(spark, data_dir, "prediction_log"), {
        r["model_uri"]: (r["model_name"], r["decision_threshold"]) for r in held}).persist()
    f1 = {r["model_uri"]: r["f1"] for r in quality.collect()}
    before = {by_alias[a]["model_uri"]: a for a in pair}
    better = f1[by_alias[pair[1]]["model_uri"]] > f1[by_alias[pair[0]]["model_uri"]]
    after = dict(zip(before, reversed(pair) if better else pair))

    def alias(of: dict[str, str]) -> Column:
        first, second = of.items()
        return F.when(F.col("model_uri") == first[0], first[1]).when(F.col("model_uri") == second[0], second[1])

    store.write_registry(versions.withColumn("alias", F.coalesce(alias(after), F.col("alias"))),
                         registry or f"{work_dir(spark, 'promote_challenger')}/model_versions.parquet")
    return quality.select("model_uri", alias(before).alias("alias_before"), alias(after).alias("alias_after"),
                          "events", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "average_precision")
