"""Design matrix, fitting, tuning, training and batch scoring jobs.

Training rows are distinct ``train_transactions`` with all eight features
present; test rows the same over ``holdout_transactions``.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import config
from txrisk.operators import evaluation as ev
from txrisk.operators import training as tr
from txrisk.operators.features import build_features, complete_features
from txrisk.operators.sampling import chronological_split
from txrisk.session import at_once, store_dir, use_utc, work_dir
from txrisk.sources import models as store
from txrisk.sources.tables import read_table, table_path

FIT_VERSION = 2  # to be raised when a change to the features or the fitting makes stored fits outdated
LOGISTIC = "logistic"
BOOSTED = "boosted_trees"


def feature_rows(spark: SparkSession, data_dir: str, table: str, distinct: bool = True) -> DataFrame:
    """Transactions of ``table`` with their eight features, time and label;
    rows with a missing feature are left out. With ``distinct`` copies of a
    transaction number count once (without it, a later step that orders the
    rows removes the copies inside its own shuffle)."""
    use_utc(spark)
    feats = build_features(read_table(spark, data_dir, table),
                           keep_before=["trans_num", "trans_date_trans_time"], keep_after=["is_fraud"])
    return tr.training_rows(feats) if distinct else complete_features(feats)


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean, population deviation and scale of the six numerics."""
    return tr.numeric_stats(feature_rows(spark, data_dir, "train_transactions")).select(
        "feature", F.col("position").cast("int").alias("position"), "mean", "std", "scale")


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slots of category and gender learnt from the training rows."""
    return tr.vocabulary(feature_rows(spark, data_dir, "train_transactions"))


def design_matrix(spark: SparkSession, data_dir: str, kind: str = tr.LINEAR) -> DataFrame:
    """Holdout transactions as design vectors learnt on the training rows."""
    prep = tr.learn_preprocessing(feature_rows(spark, data_dir, "train_transactions"))
    test = feature_rows(spark, data_dir, "holdout_transactions")
    return tr.design_matrix(test, prep, kind, keep=["trans_num"])


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the balanced L2 logistic regression, by design term."""
    with tr.held(feature_rows(spark, data_dir, "train_transactions")) as train:
        prep = tr.learn_preprocessing(train)
        model = fitted_model(spark, data_dir, LOGISTIC, train, "all")
    return tr.coefficient_frame(spark, tr.logistic_terms(model, prep))


def fit_boosted_trees(spark: SparkSession, data_dir: str, trees: int = config.BOOSTED_TREES) -> DataFrame:
    """Fit the weighted boosted trees; returns each design term's importance."""
    with tr.held(feature_rows(spark, data_dir, "train_transactions")) as train:
        prep = tr.learn_preprocessing(train)
        model = fitted_model(spark, data_dir, BOOSTED, train, "all", trees)
    gbt = model.stages[-1]
    importances = gbt.featureImportances.toArray().tolist()
    rows = [(term, float(v), int(gbt.getNumTrees)) for term, v in zip(prep.terms(), importances)]
    return spark.createDataFrame(rows, "term string, importance double, trees int")


def _scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return tr.score(model, rows).select("trans_num", "fraud_score",
                                        F.col("is_fraud").cast("int").alias("actual_is_fraud"))


def score_transactions(spark: SparkSession, data_dir: str,
                       threshold: float = config.LOGISTIC_THRESHOLD) -> DataFrame:
    """Holdout transactions scored by the fitted logistic model and decided at its threshold."""
    train = feature_rows(spark, data_dir, "train_transactions")
    model = fitted_model(spark, data_dir, LOGISTIC, train, "all")
    scored = _scores(model, feature_rows(spark, data_dir, "holdout_transactions"))
    return scored.select("trans_num", "fraud_score", (F.col("fraud_score") >= F.lit(threshold)).alias("is_fraud"),
                         "actual_is_fraud")


def _fit(kind: str, train: DataFrame, trees: int) -> PipelineModel:
    if kind == LOGISTIC:
        return tr.fit_logistic(train)
    return tr.fit_boosted_trees(train, trees=trees)


def fitted_model(spark: SparkSession, data_dir: str, kind: str, rows: DataFrame, rows_tag: str,
                 trees: int = config.BOOSTED_TREES, refit: bool = False) -> PipelineModel:
    """Fit ``kind`` on ``rows``, memoized in the model store.

    The key is a digest of ``FIT_VERSION``, the training table's files, which rows were
    used (``rows_tag``) and the hyperparameters, seed included: the same key means
    the same fit, so a stored fit is loaded instead of repeated. A rewritten
    table gets a new key. ``refit`` forces a new fit.
    """
    fingerprint = store.files_fingerprint(spark, table_path(data_dir, "train_transactions"))
    key = hashlib.sha1(json.dumps([FIT_VERSION, fingerprint, rows_tag, kind, hyperparameters(kind, trees)],
                                   sort_keys=True).encode()).hexdigest()[:20]
    path = store_dir(spark, f"fits/{kind}/{key}")
    if not refit and store.model_exists(spark, path):
        return store.load_model(spark, path)[0]
    model = _fit(kind, rows, trees)
    store.save_model(spark, model, path, MODEL_NAMES[kind], None, kind, DEFAULT_THRESHOLDS[kind],
                     params=hyperparameters(kind, trees))
    return model


def tune_threshold(spark: SparkSession, data_dir: str, kind: str, fraction: float = config.FIT_FRACTION,
                   trees: int = config.BOOSTED_TREES) -> DataFrame:
    """F1-best threshold of a model fitted on the earliest ``fraction`` of the
    history and scored on the rest, with the part sizes.

    The validation scores are kept under the job's work folder, which the
    tuning log names, and the curve is computed from that saved copy, so the
    reported metrics are those of the kept scores."""
    # copies are whole-row copies, so the split drops them inside its range partitioning
    rows = feature_rows(spark, data_dir, "train_transactions", distinct=False)
    split = chronological_split(rows, fraction, keep=[c for c in rows.columns
                                                      if c not in ("trans_num", "trans_date_trans_time")])
    split = split.persist()
    fit_part = split.filter(F.col("split") == "fit")
    validation = split.filter(F.col("split") == "validation")
    model = fitted_model(spark, data_dir, kind, fit_part, f"chronological-{fraction!r}", trees)
    sizes = split.agg(F.count_if(F.col("split") == "fit").alias("n_fit"),
                      F.count_if(F.col("split") == "validation").alias("n_validation"),
                      F.count_if((F.col("split") == "validation") & (F.col("is_fraud") == 1))
                      .alias("validation_fraud")).collect()[0]
    scores_path = f"{work_dir(spark, f'tune_{kind}')}/validation_scores"
    _scores(model, validation).write.mode("overwrite").parquet(scores_path)
    split.unpersist()
    best = ev.best_threshold(ev.precision_recall_curve(spark.read.parquet(scores_path)))
    counts = spark.range(1).select(*[F.lit(int(sizes[c])).cast("bigint").alias(c)
                                     for c in ("n_fit", "n_validation", "validation_fraud")])
    report = counts.join(best, how="left").select(
        F.col("threshold").alias("decision_threshold"), "precision", "recall", "f1",
        "n_fit", "n_validation", "validation_fraud")
    store.append_run_log(report, {**hyperparameters(kind, trees), "scores": scores_path},
                         store_dir(spark, f"tuning/{MODEL_NAMES[kind]}"))
    return report


def tune_logistic_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned threshold of the balanced logistic model."""
    return tune_threshold(spark, data_dir, LOGISTIC)


def tune_boosted_threshold(spark: SparkSession, data_dir: str, trees: int = config.BOOSTED_TREES) -> DataFrame:
    """Tuned threshold of the weighted boosted-tree model."""
    return tune_threshold(spark, data_dir, BOOSTED, trees=trees)


MODEL_NAMES = {LOGISTIC: config.LOGISTIC_MODEL_NAME, BOOSTED: config.BOOSTED_MODEL_NAME}
MODEL_ALIASES = {LOGISTIC: config.CHALLENGER_ALIAS, BOOSTED: config.CHAMPION_ALIAS}
DEFAULT_THRESHOLDS = {LOGISTIC: config.LOGISTIC_THRESHOLD, BOOSTED: config.BOOSTED_THRESHOLD}


def hyperparameters(kind: str, trees: int = config.BOOSTED_TREES) -> dict:
    if kind == LOGISTIC:
        return {"C": config.LOGISTIC_C, "class_weight": "balanced", "max_iter": config.LOGISTIC_MAX_ITER,
                "tol": config.LOGISTIC_TOL}
    return {"n_estimators": trees, "max_depth": config.BOOSTED_DEPTH, "learning_rate": config.BOOSTED_RATE,
            "subsample": config.BOOSTED_SUBSAMPLE, "colsample": config.BOOSTED_FEATURE_FRACTION,
            "max_bins": config.BOOSTED_BINS, "seed": config.MODEL_SEED, "loss": "logistic"}


def model_path(spark: SparkSession, data_dir: str, name: str, version: str) -> str:
    """Where a model fitted on ``data_dir``'s training table is stored."""
    tag = hashlib.sha1(table_path(data_dir, "train_transactions").encode()).hexdigest()[:12]
    return store_dir(spark, f"models/{name}/{version}-{tag}")


def train_model(spark: SparkSession, data_dir: str, kind: str, threshold: float | None = None,
                trees: int = config.BOOSTED_TREES, version: str = "latest",
                extra: dict | None = None) -> DataFrame:
    """Fit on all training rows, evaluate on the holdout at ``threshold``,
    save model, report, input example and holdout scores; return the report."""
    threshold = DEFAULT_THRESHOLDS[kind] if threshold is None else threshold
    train = feature_rows(spark, data_dir, "train_transactions").persist()
    model = fitted_model(spark, data_dir, kind, train, "all", trees)
    name, alias = MODEL_NAMES[kind], MODEL_ALIASES[kind]
    path = model_path(spark, data_dir, name, version)
    params = hyperparameters(kind, trees)
    example = train.select(*config.FEATURES).limit(5)
    store.save_model(spark, model, path, name, alias, kind, threshold, params=params, input_example=example)
    run = work_dir(spark, f"train_{kind}")
    scored = _scores(model, feature_rows(spark, data_dir, "holdout_transactions"))
    scored.write.mode("overwrite").parquet(f"{run}/holdout_scores")
    saved = spark.read.parquet(f"{run}/holdout_scores")
    report = ev.evaluate(saved, threshold).select(
        F.lit(kind).alias("model_kind"), "decision_threshold",
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("bigint").alias("n_test"),
        "tn", "fp", "fn", "tp", "precision", "recall", "f1", "roc_auc", "average_precision")
    if extra:
        report = report.select(*report.columns[:2], *[F.lit(v).alias(k) for k, v in extra.items()],
                               *report.columns[2:])
    report = report.persist()
    store.append_run_log(report, {**params, "scores": f"{run}/holdout_scores"}, store_dir(spark, f"runs/{name}"))
    train.unpersist()
    return report


def train_logistic_model(spark: SparkSession, data_dir: str,
                         threshold: float = config.LOGISTIC_THRESHOLD) -> DataFrame:
    """Fit, evaluate and save the balanced logistic model."""
    return train_model(spark, data_dir, LOGISTIC, threshold)


def train_boosted_model(spark: SparkSession, data_dir: str, threshold: float = config.BOOSTED_THRESHOLD,
                        trees: int = config.BOOSTED_TREES) -> DataFrame:
    """Fit, evaluate and save the weighted boosted-tree model."""
    return train_model(spark, data_dir, BOOSTED, threshold, trees=trees)


def tune_and_train(spark: SparkSession, data_dir: str, kind: str, trees: int = config.BOOSTED_TREES
                   ) -> DataFrame:
    """Tune the threshold of ``kind`` on the chronological split, then train on
    all rows and evaluate at the tuned threshold; the report carries the
    tuned F1. The threshold is handed over as a value, never retyped.

    The model of all rows does not depend on the threshold, so it is fitted
    into the model store while the threshold is tuned."""
    tuned, _ = at_once(spark, lambda: tune_threshold(spark, data_dir, kind, trees=trees).collect()[0],
                       lambda: fitted_model(spark, data_dir, kind, feature_rows(spark, data_dir, "train_transactions"), "all", trees))
    if tuned["decision_threshold"] is None:
        raise ValueError("no validation rows to tune on")
    return train_model(spark, data_dir, kind, float(tuned["decision_threshold"]), trees=trees,
                       version="tuned", extra={"tuned_f1": float(tuned["f1"])})


def tune_and_train_boosted(spark: SparkSession, data_dir: str, trees: int = config.BOOSTED_TREES) -> DataFrame:
    """Tuned threshold, then training and holdout evaluation, of the boosted model."""
    return tune_and_train(spark, data_dir, BOOSTED, trees)


def tune_and_train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned threshold, then training and holdout evaluation, of the logistic model."""
    return tune_and_train(spark, data_dir, LOGISTIC)


def fit_version(train: DataFrame, kind: str, params: dict) -> PipelineModel:
    """Fit a model of ``kind`` with a registered version's hyperparameters; those not given keep their defaults."""
    if kind == LOGISTIC:
        names = {"C": "c", "max_iter": "max_iter"}
        return tr.fit_logistic(train, **{names[k]: v for k, v in params.items() if k in names})
    names = {"n_estimators": "trees", "max_depth": "depth", "learning_rate": "rate", "subsample": "subsample",
             "colsample_bytree": "feature_fraction", "random_state": "seed", "scale_pos_weight": "pos_weight"}
    return tr.fit_boosted_trees(train, **{names[k]: v for k, v in params.items() if k in names})


def registered_model(spark: SparkSession, data_dir: str, model_uri: str | None = None) -> tuple[PipelineModel, dict]:
    """The model saved under a registered location, with its registry fields.

    By default it is the last version before the champion. If the store does not
    hold the model yet, it is fitted on all training rows with the version's own
    hyperparameters and saved there with its threshold.
    """
    entry = store.registered_version(read_table(spark, data_dir, "model_versions"), model_uri)
    path = model_path(spark, data_dir, entry["model_name"], str(entry["version"]))
    if not store.model_exists(spark, path):
        train = feature_rows(spark, data_dir, "train_transactions")
        params = json.loads(entry["params"])
        store.save_model(spark, fit_version(train, entry["kind"], params), path, entry["model_name"], entry["alias"], entry["kind"],
                         entry["decision_threshold"], version=entry["version"], params=params)
    return store.load_model(spark, path)[0], entry


def champion(spark: SparkSession, data_dir: str, trees: int = config.BOOSTED_TREES, saved: str | None = None
             ) -> tuple[PipelineModel, dict]:
    """The model registered as champion, with its registry fields; or the model
    ``saved`` in a folder or under a registered location (``models:/NAME/VERSION``).

    Loaded from the store; if the store does not hold it yet, the boosted
    model is trained on ``data_dir``'s history and saved first.
    """
    if saved is not None and saved.startswith("models:/"):
        return registered_model(spark, data_dir, saved)
    if saved is not None:
        model, entry = store.load_model(spark, saved)
        return model, {**entry, "alias": entry["model_alias"]}
    entry = store.registry_entry(read_table(spark, data_dir, "model_versions"), config.CHAMPION_ALIAS)
    path = model_path(spark, data_dir, entry["model_name"], "latest")
    if not store.model_exists(spark, path):
        train = feature_rows(spark, data_dir, "train_transactions")
        kind = BOOSTED if entry.get("kind") == BOOSTED else LOGISTIC
        model = fitted_model(spark, data_dir, kind, train, "all", trees)
        store.save_model(spark, model, path, entry["model_name"], entry["alias"], kind,
                         entry["decision_threshold"], version=entry["version"],
                         params=hyperparameters(kind, trees))
    model, _ = store.load_model(spark, path)
    return model, entry


# Reference SQL (DuckDB, tables as views) for the deterministic preparation jobs.

def _feature_rows_sql(table: str) -> str:
    """Distinct transactions of ``table`` with complete features."""
    return f"""
    SELECT * FROM (
        SELECT trans_num, amt, category, gender, city_pop,
               CAST(hour(trans_date_trans_time) AS INTEGER) AS transaction_hour,
               CAST(isodow(trans_date_trans_time) - 1 AS INTEGER) AS day_of_week,
               (CAST(trans_date_trans_time AS DATE) - dob) / 365.25 AS customer_age,
               2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS merchant_distance_km,
               is_fraud
        FROM (SELECT DISTINCT ON (trans_num) *,
                     sin(radians(merch_lat - lat) / 2) ^ 2 + cos(radians(lat)) * cos(radians(merch_lat))
                     * sin(radians(merch_long - long) / 2) ^ 2 AS a
              FROM {table}))
    WHERE amt IS NOT NULL AND NOT isnan(amt) AND category IS NOT NULL AND gender IS NOT NULL
      AND city_pop IS NOT NULL AND transaction_hour IS NOT NULL AND day_of_week IS NOT NULL
      AND customer_age IS NOT NULL AND NOT isnan(customer_age)
      AND merchant_distance_km IS NOT NULL AND NOT isnan(merchant_distance_km)
    """


_NUMERIC = ("amt", "city_pop", "transaction_hour", "day_of_week", "customer_age", "merchant_distance_km")

PREPARATION_SQL = "WITH train AS (" + _feature_rows_sql("train_transactions") + """),
stats AS (SELECT """ + ", ".join(f"avg({c}) AS m{i}, stddev_pop({c}) AS s{i}" for i, c in enumerate(_NUMERIC)) + """
          FROM train),
vocab AS (
    SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS slot
    FROM (SELECT DISTINCT 'category' AS feature, category AS value FROM train
          UNION SELECT DISTINCT 'gender' AS feature, gender AS value FROM train))
"""

STANDARDIZE_NUMERIC_SQL = PREPARATION_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i} AS position, m{i} AS mean, s{i} AS std, "
    f"CASE WHEN s{i} = 0 THEN 1.0 ELSE s{i} END AS scale FROM stats" for i, c in enumerate(_NUMERIC))

ONE_HOT_VOCABULARY_SQL = PREPARATION_SQL + "SELECT feature, value, slot FROM vocab"

DESIGN_MATRIX_SQL = PREPARATION_SQL + ", test AS (" + _feature_rows_sql("holdout_transactions") + """)
SELECT t.trans_num,
       list_concat([""" + ", ".join(
    f"(CAST(t.{c} AS DOUBLE) - s.m{i}) / CASE WHEN s.s{i} = 0 THEN 1.0 ELSE s.s{i} END"
    for i, c in enumerate(_NUMERIC)) + """],
                   (SELECT list(CASE WHEN t.category = v.value THEN 1.0 ELSE 0.0 END ORDER BY v.slot)
                    FROM vocab v WHERE v.feature = 'category'),
                   (SELECT list(CASE WHEN t.gender = v.value THEN 1.0 ELSE 0.0 END ORDER BY v.slot)
                    FROM vocab v WHERE v.feature = 'gender')) AS features
FROM test t, stats s
"""

ORACLES = {
    "standardize_numeric": STANDARDIZE_NUMERIC_SQL,
    "one_hot_vocabulary": ONE_HOT_VOCABULARY_SQL,
    "design_matrix": DESIGN_MATRIX_SQL,
}
