"""Design matrix, model fitting and scoring with Spark ML.

The preprocessing is learnt with DataFrame aggregations (mean and
*population* deviation of the six numerics; the sorted distinct values of
category and gender) and frozen into a ``SQLTransformer`` whose statement
carries the learnt constants as literals. It therefore saves and loads with
the ``PipelineModel`` and runs as plain Catalyst expressions, fused with the
scan, on batch and stream alike.

Only the learnt statistics (six means and deviations, and the one-hot
vocabulary, whose size is the model's width) come back to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import config
from txrisk.operators import boosting
from txrisk.operators.features import complete_features

LINEAR = "linear"
TREE = "tree"
# Most rows in a partition of the rows that a fit reads again and again.
ROWS_A_TASK = 500_000
# About as many rows tell a logistic fit over many more where to begin.
START_ROWS = 250_000
START_STEPS = 25


@dataclass(frozen=True)
class Preprocessing:
    """Learnt design-matrix constants."""

    means: tuple[float, ...]
    stds: tuple[float, ...]
    vocab: dict[str, tuple[str, ...]]

    @property
    def scales(self) -> tuple[float, ...]:
        return tuple(s if s != 0 else 1.0 for s in self.stds)

    def terms(self) -> list[str]:
        """Names of the design columns in order."""
        out = list(config.NUMERIC_FEATURES)
        for feature in config.CATEGORICAL_FEATURES:
            out += [f"{feature}={v}" for v in self.vocab[feature]]
        return out


def training_rows(df: DataFrame, key: str = "trans_num") -> DataFrame:
    """Distinct transactions whose eight features are all present."""
    return complete_features(df.dropDuplicates([key]))


def numeric_stats(train: DataFrame) -> DataFrame:
    """Mean, population deviation and scale (deviation, or 1 if it is 0) of
    each numeric feature, with its design position. One aggregation."""
    aggs = []
    for i, name in enumerate(config.NUMERIC_FEATURES):
        x = F.col(name).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = train.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("feature"), F.lit(i).alias("position"),
                              F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"))
                     for i, n in enumerate(config.NUMERIC_FEATURES)])
    return row.select(F.explode(rows).alias("x")).select("x.*").withColumn(
        "scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def vocabulary(train: DataFrame) -> DataFrame:
    """(feature, value, slot): each distinct training value of category and
    gender, slot = rank in code-point order (Spark compares strings by UTF-8
    bytes, which is code-point order)."""
    parts = [train.select(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
             .filter(F.col("value").isNotNull()).distinct() for f in config.CATEGORICAL_FEATURES]
    values = parts[0].unionByName(parts[1])
    # The vocabulary is the model's width; its ranks are taken on that small table.
    ranked = values.groupBy("feature").agg(F.sort_array(F.collect_list("value")).alias("values"))
    return ranked.select("feature", F.posexplode("values").alias("slot", "value")).select(
        "feature", "value", F.col("slot").cast("int").alias("slot"))


def learn_preprocessing(train: DataFrame) -> Preprocessing:
    """Collect the learnt constants (bounded by the model width)."""
    stats = sorted(numeric_stats(train).collect(), key=lambda r: r["position"])
    if any(r["mean"] is None for r in stats):
        raise ValueError("no complete training rows")
    vocab_rows = vocabulary(train).collect()
    vocab = {f: tuple(r["value"] for r in sorted((r for r in vocab_rows if r["feature"] == f),
                                                  key=lambda r: r["slot"]))
             for f in config.CATEGORICAL_FEATURES}
    return Preprocessing(tuple(float(r["mean"]) for r in stats), tuple(float(r["std"]) for r in stats), vocab)


def _text_literal(value: str) -> str:
    """A SQL string literal of any text, safe for quotes and Unicode."""
    return f"CAST(X'{value.encode('utf-8').hex()}' AS STRING)"


def design_stages(prep: Preprocessing, kind: str = LINEAR, output: str = "features") -> list:
    """``SQLTransformer`` + ``VectorAssembler`` building the design vector:
    numerics (z-scored for ``linear``, unchanged for ``tree``), then one slot
    per category value and per gender value; an unseen value is all zeros."""
    exprs, cols = [], []
    for i, name in enumerate(config.NUMERIC_FEATURES):
        col = f"_x{i}"
        x = f"CAST(`{name}` AS DOUBLE)"
        exprs.append(f"({x} - {prep.means[i]!r}) / {prep.scales[i]!r} AS {col}" if kind == LINEAR
                     else f"{x} AS {col}")
        cols.append(col)
    for j, feature in enumerate(config.CATEGORICAL_FEATURES):
        for k, value in enumerate(prep.vocab[feature]):
            col = f"_c{j}_{k}"
            exprs.append(f"CASE WHEN `{feature}` = {_text_literal(value)} THEN 1.0 ELSE 0.0 END AS {col}")
            cols.append(col)
    statement = "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"
    return [SQLTransformer(statement=statement), VectorAssembler(inputCols=cols, outputCol=output)]


def design_matrix(df: DataFrame, prep: Preprocessing, kind: str = LINEAR, keep: Sequence[str] = ()) -> DataFrame:
    """Rows as design vectors (``features`` array<double>)."""
    model = PipelineModel(stages=design_stages(prep, kind, "_v"))
    return model.transform(df).select(*keep, vector_to_array("_v").alias("features"))


def _labelled(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("_label", F.col(label).cast("double"))


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept in memory or on disk while it is in use, unless its owner keeps it already."""
    if df.is_cached:
        yield df
        return
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def few_partitions(df: DataFrame, n_rows: int, least_rows: int = 1) -> DataFrame:
    """``df`` of ``n_rows`` rows in one partition for each core, more where these would be large, or fewer
    where they would have less than ``least_rows`` rows.

    A fit passes over its rows hundreds of times. With the many partitions that a shuffle
    leaves, starting the tasks would take longer than their work.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(min(cores * -(-max(n_rows, 1) // (cores * ROWS_A_TASK)), -(-max(n_rows, 1) // least_rows)))


def fit_logistic(train: DataFrame, prep: Preprocessing | None = None, label: str = "is_fraud",
                 c: float = config.LOGISTIC_C, max_iter: int = config.LOGISTIC_MAX_ITER,
                 tol: float = config.LOGISTIC_TOL) -> PipelineModel:
    """Class-balanced L2 logistic regression with a free intercept.

    Minimises 0.5 |w|^2 / C + sum s_i log(1 + exp(-y_i (w.x_i + b))) with
    balanced weights s_i = n / (2 n_class). Newton's method needs about ten
    passes over the rows, where a method without second derivatives takes
    over a hundred, as the design columns depend on each other. Over many rows
    it begins at the weights that suit some of them, which changes the number of
    passes and not the result: the loss of all rows has one minimum.
    """
    from txrisk.operators.sampling import with_class_weights

    with held(train) as rows:
        prep = prep or learn_preprocessing(rows)
        labels = {r[0]: r[1] for r in rows.groupBy(F.col(label).cast("double")).count().collect()}
        if not labels:
            raise ValueError("no training rows")
        if len(labels) < 2:
            raise ValueError("training rows hold a single class; a classifier cannot be fitted")
        stages = design_stages(prep, LINEAR, "_design")
        design = PipelineModel(stages=stages).transform(_labelled(with_class_weights(rows, label), label))
        n_rows, size = sum(labels.values()), 1 + len(prep.terms())
        design = few_partitions(design, n_rows)
        with held(packed(design.select(vector_to_array("_design").alias("x"), "_label", "balanced_weight"))) as blocks:
            starts = [np.zeros(size)]
            if n_rows > 2 * START_ROWS:
                with held(blocks.sample(START_ROWS / n_rows, seed=config.MODEL_SEED)) as some:
                    # the penalty has the weight in these rows that it has in all
                    starts.append(newton(lambda w: logistic_sums(some, w), starts, c * n_rows / START_ROWS, START_STEPS, 1e-6))
            weights = newton(lambda w: logistic_sums(blocks, w), starts, c, max_iter, tol)
    return PipelineModel(stages=[*stages, logistic_model(train.sparkSession, weights)])


def packed(design: DataFrame) -> DataFrame:
    """Rows ``(x, label, weight)`` in blocks of some thousand: weights and numeric columns, then labels and one-hot columns as bits."""
    numbers = len(config.NUMERIC_FEATURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, label, weight = (batch[i] for i in range(3))
                x = x.flatten().to_numpy().reshape(len(x), -1)
                flags = np.packbits(np.column_stack([label, x[:, numbers:]]) == 1, axis=1)
                yield pa.record_batch({"numbers": pa.array([np.column_stack([weight, x[:, :numbers]]).tobytes()], pa.binary()),
                                       "flags": pa.array([flags.tobytes()], pa.binary())})

    return design.mapInArrow(run, "numbers binary, flags binary")


def logistic_sums(blocks: DataFrame, w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The weighted log loss of all rows at ``w``, its gradient and its second derivatives; one small row a partition."""
    size, width = len(w), 1 + len(config.NUMERIC_FEATURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, gradient, hessian = 0.0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            for numbers, flags in zip(batch["numbers"], batch["flags"]):
                numbers = np.frombuffer(numbers.as_buffer()).reshape(-1, width)
                flags = np.frombuffer(flags.as_buffer(), np.uint8).reshape(len(numbers), -1)
                flags = np.unpackbits(flags, axis=1, count=1 + size - width)
                weight, y = numbers[:, 0], flags[:, 0]
                x = np.column_stack([np.ones(len(y)), numbers[:, 1:], flags[:, 1:]])
                z = x @ w
                small = np.exp(-np.abs(z))
                p = np.where(z > 0, 1, small) / (1 + small)
                loss += weight @ (np.log1p(small) + np.maximum(np.where(y == 1, -z, z), 0))
                gradient += (weight * (p - y)) @ x
                hessian += (x * (weight * small / (1 + small) ** 2)[:, None]).T @ x
        yield pa.record_batch({"sums": pa.array([np.concatenate([[loss], gradient, hessian.ravel()]).tobytes()], pa.binary())})

    total = np.sum([np.frombuffer(r["sums"]) for r in blocks.mapInArrow(run, "sums binary").collect()], axis=0)
    return float(total[0]), total[1:size + 1], total[size + 1:].reshape(size, size)


def newton(sums: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], starts: Sequence[np.ndarray], c: float,
           max_iter: int, tol: float) -> np.ndarray:
    """The weights, intercept first, that minimise the loss given by ``sums`` plus 0.5 |w|^2 / C without the intercept.

    Newton's method from the best of ``starts``, with a step halved while it makes the loss larger. It ends with the
    step that promises to lower the loss by less than its share ``tol``.
    """
    penalty = np.append(0.0, np.full(len(starts[0]) - 1, 1 / c))

    def at(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, hessian = sums(w)
        return loss + 0.5 * penalty @ w ** 2, gradient + penalty * w, hessian + np.diag(penalty)

    w, (loss, gradient, hessian) = min(((w, at(w)) for w in starts), key=lambda start: start[1][0])
    for _ in range(max_iter):
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step <= tol * loss:
            return w - step
        new = at(w - step)
        while new[0] > loss and np.abs(step).max() > 1e-12:
            step = step / 2
            new = at(w - step)
        w = w - step
        loss, gradient, hessian = new
    return w


def logistic_model(spark: SparkSession, weights: np.ndarray) -> LogisticRegressionModel:
    """A Spark ML model with given weights, intercept first: a fit whose bounds leave no other choice."""
    intercept, coefficients = Vectors.dense(weights[:1]), Matrices.dense(1, len(weights) - 1, weights[1:])
    ends = spark.createDataFrame([(Vectors.dense(np.full(len(weights) - 1, x)), x) for x in (0.0, 1.0)], ["_design", "_label"])
    return LogisticRegression(
        featuresCol="_design", labelCol="_label", family="binomial", standardization=False, maxIter=0,
        lowerBoundsOnCoefficients=coefficients, upperBoundsOnCoefficients=coefficients,
        lowerBoundsOnIntercepts=intercept, upperBoundsOnIntercepts=intercept).fit(ends)


def fit_boosted_trees(train: DataFrame, prep: Preprocessing | None = None, label: str = "is_fraud",
                      trees: int = config.BOOSTED_TREES, depth: int = config.BOOSTED_DEPTH,
                      rate: float = config.BOOSTED_RATE, subsample: float = config.BOOSTED_SUBSAMPLE,
                      feature_fraction: float = config.BOOSTED_FEATURE_FRACTION,
                      bins: int = config.BOOSTED_BINS, seed: int = config.MODEL_SEED,
                      pos_weight: float | None = None) -> PipelineModel:
    """Gradient-boosted trees with log loss; fraud rows weighted by
    ``pos_weight``, by default the legitimate / fraud count of the training rows,
    others 1.

    Numbers are split at one of ``bins`` - 1 values; each tree uses a part of the
    rows and of the design columns. The result is a Spark ML model.
    """
    from txrisk.operators.sampling import with_class_weights
    from txrisk.session import checkpoint_dir, work_dir

    checkpoint_dir(train.sparkSession)
    with held(train) as rows:
        prep = prep or learn_preprocessing(rows)
        weighted = _labelled(with_class_weights(rows, label), label)
        if pos_weight is not None:
            weighted = weighted.withColumn("pos_weight", F.when(F.col("_label") == 1, float(pos_weight)).otherwise(1.0))
        balance = rows.agg(F.count_if(F.col(label) == 1).alias("f"), F.count_if(F.col(label) == 0).alias("l")).first()
        if not balance["f"] or not balance["l"]:
            raise ValueError("training rows hold a single class; a classifier cannot be fitted")
        n_rows = balance["f"] + balance["l"]
        nodes = boosting.boosted_trees(few_partitions(weighted, n_rows, boosting.LEAST_ROWS), config.NUMERIC_FEATURES, prep.vocab, "_label",
                                       "pos_weight", boosting.Growth(trees, depth, rate, subsample, feature_fraction, seed), bins)
        params = GBTClassifier(featuresCol="_design", labelCol="_label", weightCol="pos_weight", lossType="logistic",
                               maxIter=trees, maxDepth=depth, stepSize=rate, subsamplingRate=subsample,
                               featureSubsetStrategy=str(feature_fraction), maxBins=bins, seed=seed)
        fitted = boosting.saved_trees(nodes, params, trees, len(prep.terms()), work_dir(train.sparkSession, "boosted_trees"))
    return PipelineModel(stages=[*design_stages(prep, TREE, "_design"), fitted])


def score(model: PipelineModel | Column, df: DataFrame, output: str = "fraud_score") -> DataFrame:
    """Adds the positive-class probability (not calibrated) as ``output``.

    ``model`` is a fitted pipeline, or a column expression over the eight
    features that gives the score itself. Works on a stream as well: both are
    row-wise. A frame without one of the eight feature columns fails here,
    naming it.
    """
    from txrisk.operators.validation import require_feature_columns

    if isinstance(model, Column):
        return require_feature_columns(df).withColumn(output, model.cast("double"))
    scored = model.transform(require_feature_columns(df))
    extra = [c for c in scored.columns if c not in df.columns]
    return scored.withColumn(output, vector_to_array("probability")[1]).drop(*extra)


def logistic_terms(model: PipelineModel, prep: Preprocessing) -> list[tuple[str, float]]:
    """(term, coefficient): the intercept, then one per design column."""
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    return [("intercept", float(lr.intercept))] + list(zip(prep.terms(), [float(c) for c in coefs]))




def coefficient_frame(spark: SparkSession, terms: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(terms, "term string, coefficient double")
