import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from txrisk.operators import sampling
from txrisk.operators.ordering import global_positions

T0 = dt.datetime(2020, 1, 1)


def txns(spark, rows):
    return spark.createDataFrame(rows, "trans_num string, trans_date_trans_time timestamp_ntz, is_fraud int")


def test_seven_rows_split_five_two(spark):
    df = txns(spark, [(f"t{i}", T0 + dt.timedelta(hours=7 - i), 0) for i in range(7)])
    out = sampling.chronological_split(df, 0.8).orderBy("position").collect()
    assert [r["split"] for r in out] == ["fit"] * 5 + ["validation"] * 2
    assert [r["trans_num"] for r in out] == [f"t{i}" for i in range(6, -1, -1)]


def test_positions_exact_with_ties_copies_and_a_hot_time(spark):
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        # a third of the rows share one time: ties broken by trans_num
        ts = T0 if i % 3 == 0 else T0 + dt.timedelta(seconds=rng.randint(0, 400))
        rows.append((f"{rng.getrandbits(40):010x}", ts, rng.randint(0, 1)))
    rows += rows[:40]  # exact copies count once
    df = txns(spark, rows).repartition(5)
    got = {r["trans_num"]: (r["position"], r["split"]) for r in sampling.chronological_split(df, 0.8).collect()}
    distinct = sorted({(t, n) for n, t, _ in rows})
    n = len(distinct)
    expect = {name: (i + 1, "fit" if i + 1 <= int(n * 0.8) else "validation")
              for i, (_, name) in enumerate(distinct)}
    assert got == expect


def test_global_positions_independent_of_partition_count(spark):
    df = spark.range(0, 997).select((F.col("id") * 7919 % 997).alias("k"))
    for parts in (1, 4, 13):
        out = global_positions(df, [F.col("k")], partitions=parts).collect()
        assert sorted((r["k"], r["position"]) for r in out) == [(k, k + 1) for k in range(997)]


def test_class_balance_and_weights(spark):
    df = spark.createDataFrame([(f"t{i}", 1 if i < 2 else 0) for i in range(10)], "trans_num string, is_fraud int")
    b = sampling.class_balance(df).collect()[0]
    assert (b["fraud"], b["legitimate"], b["scale_pos_weight"]) == (2, 8, 4.0)
    w = sampling.with_class_weights(df).collect()
    assert sum(r["balanced_weight"] for r in w if r["is_fraud"] == 1) == pytest.approx(5.0)
    assert sum(r["balanced_weight"] for r in w if r["is_fraud"] == 0) == pytest.approx(5.0)
    assert {r["pos_weight"] for r in w if r["is_fraud"] == 1} == {4.0}
    assert {r["pos_weight"] for r in w if r["is_fraud"] == 0} == {1.0}
    none = sampling.class_balance(df.filter("is_fraud = 0")).collect()[0]
    assert none["scale_pos_weight"] is None


def labelled(spark, fraud=7, legitimate=90):
    return spark.range(fraud + legitimate).select(
        F.format_string("n%02d", "id").alias("trans_num"), (F.col("id") < fraud).cast("int").alias("is_fraud"))


@pytest.mark.parametrize("size,fraud", [(2, 1), (3, 1), (9, 4), (14, 7), (15, 7)])
def test_half_of_a_balanced_sample_is_fraud(spark, size, fraud):
    drawn = sampling.balanced_sample(labelled(spark), size, seed=3).collect()
    assert len({r["trans_num"] for r in drawn}) == size
    assert sum(r["is_fraud"] for r in drawn) == fraud


def test_the_seed_decides_the_sample(spark):
    def draw(seed):
        return frozenset(r["trans_num"] for r in sampling.balanced_sample(labelled(spark), 6, seed).collect())

    assert draw(1) == draw(1)
    assert len({draw(seed) for seed in range(4)}) > 1


def test_balanced_sample_errors(spark):
    for size in (0, 1, 16):  # 16 would need an eighth fraud
        with pytest.raises(ValueError):
            sampling.balanced_sample(labelled(spark), size, seed=1)


def test_union_shuffle_keeps_the_bag(spark):
    df = labelled(spark)
    parts = [df.filter("is_fraud = 1"), df.filter("is_fraud = 0")]
    out = [r["trans_num"] for r in sampling.union_shuffle(parts, seed=3).collect()]
    assert sorted(out) == sorted(r["trans_num"] for r in df.collect())


def test_split_does_not_depend_on_input_order_or_partitions(spark):
    rng = random.Random(5)
    rows = [(f"t{i:04d}", T0 + dt.timedelta(minutes=rng.randint(0, 50)), rng.randint(0, 1)) for i in range(300)]
    base = {r["trans_num"]: (r["position"], r["split"]) for r in sampling.chronological_split(txns(spark, rows)).collect()}
    shuffled = rows[:]
    rng.shuffle(shuffled)
    for parts in (1, 7):
        df = txns(spark, shuffled).repartition(parts)
        got = {r["trans_num"]: (r["position"], r["split"]) for r in sampling.chronological_split(df).collect()}
        assert got == base


def test_samples_do_not_depend_on_the_partitioning(spark):
    rows = [(f"t{i:03d}", 1 if i % 4 == 0 else 0) for i in range(200)]
    df = spark.createDataFrame(rows, "trans_num string, is_fraud int").repartition(3)
    one = {r["trans_num"] for r in sampling.balanced_sample(df.coalesce(1), 41, seed=9).collect()}
    many = sampling.balanced_sample(df, 41, seed=9).collect()
    assert {r["trans_num"] for r in many} == one
    assert sorted(r["is_fraud"] for r in many) == [0] * 21 + [1] * 20


def test_union_shuffle_order_follows_the_seed(spark):
    df = spark.createDataFrame([(f"t{i:02d}", i % 2) for i in range(40)], "trans_num string, is_fraud int")
    parts = [df.filter("is_fraud = 1"), df.filter("is_fraud = 0")]
    first = [r["trans_num"] for r in sampling.union_shuffle(parts, seed=11).collect()]
    again = [r["trans_num"] for r in sampling.union_shuffle(parts, seed=11).collect()]
    other = [r["trans_num"] for r in sampling.union_shuffle(parts, seed=12).collect()]
    assert first == again and first != other and sorted(first) == sorted(other)
