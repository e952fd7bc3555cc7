import datetime as dt
import json
import math
import tempfile

import pytest
from pyspark.sql import functions as F
from records import FEATURES, event, messages

from txrisk.operators import audit
from txrisk.operators import training as tr


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def deliver(spark, topic, name, rows):
    """Add a file to a topic; rows: (event_id, minutes after ARRIVAL, offset) or (message text, minutes, offset)."""
    values = [(v if v.startswith("{") else event(v), 0, offset, 60 * minute) for v, minute, offset in rows]
    messages(spark, values).coalesce(1).write.parquet(f"{topic}/{name}")


def test_seconds_behind_do_not_depend_on_the_ranges(spark):
    rows = [(offset % 2, offset // 2, (offset * 37) % 101) for offset in range(200)]
    sent = spark.createDataFrame(rows, "partition int, offset bigint, s int").select(
        "partition", "offset", F.timestamp_seconds("s").alias("broker_time"))
    expected = {}
    for partition, offset, at in rows:
        before = [s for p, o, s in rows if p == partition and o < offset]
        expected[partition, offset] = max(0, max(before, default=at) - at)
    for size in (1, 7, 1000):
        found = audit.seconds_behind(sent, size).collect()
        assert {(r["partition"], r["offset"]): r["seconds_behind"] for r in found} == expected


def by_the_rule(rows, gap=dt.timedelta(minutes=10)):
    """The emitted copies of rows (event_id, broker_time, partition, offset), one by one."""
    last, kept = {}, set()
    for event_id, at, partition, offset in sorted(rows, key=lambda r: r[1:]):
        if event_id not in last or at > last[event_id] + gap:
            last[event_id] = at
            kept.add((event_id, partition, offset))
    return kept


@pytest.fixture(scope="module")
def model(spark):
    """A model that has learnt to call large amounts fraud."""
    rows = [(f"t{i}", float(10 + 40 * i), *list(FEATURES.values())[1:], int(i > 10)) for i in range(20)]
    return tr.fit_logistic(spark.createDataFrame(rows, (
        "trans_num string, amt double, category string, gender string, city_pop bigint, transaction_hour int, "
        "day_of_week int, customer_age double, merchant_distance_km double, is_fraud int")))


ENTRY = {"model_name": "some-model", "alias": "some-alias", "decision_threshold": 0.5}
