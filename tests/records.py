"""Invented records for the tests, chosen so that every feature can be worked out by hand.

The purchase is at noon on Wednesday, 1 January 2020. The customer was born 40
years of 365.25 days before. Both places lie on the equator, one degree apart:
6371 km * pi / 180.
"""

import datetime as dt
import json

ONE_DEGREE_KM = 111.19492664455873
PURCHASE = {"trans_date_trans_time": "2020-01-01 12:00:00", "category": "gas_transport", "amt": 12.5, "gender": "M",
            "city_pop": 800, "lat": 0.0, "long": 10.0, "dob": "1980-01-01", "merch_lat": 0.0, "merch_long": 11.0}
FEATURES = {"amt": 12.5, "category": "gas_transport", "gender": "M", "city_pop": 800, "transaction_hour": 12,
            "day_of_week": 2, "customer_age": 40.0, "merchant_distance_km": ONE_DEGREE_KM}
ENVELOPE = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
ARRIVAL = dt.datetime(2026, 3, 2, 6, 0, 0)


def event(event_id, **changes):
    """A transaction event as message text."""
    return json.dumps({"event_id": event_id, **PURCHASE, "actual_is_fraud": 0, **changes})


def features(event_id, without=(), **changes):
    """A feature event as message text."""
    row = {"event_id": event_id, **FEATURES, "actual_is_fraud": 0, **changes}
    return json.dumps({k: v for k, v in row.items() if k not in without})


def messages(spark, rows):
    """Broker messages of rows ``(value text or None, partition, offset, seconds after ARRIVAL)``."""
    return spark.createDataFrame(
        [(None, None if value is None else value.encode(), "t", partition, offset,
          ARRIVAL + dt.timedelta(seconds=seconds), 0) for value, partition, offset, seconds in rows], ENVELOPE)
