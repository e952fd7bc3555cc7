"""Request checks, feature-message checks and error quarantine.

All checks are Column expressions evaluated in one projection; every broken
rule of a row is reported, not just the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk import config
from txrisk.functions import features as fx
from txrisk.functions import json as jx

# The ten request fields, in the order rules are checked and reported.
REQUEST_FIELDS = (
    "trans_date_trans_time", "category", "amt", "gender", "city_pop",
    "lat", "long", "dob", "merch_lat", "merch_long",
)
# Every rule name a request can break: the body itself, then each field.
REQUEST_RULES = ("body", *REQUEST_FIELDS)
# Genders a request may carry.
GENDERS = ("M", "F")

REQUEST_COLUMNS = ("request_id", "errors", *REQUEST_FIELDS)


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _in_range(c: Column, low: float, high: float) -> Column:
    return _finite(c) & (c >= F.lit(low)) & (c <= F.lit(high))


def validate_requests(requests: DataFrame, body_col: str = "body", id_col: str = "request_id") -> DataFrame:
    """Type the ten request fields from a JSON body and list every broken rule.

    ``errors`` is ``['body']`` when the body is not a JSON object; otherwise it
    names the failing fields in field order, ``[]`` when the request is valid.
    A field's typed value is null whenever its rule fails. Lax but valid forms
    are accepted: a numeric string for a number, ``3.0`` or ``"3"`` for an
    integer. NaN and booleans never pass.
    """
    parsed = jx.parse_fields(requests, F.col(body_col), REQUEST_FIELDS)
    j = jx.Fields(REQUEST_FIELDS)
    ts = fx.parse_time(j.string("trans_date_trans_time"))
    category = j.string("category")
    amt = j.lax_double("amt")
    gender = j.string("gender")
    city_pop = j.lax_long("city_pop")
    lat, lon = j.lax_double("lat"), j.lax_double("long")
    mlat, mlon = j.lax_double("merch_lat"), j.lax_double("merch_long")
    dob = fx.parse_dob(j.string("dob"))
    checks = {
        "trans_date_trans_time": (ts, ts.isNotNull()),
        "category": (category, F.length(category) >= 1),
        "amt": (amt, _finite(amt) & (amt >= 0)),
        "gender": (gender, gender.isin(*GENDERS)),
        "city_pop": (city_pop, city_pop >= 0),
        "lat": (lat, _in_range(lat, -90.0, 90.0)),
        "long": (lon, _in_range(lon, -180.0, 180.0)),
        "dob": (dob, dob.isNotNull()),
        "merch_lat": (mlat, _in_range(mlat, -90.0, 90.0)),
        "merch_long": (mlon, _in_range(mlon, -180.0, 180.0)),
    }
    ok_cols = {name: F.coalesce(ok, F.lit(False)) for name, (_, ok) in checks.items()}
    field_errors = F.array_compact(F.array(*[F.when(~ok_cols[n], F.lit(n)) for n in REQUEST_FIELDS]))
    errors = F.when(j.is_object(), field_errors).otherwise(F.array(F.lit("body")))
    typed = [F.when(j.is_object() & ok_cols[n], value).alias(n) for n, (value, _) in checks.items()]
    return jx.computed_once(parsed.select(F.col(id_col).alias("request_id"), errors.alias("errors"), *typed))


def request_rejections_by_rule(validated: DataFrame) -> DataFrame:
    """Rejected requests per broken rule and their share of all requests.

    One global aggregation computes the total and every rule's count together
    (partial aggregation per task, then a one-row merge); only rules that
    occur are returned.
    """
    aggs = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(F.array_contains("errors", r)).alias(f"r{i}") for i, r in enumerate(REQUEST_RULES)]
    counts = validated.agg(*aggs)
    stacked = counts.select("total", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"r{i}").alias("requests"))
        for i, r in enumerate(REQUEST_RULES)])).alias("x"))
    return stacked.select(
        "x.rule", "x.requests",
        (F.col("x.requests").cast("double") / F.col("total").cast("double")).alias("share"),
    ).filter(F.col("requests") > 0)


def require_feature_columns(df: DataFrame) -> DataFrame:
    """``df`` unchanged if it has all eight feature columns; otherwise a
    ValueError naming the absent ones in feature order, raised while the plan
    is built, before any data is read."""
    absent = [n for n in config.FEATURES if n not in df.columns]
    if absent:
        raise ValueError(f"missing features: {', '.join(absent)}")
    return df


def filter_label(df: DataFrame, values: tuple[int, ...] = (0, 1), label: str = "actual_is_fraud") -> DataFrame:
    """Rows whose label is one of ``values``: one class, or only usable labels."""
    return df.filter(F.col(label).isin(*values))


# JSON type each feature must have in a feature message.
FEATURE_KINDS = {
    "amt": "number", "category": "string", "gender": "string", "city_pop": "number",
    "transaction_hour": "number", "day_of_week": "number", "customer_age": "number",
    "merchant_distance_km": "number",
}
FEATURE_MESSAGE_FIELDS = ("event_id", *config.FEATURES, "actual_is_fraud", "partition", "offset")


def decode_feature_messages(messages: DataFrame) -> DataFrame:
    """Feature messages with their checks and typed features.

    Adds ``is_object``, ``event_id``, ``missing_features`` (names in feature
    order whose key is absent, null, NaN or of the wrong JSON type), the
    typed features and ``actual_is_fraud`` (null unless a JSON integer).
    """
    parsed = jx.parse_fields(messages, F.col("value").cast("string"), FEATURE_MESSAGE_FIELDS)
    j = jx.Fields(FEATURE_MESSAGE_FIELDS)

    def present(name: str) -> Column:
        if FEATURE_KINDS[name] == "string":
            return j.is_string(name)
        return j.is_number(name) & ~F.isnan(j.double(name))

    missing = F.array_compact(F.array(*[F.when(~present(n), F.lit(n)) for n in config.FEATURES]))
    return jx.computed_once(parsed.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("broker_time"),
        j.is_object().alias("is_object"),
        F.when(j.is_object(), j.string("event_id")).alias("event_id"),
        F.when(j.is_object(), missing).alias("missing_features"),
        j.double("amt").alias("amt"),
        j.string("category").alias("category"),
        j.string("gender").alias("gender"),
        j.double("city_pop").alias("city_pop"),
        j.double("transaction_hour").alias("transaction_hour"),
        j.double("day_of_week").alias("day_of_week"),
        j.double("customer_age").alias("customer_age"),
        j.double("merchant_distance_km").alias("merchant_distance_km"),
        j.int("actual_is_fraud").alias("actual_is_fraud"),
    ))


def require_features(decoded: DataFrame) -> DataFrame:
    """For each JSON-object message: the features it lacks, in feature order."""
    return decoded.filter("is_object").select(
        "partition", "offset", "event_id", "missing_features",
        (F.size("missing_features") == 0).alias("complete"))


def with_rejection_reason(decoded: DataFrame) -> DataFrame:
    """Adds ``reason``: the first of invalid_json, missing_event_id,
    missing_features that applies, null for a scorable message."""
    reason = (F.when(~F.col("is_object"), F.lit("invalid_json"))
              .when(F.col("event_id").isNull() | (F.col("event_id") == ""), F.lit("missing_event_id"))
              .when(F.size("missing_features") > 0, F.lit("missing_features")))
    return decoded.withColumn("reason", reason)


def split_feature_errors(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) feature messages.

    Both come from one decoded input; a ``foreachBatch`` writer persists the
    batch once and writes both. Rejects keep partition, offset, broker time,
    event_id, the reason and, for missing features, which ones.
    """
    tagged = with_rejection_reason(decoded)
    rejected = tagged.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "broker_time", "event_id", "reason",
        F.when(F.col("reason") == "missing_features", F.col("missing_features"))
        .otherwise(F.array().cast("array<string>")).alias("missing_features"))
    accepted = tagged.filter(F.col("reason").isNull()).drop("reason", "is_object", "missing_features")
    return accepted, rejected


def feature_errors_by_reason(rejected: DataFrame) -> DataFrame:
    """Rejected messages per reason (detail null) and per missing feature.

    One aggregation over the rejects: a count per reason and a count per
    feature name, then stacked; names and reasons form a fixed, small set.
    """
    reasons = ("invalid_json", "missing_event_id", "missing_features")
    aggs = [F.count_if(F.col("reason") == r).alias(f"reason{i}") for i, r in enumerate(reasons)]
    aggs += [F.count_if(F.array_contains("missing_features", f)).alias(f"feature{i}")
             for i, f in enumerate(config.FEATURES)]
    counts = rejected.agg(*aggs)
    rows = [F.struct(F.lit(r).alias("reason"), F.lit(None).cast("string").alias("detail"),
                     F.col(f"reason{i}").alias("messages")) for i, r in enumerate(reasons)]
    rows += [F.struct(F.lit("missing_features").alias("reason"), F.lit(f).alias("detail"),
                      F.col(f"feature{i}").alias("messages")) for i, f in enumerate(config.FEATURES)]
    return counts.select(F.explode(F.array(*rows)).alias("x")).select("x.*").filter(F.col("messages") > 0)
