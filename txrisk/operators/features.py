"""The eight model features, one expression per feature, batch and stream alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk import config
from txrisk.functions import features as fx


def feature_columns(ts: Column, dob: Column) -> list[Column]:
    """The eight features from typed transaction columns, in model order."""
    return [
        F.col("amt").cast("double").alias("amt"),
        F.col("category").cast("string").alias("category"),
        F.col("gender").cast("string").alias("gender"),
        F.col("city_pop").cast("bigint").alias("city_pop"),
        fx.transaction_hour(ts).alias("transaction_hour"),
        fx.day_of_week(ts).alias("day_of_week"),
        fx.customer_age(ts, dob).alias("customer_age"),
        fx.haversine_km(F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long"))
        .alias("merchant_distance_km"),
    ]


def build_features(df: DataFrame, keep_before: Sequence[str] = (), keep_after: Sequence[str] = (),
                   time_col: str = "trans_date_trans_time", dob_col: str = "dob") -> DataFrame:
    """Derive the eight features; ``keep_before``/``keep_after`` columns frame them.

    Times may be timestamps or zone-less timestamps; a null input gives a null
    feature. One narrow ``select``: it fuses with the scan in one codegen stage.
    """
    ts, dob = F.col(time_col), F.col(dob_col)
    return df.select(*[F.col(c) for c in keep_before], *feature_columns(ts, dob),
                     *[F.col(c) for c in keep_after])


def features_present() -> Column:
    """True when all eight features are present (not null, not NaN)."""
    cond = F.lit(True)
    for name in config.FEATURES:
        c = F.col(name)
        cond = cond & c.isNotNull()
        if name not in config.CATEGORICAL_FEATURES:
            cond = cond & ~F.isnan(c.cast("double"))
    return F.coalesce(cond, F.lit(False))


def complete_features(df: DataFrame) -> DataFrame:
    """Rows whose eight features are all present (not null, not NaN)."""
    return df.filter(features_present())
