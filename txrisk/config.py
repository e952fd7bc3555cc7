"""Defaults shared by the jobs. Every value here is a parameter default."""

from __future__ import annotations

import math

# Mean Earth radius used by the haversine distance, in kilometres.
EARTH_RADIUS_KM = 6371.0
# Days per year used to turn an age in days into years.
DAYS_PER_YEAR = 365.25
# Share of the time-ordered history used to fit the model when tuning.
FIT_FRACTION = 0.8
# Added to the F1 denominator of the precision-recall curve.
F1_EPSILON = 1e-10
# Decision thresholds of the two production models.
LOGISTIC_THRESHOLD = 0.7879241667687406
BOOSTED_THRESHOLD = 0.9637078
# Seed of the model fits.
MODEL_SEED = 42
# Broker-time watermark delay of the feature stream.
WATERMARK_DELAY = "10 minutes"
# A re-delivery this soon after an emitted copy of its event is dropped.
DEDUP_MINUTES = 10
# Groups of events that share a state when re-deliveries are dropped from a stream. At most so many tasks work on
# it at once; on a large cluster, choose a few times its cores before the first run.
DEDUP_GROUPS = 256

# Registered model names and the alias that serves live traffic.
BOOSTED_MODEL_NAME = "card-fraud-boosted"
LOGISTIC_MODEL_NAME = "card-fraud-logistic"
CHAMPION_ALIAS = "champion"
CHALLENGER_ALIAS = "challenger"

# Upper bounds of the fraud-score histogram buckets, +Infinity last.
SCORE_BUCKETS = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.97, 0.99, 1.0, math.inf)
# Upper bounds of the scoring-latency histogram buckets in seconds, +Infinity last.
LATENCY_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, math.inf)

# The eight model inputs, in model order.
FEATURES = (
    "amt",
    "category",
    "gender",
    "city_pop",
    "transaction_hour",
    "day_of_week",
    "customer_age",
    "merchant_distance_km",
)
# The numeric block of the design matrix, in design order.
NUMERIC_FEATURES = ("amt", "city_pop", "transaction_hour", "day_of_week", "customer_age", "merchant_distance_km")
# The one-hot blocks of the design matrix, in design order.
CATEGORICAL_FEATURES = ("category", "gender")

# The features by which the quality of decisions is broken down.
SEGMENT_FEATURES = ("category", "gender", "transaction_hour", "day_of_week")
# The features whose drift is measured between deciles; of the others each value counts for itself.
DECILE_FEATURES = ("amt", "city_pop", "customer_age", "merchant_distance_km")
# Shares below this one count as this one when distributions are compared.
LEAST_SHARE = 0.0001
# Hourly alerts: share of rejected messages, p95 latency in seconds, fraud decisions against the day before.
ALERT_LIMITS = {"errors": 0.05, "latency": 0.15, "fraud_volume": 3.0}

# Gradient-boosted tree settings of the boosted model.
BOOSTED_TREES = 300
BOOSTED_DEPTH = 6
BOOSTED_RATE = 0.1
BOOSTED_SUBSAMPLE = 0.8
BOOSTED_FEATURE_FRACTION = 0.8
BOOSTED_BINS = 256
# Logistic regression settings (L2 with C = 1, free intercept).
LOGISTIC_C = 1.0
LOGISTIC_MAX_ITER = 1000
LOGISTIC_TOL = 1e-12
