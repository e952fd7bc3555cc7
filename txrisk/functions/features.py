"""Feature formulas as native Column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk import config

# Transaction time as text: date, space or 'T', time, optional fraction,
# optional 'Z' or +-hh:mm offset.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# Birth date as text.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def parse_time(text: Column) -> Column:
    """Timestamp from text in the accepted layouts; null for anything else.

    An offset is applied, so the instant is the UTC one; an invalid calendar
    value (month 13, 30 February, hour 24) is null, never an error.
    """
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp"))


def parse_dob(text: Column) -> Column:
    """Date from 'yyyy-MM-dd' text if it is a real calendar date, else null."""
    return F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("date"))


def transaction_hour(ts: Column) -> Column:
    """Wall-clock hour 0-23."""
    return F.hour(ts).cast("int")


def day_of_week(ts: Column) -> Column:
    """Day of the week, Monday = 0 to Sunday = 6."""
    return F.weekday(ts).cast("int")


def customer_age(ts: Column, dob: Column, days_per_year: float = config.DAYS_PER_YEAR) -> Column:
    """Whole days from birth to the transaction date over days per year; not rounded."""
    return F.datediff(F.to_date(ts), dob).cast("double") / F.lit(float(days_per_year))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = config.EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; a null coordinate gives null.

    ``a`` is clamped at 1 against rounding above it; the clamp keeps null and
    NaN as they are instead of turning them into the antipodal distance.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlambda = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlambda / 2), 2)
    clamped = F.when(F.isnan(a) | (a <= 1.0), a).when(a > 1.0, F.lit(1.0))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(clamped))


def prediction_label(is_fraud: Column) -> Column:
    """'fraud' for a positive decision, else 'legitimate'."""
    return F.when(is_fraud, F.lit("fraud")).otherwise(F.lit("legitimate"))


def iso_utc_text(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text with microseconds and a +00:00 suffix,
    whatever the session time zone (``date_format`` renders in the session
    zone, so the instant is first shifted by that zone's offset)."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def iso_instant(text: Column) -> Column:
    """Instant from ISO-8601 text such as '2026-11-02T08:13:58.802792+00:00'."""
    return text.try_cast("timestamp")
