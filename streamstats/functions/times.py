"""Instants and tumbling windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 UTC instant: date, time, optional fraction, then Z.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"


def iso_millis(text: Column) -> Column:
    """Epoch milliseconds of an ISO-8601 UTC instant, fraction truncated.

    Only ``YYYY-MM-DDTHH:MM:SS[.fraction]Z`` is accepted; date-only text,
    numeric offsets and impossible dates give null.
    """
    shaped = text.rlike(ISO_INSTANT)
    seconds = F.try_to_timestamp(F.substring(text, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    fraction = F.regexp_extract(text, r"\.([0-9]+)Z\z", 1)
    millis = F.rpad(F.substring(fraction, 1, 3), 3, "0").cast("long")
    return F.when(shaped & seconds.isNotNull(), F.unix_millis(seconds) + millis)


def iso_instant(text: Column) -> Column:
    """Timestamp (millisecond precision) of an ISO-8601 UTC instant, else null."""
    return F.timestamp_millis(iso_millis(text))


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned ``[start, start + seconds)`` window holding ``ts``."""
    size = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def window_end(ts: Column, seconds: int) -> Column:
    """End (exclusive) of the epoch-aligned window holding ``ts``."""
    return F.timestamp_micros(F.unix_micros(window_start(ts, seconds)) + F.lit(seconds * 1_000_000))


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return F.date_trunc("hour", ts)


def iso_seconds_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text of a timestamp in UTC."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssXXX")
