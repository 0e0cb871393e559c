"""Calendar parts of a UTC instant, computed without the session time zone.

``F.hour`` and ``F.to_date`` read a timestamp in the session time zone.  The
expressions here work on epoch seconds instead, so hour, date and weekday are
always those of UTC, whatever the cluster's configuration.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Period-of-day labels and the hours each one covers; any other hour, or a
# missing time, falls back to the evening label.
DEFAULT_PERIODS: dict[str, tuple[int, ...]] = {
    "Madrugada": (0, 1, 2, 3, 4, 5),
    "Manhã": (6, 7, 8, 9, 10, 11),
    "Tarde": (12, 13, 14, 15, 16, 17),
    "Noite": (18, 19, 20, 21, 22, 23),
}
DEFAULT_PERIOD_FALLBACK = "Noite"
UNKNOWN_DAY = "Unknown"


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_hour(ts: Column) -> Column:
    """Hour 0-23 of the instant in UTC; NULL for NULL."""
    return (F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of the instant."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_date_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the instant's UTC date."""
    return F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int")


def utc_weekday(ts: Column, unknown: str = UNKNOWN_DAY) -> Column:
    """'Mon' ... 'Sun' of the UTC date; ``unknown`` when the instant is NULL."""
    return F.coalesce(F.dayname(utc_date(ts)), F.lit(unknown))


def hour_labels(mapping: Mapping[str, Sequence[int]]) -> list[str | None]:
    """24-entry lookup from hour to label; raises when an hour has two labels."""
    labels: list[str | None] = [None] * 24
    for label, hours in mapping.items():
        for hour in hours:
            if not 0 <= int(hour) <= 23:
                raise ValueError(f"hour {hour} of {label!r} is outside 0-23")
            if labels[int(hour)] is not None:
                raise ValueError(
                    f"hour {hour} is mapped to both {labels[int(hour)]!r} and {label!r}"
                )
            labels[int(hour)] = label
    return labels


def period_of_hour(
    hour: Column,
    mapping: Mapping[str, Sequence[int]] | None = None,
    fallback: str = DEFAULT_PERIOD_FALLBACK,
) -> Column:
    """Label of ``hour`` under ``mapping``; ``fallback`` for unmapped or NULL hours.

    The mapping becomes a 24-entry literal array indexed by the hour, so the
    lookup is one array access per row.
    """
    labels = hour_labels(DEFAULT_PERIODS if mapping is None else mapping)
    table = F.array(*[F.lit(label).cast("string") for label in labels])
    return F.coalesce(F.get(table, hour), F.lit(fallback))
