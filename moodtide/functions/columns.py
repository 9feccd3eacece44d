"""Scalar column builders.

Every helper returns a ``pyspark.sql.Column`` built from Spark built-ins, so
expressions stay inside whole-stage code generation and never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "America/New_York"

# Classifier and persona labels and the score each one maps to.
LABEL_SCORES = {"positive": 1, "negative": -1, "neutral": 0}

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

# Characters kept when text is normalised for term matching; every other run
# of characters becomes a single space.
_SEARCH_STRIP = "[^a-z0-9$]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compose_text(title: str | Column = "title", body: str | Column = "body") -> Column:
    """Title, one space, body; nulls become empty strings.

    The space is always present, so a null body leaves a trailing space.
    ``concat_ws`` would drop it, hence the explicit ``concat``.
    """
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(body), F.lit("")))


def first_chars(text: str | Column, n: int) -> Column:
    """The first ``n`` characters (code points) of ``text``."""
    return F.substring(_col(text), 1, n)


def search_text(title: str | Column = "title", body: str | Column = "body") -> Column:
    """Lower-cased title and body, non ``[a-z0-9$]`` runs collapsed, padded with spaces."""
    raw = F.lower(F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "), F.coalesce(_col(body), F.lit(""))))
    return F.concat(F.lit(" "), F.regexp_replace(raw, _SEARCH_STRIP, " "), F.lit(" "))


def search_term_pattern(term: str | Column) -> Column:
    """A search term normalised like :func:`search_text`, padded for whole-token containment."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(_col(term)), _SEARCH_STRIP, " "), F.lit(" "))


def label_to_score(label: str | Column, lower: bool = True) -> Column:
    """+1 / -1 / 0 for positive / negative / neutral; null for anything else.

    With ``lower`` the label is lower-cased first (classifier labels); persona
    labels must match exactly and pass ``lower=False``.
    """
    lab = F.lower(_col(label)) if lower else _col(label)
    expr = F.lit(None).cast("int")
    for name, score in LABEL_SCORES.items():
        expr = F.when(lab == F.lit(name), F.lit(score)).otherwise(expr)
    return expr.cast("int")


def nan_to_null(c: str | Column) -> Column:
    """Replace NaN with SQL NULL (NaN compares greater than any number in Spark)."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def sign(c: str | Column) -> Column:
    """-1, 0 or 1 as an int; null stays null."""
    return F.signum(_col(c)).cast("int")


def safe_ratio_minus_one(num: str | Column, den: str | Column) -> Column:
    """``num / den - 1``, null for a null, NaN or zero base instead of raising under ANSI."""
    n = nan_to_null(num)
    d = nan_to_null(den)
    return F.try_divide(n, F.when(d != 0, d)) - F.lit(1.0)


def floor_to_hour(ts: str | Column, tz: str = DEFAULT_TZ) -> Column:
    """Latest instant <= ``ts`` at which the wall clock in ``tz`` shows a whole hour.

    Works on epoch microseconds: the local wall-clock time modulo one hour is
    subtracted from the instant.  The repeated hour at the end of daylight
    saving therefore stays two distinct instants, and half-hour zones floor to
    their own whole hours.  ``from_utc_timestamp`` is independent of the
    session time zone, so the result is too.
    """
    ts = _col(ts)
    local_micros = F.unix_micros(F.from_utc_timestamp(ts, tz))
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(local_micros, F.lit(_MICROS_PER_HOUR)))


def hour_label(hour: str | Column, tz: str = DEFAULT_TZ) -> Column:
    """An hour instant shown on the 12-hour clock of ``tz``, e.g. ``2024-01-01 01:00 PM``."""
    local = F.from_utc_timestamp(_col(hour), tz)
    # date_format renders in the session zone; shift the local wall clock so that
    # rendering in any session zone shows it unchanged.
    return F.date_format(F.to_utc_timestamp(local, F.current_timezone()), "yyyy-MM-dd hh:mm a")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")
