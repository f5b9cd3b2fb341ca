"""Feed date texts to UTC wall-clock timestamps, and calendar helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun",
          "jul", "aug", "sep", "oct", "nov", "dec"]

# Zone names accepted in RFC 822 dates and their offsets from UTC in hours.
ZONE_HOURS = {"gmt": 0, "ut": 0, "utc": 0, "z": 0,
              "est": -5, "edt": -4, "cst": -6, "cdt": -5,
              "mst": -7, "mdt": -6, "pst": -8, "pdt": -7}

# RFC 822 date, matched against the lower-cased text: optional weekday and comma,
# day, month, 2- or 4-digit year, hh:mm[:ss], numeric offset or zone name.
RFC822_PATTERN = (r"^(?:(?:mon|tue|wed|thu|fri|sat|sun),\s*)?(\d{1,2})\s+([a-z]{3})\s+"
                  r"(\d{4}|\d{2})\s+(\d{2}):(\d{2})(?::(\d{2}))?\s+([+-]\d{4}|[a-z]+)$")

# ISO 8601 instant with a zone: yyyy-mm-ddThh:mm:ss followed by Z or +hh:mm / -hh:mm.
ISO8601_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})$"

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of every kind (``trim`` only drops spaces)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _int(text: Column) -> Column:
    return text.try_cast("int")


def _zone_minutes(zone: Column) -> Column:
    """Offset east of UTC in minutes of '+hhmm' / '-hhmm' or of a zone name."""
    sign = F.when(F.substring(zone, 1, 1) == "-", -1).otherwise(1)
    numeric = sign * (_int(F.substring(zone, 2, 2)) * 60 + _int(F.substring(zone, 4, 2)))
    zone_hours = F.create_map(*[x for k, v in ZONE_HOURS.items() for x in (F.lit(k), F.lit(v))])
    return F.when(zone.rlike(r"^[+-]\d{4}$"), numeric).otherwise(F.try_element_at(zone_hours, zone) * 60)


def _utc(year, month, day, hour, minute, second, offset_minutes) -> Column:
    valid = (hour <= 23) & (minute <= 59) & (second <= 59)
    local = F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))
    return F.timestamp_add("MINUTE", -offset_minutes, local)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Filters are pushed below projections by inlining their expressions, which
    would repeat every regular expression once per reference; a lambda variable
    is computed once whatever the number of references.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _rfc822(low: Column) -> Column:
    tokens = F.when(low.rlike(RFC822_PATTERN),
                    F.split(F.regexp_replace(low, r"^[a-z]{3},\s*", ""), r"\s+"))

    def fields(tok):
        def at_clock(clock):
            year_text = F.get(tok, 2)
            year = F.when(F.length(year_text) == 2, _int(year_text) + 2000).otherwise(_int(year_text))
            month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.get(tok, 1)).cast("int")
            return _utc(year, F.when(month > 0, month), _int(F.get(tok, 0)),
                        _int(F.get(clock, 0)), _int(F.get(clock, 1)),
                        F.coalesce(_int(F.get(clock, 2)), F.lit(0)), _zone_minutes(F.get(tok, 4)))
        return _let(F.split(F.get(tok, 3), ":"), at_clock)

    return _let(tokens, fields)


def _iso8601(s: Column) -> Column:
    zone = F.substring(s, 20, 6)
    sign = F.when(F.substring(zone, 1, 1) == "-", -1).otherwise(1)
    offset = F.when(zone == "Z", 0).otherwise(
        sign * (_int(F.substring(zone, 2, 2)) * 60 + _int(F.substring(zone, 5, 2))))
    parts = [_int(F.substring(s, p, n)) for p, n in [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]]
    return F.when(s.rlike(ISO8601_PATTERN), _utc(*parts, offset))


def parse_published(text: Column) -> Column:
    """A feed date text (RFC 822 or ISO 8601) as a UTC ``timestamp_ntz``, NULL when
    unreadable.

    Leading and trailing white space is ignored; month and zone names are
    case-insensitive; a two-digit year means 20yy; the weekday is not checked.
    One regular expression validates each form; the fields are then taken apart
    with splits and fixed positions.
    """
    return _let(strip_space(text), lambda s: F.coalesce(_rfc822(F.lower(s)), _iso8601(s)))


def with_item_date(df: DataFrame, text: str = "published", out: str = "item_date") -> DataFrame:
    """Add ``out``, the parsed date of column ``text``."""
    return df.withColumn(out, parse_published(F.col(text)))


def with_date_reason(df: DataFrame, text: str = "published", out: str = "reason") -> DataFrame:
    """Add ``out``: 'no_date' (NULL, empty or blank text), 'bad_date' (unreadable),
    or NULL when the text parses."""
    dated = with_item_date(df, text, "_pd_date")
    reason = (F.when(F.col(text).isNull() | (strip_space(F.col(text)) == ""), F.lit("no_date"))
              .when(F.col("_pd_date").isNull(), F.lit("bad_date")))
    return dated.withColumn(out, reason).drop("_pd_date")


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or 'yyyy-MM-dd HH:mm:ss' text,
    independent of the session time zone."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast("timestamp_ntz")


def day_before(as_of) -> Column:
    """The last-day cutoff: ``as_of`` minus one day."""
    return ntz(as_of) - F.expr("INTERVAL 1 DAY")


def is_recent(item_date: Column, as_of) -> Column:
    """Strictly after ``as_of`` minus one day; no upper bound, so future rows count."""
    return item_date > day_before(as_of)


def iso_weekday(day: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(day) + 1


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 of a ``timestamp_ntz``, independent of the session zone."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """Inverse of :func:`epoch_seconds`."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))
