"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-time text layout of sensor messages, and its exact shape.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"

# Layout of post dates and of activity-log timestamps.
DISPLAY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DISPLAY_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text, fmt: str = EVENT_TIME_FORMAT, shape: str = EVENT_TIME_SHAPE) -> Column:
    """Parse text of exactly ``fmt``; anything else (fractions, a zone suffix,
    other separators, junk, null) gives null instead of failing the job."""
    t = _col(text)
    return F.when(t.rlike(shape), F.try_to_timestamp(t, F.lit(fmt)))


def strip_whitespace(text) -> Column:
    """Trim leading and trailing Unicode white space (tabs, newlines, no-break
    spaces included); ``F.trim`` would remove only ASCII spaces."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def default_if_missing(value, default: str) -> Column:
    """The value as text, or ``default`` when it is null."""
    return F.coalesce(_col(value).cast("string"), F.lit(default))


def format_epoch(seconds, fmt: str = DISPLAY_TIME_FORMAT) -> Column:
    """Epoch seconds (fraction dropped) as UTC text."""
    whole = F.floor(_col(seconds)).cast("long")
    return F.date_format(F.timestamp_seconds(whole), fmt)


def date_path_parts(date) -> tuple[Column, Column, Column]:
    """Four-digit year and two-digit month and day of a date, as text."""
    d = _col(date)
    return F.date_format(d, "yyyy"), F.date_format(d, "MM"), F.date_format(d, "dd")


def dated_folder(root: str, date) -> Column:
    """``root/yyyy/MM/dd`` for a date column."""
    y, m, d = date_path_parts(date)
    return F.concat_ws("/", F.lit(root.rstrip("/")), y, m, d)


def relative_drop(hi, lo) -> Column:
    """``(hi - lo) / hi`` in doubles, or 0 when ``hi <= 0``."""
    h = _col(hi).cast("double")
    lo_ = _col(lo).cast("double")
    return F.when(h > 0, (h - lo_) / h).otherwise(F.lit(0.0))


def threshold_or_zero(value, threshold: float) -> Column:
    """The value when it reaches ``threshold``, else 0.0."""
    v = _col(value)
    return F.when(v >= threshold, v).otherwise(F.lit(0.0))


def tumbling_start(ts, minutes: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``minutes`` holding ``ts``."""
    size = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / size) * size)


def tumbling_start_by(ts, minutes) -> Column:
    """As ``tumbling_start`` with the window length taken from a column."""
    size = _col(minutes).cast("long") * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / size) * size)
