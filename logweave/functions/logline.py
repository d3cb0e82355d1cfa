"""Column expressions for W3C extended (IIS) access-log lines.

Every expression here is a built-in Spark expression, so parsing runs inside whole-stage
code generation with no Python in the row path. Lines are split at every single space, the
way the log writer separates fields; a '-' field stays a literal '-'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field positions of the default IIS layout, counted from 0:
# date, time, method (cs-method), url (cs-uri-stem), query (cs-uri-query), client ip (c-ip),
# agent (cs(User-Agent)), status (sc-status).
DATE_FIELD = 0
TIME_FIELD = 1
METHOD_FIELD = 4
URL_FIELD = 5
QUERY_FIELD = 6
IP_FIELD = 9
AGENT_FIELD = 10
STATUS_FIELD = 11
MIN_FIELDS = 12
# Fields of a whole line; the last four follow the agent.
ALL_FIELDS = 15

# Request times are UTC; the local clock of the site is UTC+8.
LOCAL_OFFSET_HOURS = 8
# Local time as written into the fact table: the hour is not zero-padded.
VISIT_TIME_FORMAT = "yyyy-MM-dd H:mm:ss"
# Urls ending in this suffix, in any letter case, are pages; everything else is a resource.
PAGE_SUFFIX = ".aspx"

_DATE_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_RE = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def staging_file(file_name: Column) -> Column:
    """True for files that readers skip: a base name starting with '.' or '_' or ending with '._COPYING_'."""
    base = F.substring_index(file_name, "/", -1)
    return base.startswith(".") | base.startswith("_") | base.endswith("._COPYING_")


def fields(line: Column) -> Column:
    """All fields of a line, split at every single space, empty pieces kept."""
    return F.split(line, " ", -1)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (from 0), or NULL when the line is too short; never raises under ANSI mode."""
    return F.get(parts, i)


def agent(parts: Column) -> Column:
    """The user agent; in a line with too many fields it holds raw spaces and takes up the extra ones."""
    spaced = F.concat_ws(" ", F.slice(parts, AGENT_FIELD + 1, F.greatest(F.size(parts) - ALL_FIELDS + 1, F.lit(0))))
    return F.when(F.size(parts) > ALL_FIELDS, spaced).otherwise(field(parts, AGENT_FIELD))


def is_directive(line: Column) -> Column:
    return line.startswith("#")


def local_wallclock(parts: Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> tuple[Column, Column]:
    """(UTC instant, local wall-clock) of fields 0 and 1, both NULL unless they form a real date-time.

    Valid is ``yyyy-MM-dd`` then ``H:mm:ss`` or ``HH:mm:ss`` with hour 0-23 and minute and second
    0-59, no fraction. Impossible dates such as 30 February give NULL. The wall clock is a
    timestamp without zone and the instant is its epoch day and seconds, so neither depends on
    the session time zone.
    """
    d = field(parts, DATE_FIELD)
    t = field(parts, TIME_FIELD)
    shape_ok = d.rlike(_DATE_RE) & t.rlike(_TIME_RE)
    # With the shape checked, the parts sit at fixed offsets; the hour has one or two digits.
    y = F.substring(d, 1, 4).cast("int")
    mo = F.substring(d, 6, 2).cast("int")
    dd = F.substring(d, 9, 2).cast("int")
    h = F.when(F.length(t) == 7, F.substring(t, 1, 1)).otherwise(F.substring(t, 1, 2)).cast("int")
    mi = F.substring(t, -5, 2).cast("int")
    s = F.substring(t, -2, 2).cast("int")
    wall = F.when(shape_ok, F.try_make_timestamp_ntz(y, mo, dd, h, mi, s))
    seconds = F.unix_date(F.to_date(wall)).cast("bigint") * 86400 + h * 3600 + mi * 60 + s
    utc = F.timestamp_seconds(seconds)
    local = wall + F.make_dt_interval(hours=F.lit(offset_hours))
    return utc, local


def visit_time(local: Column) -> Column:
    """Local time as text, ``yyyy-MM-dd H:mm:ss`` with an unpadded hour.

    The text is put together from the time's own parts, since formatting would take it through the
    session time zone, which has no such hour on the day its clocks change.
    """
    text = F.substring(local.cast("timestamp_ntz").cast("string"), 1, 19)
    return F.replace(text, F.lit(" 0"), F.lit(" "))


def is_page(url: Column, suffix: str = PAGE_SUFFIX) -> Column:
    """True when the whole url ends with the page suffix, ignoring letter case.

    Only the last characters are lower-cased, so long urls cost nothing extra.
    """
    n = len(suffix)
    return F.lower(F.right(url, F.lit(n))) == F.lit(suffix.lower())


def hour_bit(hour: Column) -> Column:
    """A one-bit mask for an hour of day; OR-ing masks and counting bits gives distinct hours."""
    return F.call_function("shiftleft", F.lit(1), hour)


def hour_of_visit_time(visit: Column) -> Column:
    """The hour of a ``yyyy-MM-dd H:mm:ss`` local time text."""
    return F.split(F.get(F.split(visit, " ", 2), 1), ":", 2).getItem(0).cast("int")
