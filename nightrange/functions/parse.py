"""Parsing typed upload fields with native expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sensitivity words (lower-cased, spaces removed) and their codes.
SENSITIVITY_WORDS = {"open": 1, "shared": 1, "10kmbuffer": 2, "sensitive": 3}

# Boolean words accepted in uploads (lower-cased).
TRUE_WORDS = ["yes", "y", "true", "1"]
FALSE_WORDS = ["no", "n", "false", "0"]

INT_PATTERN = r"^[+-]?[0-9]+$"
DMY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$"
ISO_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$"


def clean(col: Column) -> Column:
    """Trimmed text; empty becomes NULL."""
    t = F.trim(col)
    return F.when(t != "", t)


def is_int_text(text: Column) -> Column:
    return F.coalesce(text.rlike(INT_PATTERN), F.lit(False))


def int_or_null(text: Column, dtype: str = "long") -> Column:
    """Whole-number text to a number; anything else NULL."""
    return F.when(is_int_text(text), text.try_cast(dtype))


def sensitivity_code(text: Column) -> Column:
    """Sensitivity words or digits to a code; empty or unknown text gives NULL."""
    key = F.lower(F.regexp_replace(text, r"\s", ""))
    expr = F.when(key.isNull() | (key == ""), F.lit(None).cast("int"))
    for word, code in SENSITIVITY_WORDS.items():
        expr = expr.when(key == word, F.lit(code))
    return expr.otherwise(int_or_null(key, "int"))


def parse_boolean(text: Column) -> tuple[Column, Column]:
    """(value, readable): empty reads as false; unknown words are unreadable."""
    key = F.lower(text)
    value = F.when(key.isin(TRUE_WORDS), True).when(key.isNull() | key.isin(FALSE_WORDS), False)
    return value, value.isNotNull()


def parse_date(text: Column) -> Column:
    """Day-first d/m/yyyy, d/m/yy (20yy) or ISO yyyy-mm-dd; impossible dates NULL."""
    t = F.trim(text)
    d = F.regexp_extract(t, DMY_PATTERN, 1)
    m = F.regexp_extract(t, DMY_PATTERN, 2)
    y = F.regexp_extract(t, DMY_PATTERN, 3)
    y = F.when(F.length(y) == 2, F.concat(F.lit("20"), y)).otherwise(y)
    dmy = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    iso = F.concat_ws(
        "-",
        F.regexp_extract(t, ISO_PATTERN, 1),
        F.lpad(F.regexp_extract(t, ISO_PATTERN, 2), 2, "0"),
        F.lpad(F.regexp_extract(t, ISO_PATTERN, 3), 2, "0"),
    )
    return (
        F.when(F.coalesce(t.rlike(DMY_PATTERN), F.lit(False)), F.try_to_date(dmy, "yyyy-MM-dd"))
        .when(F.coalesce(t.rlike(ISO_PATTERN), F.lit(False)), F.try_to_date(iso, "yyyy-MM-dd"))
    )


def parse_time(text: Column) -> Column:
    """H:mm or HH:mm[:ss] with hour 0-23 to ``HH:mm:ss``; anything else NULL."""
    t = F.trim(text)
    ok = F.coalesce(t.rlike(TIME_PATTERN), F.lit(False))
    h = F.regexp_extract(t, TIME_PATTERN, 1).try_cast("int")
    mi = F.regexp_extract(t, TIME_PATTERN, 2).try_cast("int")
    s_txt = F.regexp_extract(t, TIME_PATTERN, 3)
    s = F.when(s_txt == "", F.lit(0)).otherwise(s_txt.try_cast("int"))
    good = ok & h.between(0, 23) & mi.between(0, 59) & s.between(0, 59)
    return F.when(
        good,
        F.format_string("%02d:%02d:%02d", h, mi, s),
    )


def night_of(date_start: Column, pass_time: Column) -> Column:
    """The night a pass belongs to: the date of (date + time - 12 hours).

    Passes from 00:00:00 to 11:59:59 belong to the previous date. Computed on
    the hour field, so no time zone or daylight-saving rule can interfere.
    """
    hour = F.substring_index(pass_time, ":", 1).try_cast("int")
    return F.when(hour < 12, F.date_sub(date_start, 1)).when(hour.isNotNull(), date_start)
