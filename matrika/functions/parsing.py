"""Column expressions that turn delivered answer text into numbers and codes.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matrika.codebooks import FILE_NAME_PREFIX, REPORT_STATES

# Characters that may surround a number.
WHITE_SPACE = " \t\n\r\f\u000b"

_INT_MIN = -2147483648
_INT_MAX = 2147483647
_DOUBLE_MAX = 1.7976931348623157e308


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_value(text: str | Column) -> Column:
    """Text read as a decimal number, before the finiteness check.

    Spark's casts ignore surrounding white space but raise and catch an
    exception internally for every text they reject, which is slow. So each
    cast only sees text that a cheap character check has already shaped:
    digits, number symbols and white space. Anything else (NaN, Infinity,
    '1d', hex, junk) is no number.
    """
    c = _col(text)
    others = r"+\-.eE \t\n\r\f\x0B"
    number_text = F.rlike(c, F.lit(rf"\A[{others}]*+[0-9][0-9{others}]*+\z"))
    return F.when(number_text, c.try_cast("double"))


def utc_micros(rows: DataFrame, column: str) -> Column:
    """Microseconds from 1970 to a time of ``rows``; one stored without a time zone is in UTC."""
    if dict(rows.dtypes)[column] == "timestamp":
        return F.unix_micros(column)
    minutes = (F.unix_date(F.col(column).cast("date")).cast("long") * 24 + F.hour(column)) * 60 + F.minute(column)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), F.col(column)) * 1_000_000).cast("long")


def finite(value: str | Column) -> Column:
    """The value if it is a finite double, else NULL."""
    v = _col(value)
    return F.when(F.abs(v) <= F.lit(_DOUBLE_MAX), v)


def measure(text: str | Column) -> Column:
    """Read answer text as a decimal number.

    Surrounding white space is ignored. Empty, unreadable, NaN or infinite
    text (including numbers too large for a double) gives NULL.
    """
    return finite(decimal_value(text))


def whole_code(value: str | Column) -> Column:
    """A parsed measure that is whole and fits INT, as INT; else NULL."""
    v = _col(value)
    fits = (v == F.floor(v)) & v.between(_INT_MIN, _INT_MAX)
    return F.when(fits, v.cast("int"))


def code(text: str | Column) -> Column:
    """Read answer text as a whole-number code: '1.0' gives 1, '1.9' NULL."""
    return whole_code(measure(text))


def base_name(path: str | Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def file_state_code(path: str | Column) -> Column:
    """The two-digit state number after the name prefix in a file's base name.

    NULL when the base name does not start with the prefix and two digits.
    """
    pattern = "^" + FILE_NAME_PREFIX + r"([0-9]{2})([^0-9]|$)"
    digits = F.regexp_extract(base_name(path), pattern, 1)
    return F.when(digits != "", digits.cast("int"))


def state_name(state_code: str | Column) -> Column:
    """Report-state name for a state code; NULL for any other code."""
    pairs = []
    for k, v in REPORT_STATES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(state_code))


def is_report_state(state_code: str | Column) -> Column:
    """True for the codes of the seven report states (NULL stays NULL)."""
    return _col(state_code).isin(list(REPORT_STATES))


def row_state_code(text: str | Column) -> Column:
    """The state a row's own state text names.

    Surrounding white space is trimmed. A whole number (digits only, leading
    zeros allowed) gives that number; a report state's name, ignoring case,
    with a space or '_' between words, gives its code; anything else NULL.
    """
    trimmed = F.regexp_extract(_col(text), r"^\s*(.*?)\s*$", 1)
    digits = F.when(F.regexp_like(trimmed, F.lit(r"^[0-9]+$")), trimmed.try_cast("int"))
    normalised = F.lower(F.regexp_replace(trimmed, "_", " "))
    pairs = []
    for k, v in REPORT_STATES.items():
        pairs += [F.lit(v.lower()), F.lit(k)]
    by_name = F.try_element_at(F.create_map(*pairs), normalised)
    return F.coalesce(digits, by_name)


def area(rural_code: str | Column) -> Column:
    """'rural' for area code 1, 'urban' for 2, NULL for anything else."""
    c = _col(rural_code)
    return F.when(c == 1, "rural").when(c == 2, "urban")


def age_band(age: str | Column) -> Column:
    """Five-year band of an age ('15-19' ... '45-49'); 'other' outside 15 to under 50."""
    whole = F.floor(_col(age))
    low = whole - F.pmod(whole - F.lit(15), F.lit(5))
    inside = (whole >= 15) & (whole < 50)
    return F.when(
        inside, F.concat(low.cast("string"), F.lit("-"), (low + 4).cast("string"))
    ).otherwise(F.lit("other"))
