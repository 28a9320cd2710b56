"""Column expressions that turn raw bar-file text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM.  Anything that does not match the accepted
shape becomes NULL instead of failing the job (ANSI casts would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Bar time: YYYY-MM-DD, a space or T, HH:MM:SS, optional fraction, optional UTC offset.
BAR_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
)

# A bar file is NAME_minute.csv with a non-empty NAME; NAME is the symbol, kept as written.
BAR_FILE = r"^(.+)_minute\.csv$"
BAR_FILE_SUFFIX = "_minute.csv"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters that can occur in decimal text.
DECIMAL_CHARS = "0123456789.eE+-"


def parse_decimal(c: Column | str) -> Column:
    """Decimal text to double; NULL for empty, NaN, thousands separators or any other text.

    Text made only of digits, sign, point and exponent characters is exactly
    decimal text whenever the cast accepts it, so a character filter stands in
    for the regular expression ``DECIMAL_TEXT`` at a fraction of its cost; it
    also rules out the ``NaN``, ``Infinity`` and ``1.5d`` forms the cast would take.
    """
    text = F.trim(_col(c))
    only_decimal_chars = F.translate(text, DECIMAL_CHARS, "") == F.lit("")
    value = text.try_cast("double")
    return F.when(only_decimal_chars & (F.abs(value) < float("inf")), value)


def parse_bar_time(c: Column | str) -> Column:
    """Bar time text to ``timestamp_ntz`` on the exchange wall clock.

    A UTC offset is dropped rather than applied, so the trading date never
    depends on the session time zone.  Impossible calendar dates give NULL.
    """
    text = _col(c)
    # The cast to timestamp_ntz keeps the wall clock and ignores an offset; the
    # shape test rejects the looser forms the cast would also accept.
    return F.when(text.rlike(BAR_TIME), text.try_cast("timestamp_ntz"))


def is_bar_file(c: Column | str) -> Column:
    """True for ``NAME_minute.csv`` with a non-empty NAME (the pattern ``BAR_FILE``).

    The suffix test is pushed into the Parquet scan as a string filter.
    """
    name = _col(c)
    return name.endswith(BAR_FILE_SUFFIX) & (F.length(name) > len(BAR_FILE_SUFFIX))


def symbol_from_file_name(c: Column | str) -> Column:
    """The symbol carried by a bar file name, NULL for files that are not bar files."""
    name = _col(c)
    return F.when(is_bar_file(name), name.substr(F.lit(1), F.length(name) - len(BAR_FILE_SUFFIX)))
