"""Reading numbers that exchanges publish as text.

Feeds and landed snapshots write prices with comma groups, international
(``1,234,567.50``) or Indian (``12,34,567.50``), and use ``-`` or blanks for a
missing value.  A value is read only when it is an optional minus sign, digits
with commas anywhere in the integer part, and an optional fraction; anything
else becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, an integer part of digits and commas holding at least one
# digit, and an optional fraction of one or more digits.
NUMBER_PATTERN = r"^-?[0-9,]*[0-9][0-9,]*(\.[0-9]+)?$"
WHOLE_NUMBER_PATTERN = r"^-?[0-9,]*[0-9][0-9,]*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Text to double under the comma-group rule; other text becomes null."""
    c = _col(c).cast("string")
    return F.when(c.rlike(NUMBER_PATTERN),
                  F.replace(c, F.lit(","), F.lit("")).try_cast("double"))


def correlation(x, y) -> Column:
    """Pearson correlation within a group, from -1 to 1; null where either never varies."""
    spread = F.stddev_pop(x) * F.stddev_pop(y)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop(x, y), spread))))


def plain_number(c) -> Column:
    """A double as digits without an exponent, which ``parse_number`` reads back exactly."""
    text = _col(c).cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign, power = F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 4).try_cast("int")
    digits = F.concat(F.regexp_extract(text, pattern, 2), F.regexp_extract(text, pattern, 3))
    whole, rest = F.rpad(digits, power + 1, F.lit("0")), F.substring(digits, power + 2, F.length(digits))
    large = F.concat(sign, whole, F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(""))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(power >= 0, large).when(power < 0, small).otherwise(text)


def parse_decimal(c, precision: int = 38, scale: int = 6) -> Column:
    """Text to an exact decimal under the same rule."""
    c = _col(c).cast("string")
    return F.when(c.rlike(NUMBER_PATTERN),
                  F.replace(c, F.lit(","), F.lit("")).try_cast(f"decimal({precision},{scale})"))


def parse_whole_number(c) -> Column:
    """Text to bigint under the same rule, for counts and quantities.

    A fraction other than zeros makes the value null rather than truncated.
    """
    c = _col(c).cast("string")
    exact = parse_decimal(c, 38, 6)
    return F.when(exact == F.floor(exact), exact.try_cast("long"))
