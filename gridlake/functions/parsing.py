"""Strict text parsing of feed fields into typed columns.

Every parser returns null for text it cannot read instead of raising, whatever
the session's ANSI setting; callers decide whether unreadable text is quarantined
or fails the job (``fail_if``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally followed by a 'T' time part that is ignored.
ISO_DATE_TEXT = r"^(\d{4}-\d{2}-\d{2})(T.*)?$"
# Whole number, optional sign.
INTEGER_TEXT = r"^[+-]?\d+\z"
# Whole or decimal number, optional sign; possessive, as no shorter match could lead further.
NUMBER_TEXT = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)"
# Carbon interval bound, minute precision with a literal Z.
INTERVAL_TS_TEXT = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})Z\z"
# An instant as other loaders write it: seconds, an offset, a blank for T, outer white space, no leading zeros.
ANY_INSTANT_TEXT = r"^\s*(\d{4})-(\d\d?)-(\d\d?)[T ](\d\d?):(\d\d?)(?::(\d\d?))?(?:Z|([+-])(\d\d?):(\d\d))\s*\z"


def iso_date(text: Column) -> Column:
    """ISO date text (a trailing T time part ignored) as a date; null if unreadable.

    Accepts what ``ISO_DATE_TEXT`` accepts: ten characters ``yyyy-MM-dd``,
    optionally followed by ``T`` and anything. The layout is checked by
    position and the date by a cast, which avoids a regular expression per row.
    """
    n = F.length(text)
    day = F.substring(text, 1, 10)
    shaped = (
        ((n == 10) | ((n > 10) & (F.substring(text, 11, 1) == "T")))
        & (F.substring(text, 5, 1) == "-")
        & (F.substring(text, 8, 1) == "-")
        & (F.translate(day, "0123456789", "") == "--")
    )
    return F.when(shaped, day.try_cast("date"))


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_TEXT)


def integer(text: Column, type_name: str = "int") -> Column:
    """Whole-number text as an integer type; null if not a whole number or out of range."""
    return F.when(is_integer_text(text), text.try_cast(type_name))


def number_as_double(text: Column) -> Column:
    """Number text as double; null if unreadable.

    Whole numbers take Spark's allocation-free integer parser first; only other
    text falls back to the general floating-point parser.
    """
    return F.coalesce(text.try_cast("bigint").cast("double"), text.try_cast("double"))


def number_as_bigint(text: Column) -> Column:
    """Number text as bigint; decimal text is rounded half away from zero."""
    return F.coalesce(text.try_cast("bigint"), F.round(text.try_cast("double")).try_cast("bigint"))


def all_numbers(texts: list[Column]) -> Column:
    """True when every non-null text is a whole or decimal number (``NUMBER_TEXT``).

    The texts are joined and matched with one pattern, which costs one regular
    expression per row instead of one per field. The match stands in a lambda, which
    keeps Spark from fusing it and the casts of all fields into one method that is
    too long for the JVM to compile.
    """
    joined = F.concat_ws("\x1f", F.lit("0"), *texts)  # the constant keeps a lone empty text apart from none
    return F.forall(F.array(joined), lambda text: text.rlike(f"^0(?:\x1f{NUMBER_TEXT})*+\\z"))


def interval_ts(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mmZ`` as a zoneless timestamp with the same wall-clock digits.

    The Z is matched as a literal and no zone shift applies. Other text,
    including text with seconds, gives null.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    return F.when(
        text.rlike(INTERVAL_TS_TEXT),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0)),
    )


def any_instant(text: Column) -> Column:
    """Text that ``ANY_INSTANT_TEXT`` matches as UTC wall clock; null if the date or time doesn't exist.

    The parts are taken out with one pattern; a missing second or offset counts as zero.
    The parts are bound to a lambda, so that the pattern runs once and not for every use of a part.
    """
    parts = F.split(F.regexp_replace(text, ANY_INSTANT_TEXT, "$1,$2,$3,$4,$5,0$6,$7,0$8,0$9"), ",")

    def read(parts: Column) -> Column:
        year, month, day, hour, minute, second = [parts[k].cast("int") for k in range(6)]
        away = (parts[7].cast("int") * 60 + parts[8].cast("int")) * F.when(parts[6] == "-", -1).otherwise(1)
        local = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
        return F.when((second < 60) & (parts[8].cast("int") < 60), F.timestamp_add("MINUTE", -away, local))

    return F.when(text.rlike(ANY_INSTANT_TEXT), F.transform(F.array(parts), read)[0])


def fail_if(condition: Column, message: str, value: Column) -> Column:
    """``value``, but the task fails with ``message`` on a row where ``condition`` holds."""
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(value)
