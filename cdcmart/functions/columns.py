"""Column expressions: envelope parsing, time conversion and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdcmart.specs import envelope_schema


def utf8_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """``text`` as a struct when it is one complete JSON object, else null.

    Undeclared fields are ignored and a field of the wrong type is null on its own. The text is
    parsed once, as the only element of an array, so a second object or anything else behind the
    first breaks the array. Text that closes the array itself shows when another element
    follows it; only texts with a bracket behind an object can do so.
    """
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), strict)
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))).eqNullSafe(F.lit(2))
    whole = ~text.rlike(r"\}\s*\]") | followed
    return F.transform(F.array(elements), lambda parsed: F.when((F.size(parsed) == 1) & whole, parsed[0]))[0]


def parse_envelope(value_text: Column, row: T.StructType) -> Column:
    """Envelope text of a change to one table's rows as a struct, see ``parse_object``."""
    return parse_object(value_text, envelope_schema(row))


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp with millisecond precision."""
    return F.timestamp_millis(ms)


def epoch_ms_to_second(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp truncated to the whole second (floor)."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(1000)))


def half_up_pct(flag_sum: Column, flag_count: Column, digits: int = 2) -> Column:
    """Mean of a 0/1 flag times 100, rounded half up to ``digits`` decimals, exactly.

    Uses integer arithmetic, so ties round up regardless of binary floating point:
    floor((2 * 10^digits * 100 * s + n) / (2 n)) / 10^digits. Null when n is 0.
    """
    scale = 10 ** digits
    s = flag_sum.cast("long")
    n = flag_count.cast("long")
    numerator = s * F.lit(2 * 100 * scale) + n
    denominator = n * F.lit(2)
    # numerator - (numerator mod denominator) divides exactly, so the quotient is an integer.
    whole = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(n > 0, whole / F.lit(float(scale)))


def null_safe_equal_columns(left: list[Column], right: list[Column]) -> Column:
    """All pairs equal, nulls equal to nulls."""
    cond = F.lit(True)
    for a, b in zip(left, right, strict=True):
        cond = cond & a.eqNullSafe(b)
    return cond


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, independent of the session time zone."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def utc_day_of_ms(ms: Column) -> Column:
    """The UTC calendar day of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))
