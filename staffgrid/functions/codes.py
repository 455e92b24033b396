"""Employee-number arithmetic on text codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits of a run that are added as one 64-bit integer; 10**18 + step never overflows.
_TAIL = 18


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _plus_one_digits(digits: Column) -> Column:
    """Add one to a digit string of any length, growing it only on overflow."""
    prefix = F.regexp_extract(digits, r"^(.*?)([0-8]?)(9*)$", 1)
    bump = F.regexp_extract(digits, r"^(.*?)([0-8]?)(9*)$", 2)
    nines = F.regexp_extract(digits, r"^(.*?)([0-8]?)(9*)$", 3)
    raised = F.when(bump == "", F.lit("1")).otherwise((bump.cast("int") + 1).cast("string"))
    return F.concat(prefix, raised, F.repeat(F.lit("0"), F.length(nines)))


def increment_code(code: Column | str, step: Column | int) -> Column:
    """Add ``step`` (0-99) to the first run of digits in ``code``.

    The run keeps its zero padding and grows only on overflow, exactly for any
    run length: '0099' + 1 = '0100', 'A9B9' + 1 = 'A10B9', '2024-001' + 1 =
    '2025-001'. A code without digits gets ``step`` appended as text.
    """
    code = _c(code)
    step = F.lit(step) if isinstance(step, int) else step
    step = step.cast("bigint")
    pattern = r"(?s)^([^0-9]*)([0-9]+)(.*)$"
    head_text = F.regexp_extract(code, pattern, 1)
    run = F.regexp_extract(code, pattern, 2)
    rest = F.regexp_extract(code, pattern, 3)
    run_len = F.length(run)
    tail_len = F.least(run_len, F.lit(_TAIL))
    high = F.substring(run, F.lit(1), run_len - tail_len)
    low = F.substring(run, run_len - tail_len + 1, tail_len)
    low_sum = low.cast("bigint") + step
    cap = F.concat(F.lit("1"), F.repeat(F.lit("0"), tail_len)).cast("decimal(20,0)")
    carry = low_sum.cast("decimal(20,0)") >= cap
    short_digits = F.lpad(low_sum.cast("string"), F.greatest(run_len, F.length(low_sum.cast("string"))), "0")
    long_low = F.lpad(
        F.when(carry, (low_sum.cast("decimal(20,0)") - cap).cast("bigint")).otherwise(low_sum).cast("string"),
        _TAIL, "0")
    long_digits = F.concat(F.when(carry, _plus_one_digits(high)).otherwise(high), long_low)
    digits = F.when(high == "", short_digits).otherwise(long_digits)
    has_digit = code.rlike("[0-9]")
    return F.when(code.isNull(), F.lit(None).cast("string")).when(
        has_digit, F.concat(head_text, digits, rest)).otherwise(F.concat(code, step.cast("string")))
