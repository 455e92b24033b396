"""Field rules for request and table validation.

A rule set is an ordered list of :class:`Field` checks. :func:`apply_rules`
turns it into two columns: the names of failing fields in declaration order,
and every failure message joined by one space. All checks are built-in Spark
expressions (``rlike``, ``length``, ``isin``), so validation stays in the code
generator and costs one projection over the data, with no shuffle.

Regexes are whole-text matches: ``\\z`` anchors the end (Java's ``$`` would
also match before a final newline) and ``(?U)`` makes ``\\s`` cover Unicode
white space.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffgrid.functions.dates import parse_request_date

# Patterns the portal's field rules use.
NUMERIC = r"^[+-]?([0-9]*[.])?[0-9]+\z"
EMAIL = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"
PERSON_NAME = r"(?U)^[A-Z][a-zA-Z\s]*\z"
ADDRESS = r"(?U)^[a-zA-Z0-9\s,.-]+\z"
BANK_TEXT = r"(?U)^[a-zA-Z\s]+\z"
ALNUM = r"^[a-zA-Z0-9]+\z"
DIGITS = r"^[0-9]+\z"
CODE_LIST = r"(?U)^[A-Za-z0-9,_\s-]+\z"

Check = tuple[Callable[[Column], Column], str]


@dataclass(frozen=True)
class Field:
    """Checks for one field. ``checks`` are (ok-predicate, message) pairs.

    A required field first fails with a "required" message when empty; an
    optional field passes when empty.
    """

    name: str
    checks: Sequence[Check] = field(default_factory=tuple)
    required: bool = False


def nonempty(v: Column) -> Column:
    return v != ""


def matches(pattern: str) -> Callable[[Column], Column]:
    return lambda v: v.rlike(pattern)


def max_len(n: int) -> Callable[[Column], Column]:
    return lambda v: F.length(v) <= n


def exact_len(n: int) -> Callable[[Column], Column]:
    return lambda v: F.length(v) == n


def len_between(lo: int, hi: int) -> Callable[[Column], Column]:
    return lambda v: F.length(v).between(lo, hi)


def one_of(*values: str) -> Callable[[Column], Column]:
    return lambda v: v.isin(*values)


def calendar_date(v: Column) -> Column:
    return parse_request_date(v).isNotNull()


def numeric(label: str) -> Check:
    return matches(NUMERIC), f"{label} must be numeric."


def apply_rules(fields: Sequence[Field], value_of: Callable[[str], Column]) -> tuple[Column, Column]:
    """Return ``(failed_fields array<string>, errors string)`` for the rule set.

    ``value_of(name)`` gives the field's text with NULL already read as ''.
    """
    field_flags = []
    messages = []
    for fld in fields:
        v = value_of(fld.name)
        fails = []
        if fld.required:
            fails.append((v == "", f"{fld.name} is required."))
            for ok, msg in fld.checks:
                fails.append(((v != "") & ~ok(v), msg))
        else:
            for ok, msg in fld.checks:
                fails.append(((v != "") & ~ok(v), msg))
        any_fail = F.lit(False)
        for cond, msg in fails:
            any_fail = any_fail | cond
            messages.append(F.when(cond, F.lit(msg)))
        field_flags.append(F.when(any_fail, F.lit(fld.name)))
    failed = F.array_compact(F.array(*field_flags)) if field_flags else F.array().cast("array<string>")
    errors = F.array_join(F.array_compact(F.array(*messages)), " ") if messages else F.lit("")
    return failed, errors
