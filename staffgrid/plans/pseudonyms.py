"""Copies of the tables with personal data in which every personal value has a keyed stand-in, for testers."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable
from urllib.parse import quote_plus, unquote_plus

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.functions.stand_ins import stand_ins
from staffgrid.plans.history import LOGGED_COLUMNS
from staffgrid.sources.requests import FORM, JSON
from staffgrid.sources.tables import Tables

#: Employee columns, and request fields of the same names, that tell who somebody is.
PERSONAL_COLUMNS = ["fname", "mname", "lname", "mobile", "email", "email_office", "address_current", "address_permanent",
                    "emerg_contact_name", "emerg_contact_number", "aadhaar_no", "pan_no", "uan_no", "esic_no", "bank_accnt_no"]
_PERSONAL = {*PERSONAL_COLUMNS, "dob"}

#: A stretch of text, and how to write its stand-in; None for text that stays.
Part = tuple[str, Callable[[str], str] | None]

_ENTRY = re.compile(r"([A-Za-z]+): \[Previous: (.*?), Current: (.*?)\](?:\Z|, (?=[A-Za-z]+: \[Previous: ))", re.S)
_STRING = r'"(?:[^"\\]|\\.)*"'
_MEMBER = re.compile(rf"({_STRING})(?:\s*:\s*({_STRING}|-?[0-9][0-9.eE+-]*|[\[{{])?)?", re.S)
_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?")
_BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")
_DATE = re.compile(r"([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})")


def _part(column: str, text: str, write: Callable[[str], str] = str) -> Part:
    """A personal value. A birth date moves to the end of its year; one that no calendar has stays."""
    date = _DATE.fullmatch(text) if column == "dob" else None
    if not date:
        return text, write
    try:
        dt.date(int(date[1]), int(date[3]), int(date[4]))
    except ValueError:
        return write(text), None
    return write(f"{date[1]}{date[2]}12{date[2]}31"), None


def _detail_parts(details: str) -> list[Part]:
    """Change-log details: old and new values of personal fields. Details that are no list of entries go whole."""
    parts, at = [], 0
    for entry in _ENTRY.finditer(details):
        if entry.start() != at:
            return [(details, str)]
        column = LOGGED_COLUMNS.get(entry[1])
        for value in (2, 3):
            parts.append((details[at:entry.start(value)], None))
            parts.append(_part(column, entry[value]) if column in _PERSONAL and entry[value] != "EMPTY" else (entry[value], None))
            at = entry.end(value)
        parts.append((details[at:entry.end()], None))
        at = entry.end()
    return parts if at == len(details) else [(details, str)]


def _json_parts(body: str) -> list[Part]:
    """A JSON object's personal members; all else stays as sent. A body that is none, or nests a personal value, goes whole."""
    try:
        if not isinstance(json.loads(body), dict):
            return [(body, str)]
    except (ValueError, RecursionError):
        return [(body, str)]
    parts, at = [], 0
    for member in _MEMBER.finditer(body):
        if not member[2] or json.loads(member[1]) not in _PERSONAL:
            continue
        given = member[2]
        if given in ("[", "{"):
            return [(body, str)]
        quoted = given.startswith('"')

        def write(text: str, escape: bool = given.isascii() or "\\u" in given, quoted: bool = quoted) -> str:
            return text if not quoted and _NUMBER.fullmatch(text) else json.dumps(text, ensure_ascii=escape)

        parts += [(body[at:member.start(2)], None), _part(json.loads(member[1]), json.loads(given) if quoted else given, write)]
        at = member.end(2)
    return [*parts, (body[at:], None)]


def _form_parts(body: str) -> list[Part]:
    """A form's personal fields; all else stays as sent. A form with a broken escape goes whole."""
    if _BAD_ESCAPE.search(body):
        return [(body, str)]
    parts = []
    for piece in re.split("(&)", body):
        name, equals, value = piece.partition("=")
        field = unquote_plus(name)
        parts += [(name + equals, None), _part(field, unquote_plus(value), quote_plus) if field in _PERSONAL else (value, None)]
    return parts


def _replaced(column: str | Column, split: Callable[[str], list[Part]], key: str) -> Column:
    """The column with the stand-ins of the parts that ``split`` finds; a batch of rows is replaced at once."""
    @F.pandas_udf("string")
    def replace(texts: pd.Series) -> pd.Series:
        rows = [split(text) if isinstance(text, str) else None for text in texts]
        new = iter(stand_ins([text for parts in rows if parts for text, write in parts if write], key))
        return pd.Series([None if parts is None else "".join([write(next(new)) if write else text for text, write in parts])
                          for parts in rows], dtype=object)

    return replace(column)


def _whole(text: str) -> list[Part]:
    return [(text, str)]


def pseudonymized_employees(t: Tables, key: str) -> DataFrame:
    """The employee table with stand-ins in :data:`PERSONAL_COLUMNS` and birth dates moved to the end of their year."""
    return t.employee.withColumns({c: _replaced(c, _whole, key) for c in PERSONAL_COLUMNS} | {
        "dob": F.make_date(F.year("dob"), F.lit(12), F.lit(31))})


def pseudonymized_logins(t: Tables, key: str) -> DataFrame:
    """The login table with stand-ins for user names, which are mobiles or emails."""
    return t.user_login.withColumn("username", _replaced("username", _whole, key))


def pseudonymized_change_log(t: Tables, key: str) -> DataFrame:
    """The change log with stand-ins for old and new personal values. Reasons stay."""
    return t.employee_change_log.withColumn("change_details", _replaced("change_details", _detail_parts, key))


def pseudonymized_requests(t: Tables, key: str) -> DataFrame:
    """The request table with stand-ins for personal values in the bodies. A body that cannot be read, or of another
    content type, is replaced as a whole, marks excepted, so that it stays unreadable."""
    kind = F.coalesce("content_type", F.lit(""))
    return t.change_requests.withColumn("body", F.coalesce(
        _replaced(F.when(kind == JSON, F.col("body")), _json_parts, key),
        _replaced(F.when(kind == FORM, F.col("body")), _form_parts, key),
        _replaced(F.when(~kind.isin(JSON, FORM), F.col("body")), _whole, key)))


def write_pseudonymized_tables(t: Tables, key: str, out_dir: str) -> DataFrame:
    """Write the four tables that hold personal data to a fresh folder, and return the employees from there.

    Whoever has the key can undo the stand-ins, so it must not go to the testers. Employee numbers, codes and dates of
    employment stay. No table is shuffled.
    """
    copies = {"employee": pseudonymized_employees, "user_login": pseudonymized_logins,
              "employee_change_log": pseudonymized_change_log, "change_requests": pseudonymized_requests}
    for name, copy in copies.items():
        copy(t, key).write.parquet(f"{out_dir}/{name}.parquet")
    return Tables(t.spark, out_dir).employee
