"""Display names built from the three name parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(fname: Column | str = "fname", mname: Column | str = "mname",
              lname: Column | str = "lname") -> Column:
    """Upper-cased ``fname + ' ' + mname + ' ' + lname`` with a NULL middle name read as ''.

    A missing middle name leaves two spaces; a NULL first or last name gives NULL.
    Spark's ``upper`` is Unicode upper-casing.
    """
    return F.upper(F.concat(_c(fname), F.lit(" "), F.coalesce(_c(mname), F.lit("")), F.lit(" "), _c(lname)))


def strict_full_name(fname: Column | str = "fname", mname: Column | str = "mname",
                     lname: Column | str = "lname") -> Column:
    """The roster's name: NULL as soon as any of the three parts is NULL."""
    return F.upper(F.concat(_c(fname), F.lit(" "), _c(mname), F.lit(" "), _c(lname)))
