"""Field-by-field history read back from the change log's ``Label: [Previous: x, Current: y]`` entries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.functions.dates import wall_time
from staffgrid.operators.relational import latest_per_key
from staffgrid.operators.sequences import last_non_null_in_order, previous_value_in_order, with_neighbours
from staffgrid.plans.changes import BANK_DIFF, PERSONAL_DIFF, WORK_DIFF
from staffgrid.session import reliable_checkpoint
from staffgrid.sources.tables import Tables

#: Employee columns whose changes are logged, by the label that the log gives them.
LOGGED_COLUMNS = {label: column for column, label in [*PERSONAL_DIFF, *WORK_DIFF, *BANK_DIFF] if column != "rule"}
#: One entry: label, old value up to the next ', Current: ', new value up to the ']' that ends the entry.
ENTRY = (r"(?s)([A-Za-z]+): \[Previous: (.*?), Current: (.*?)\]"
         r"(?=\z|, [A-Za-z]+: \[Previous: )")
#: Characters of an entry besides its label and values, and of the separator between entries.
_FRAME, _SEPARATOR = len(": [Previous: , Current: ]"), len(", ")


def _with_entries(log: DataFrame) -> DataFrame:
    """Rows with details, their ``_entries``, and ``_readable``: whether the entries make up the whole text."""
    part = [F.regexp_extract_all("change_details", F.lit(ENTRY), F.lit(i)) for i in (1, 2, 3)]
    entries = F.arrays_zip(part[0].alias("label"), part[1].alias("old"), part[2].alias("new"))
    length = F.aggregate("_entries", F.lit(-_SEPARATOR), lambda n, e: (
        n + F.length(e["label"]) + F.length(e["old"]) + F.length(e["new"]) + _FRAME + _SEPARATOR))
    return (log.filter(F.col("change_details").isNotNull()).withColumn("_entries", entries)
            .withColumn("_readable", length == F.length("change_details")))


def unreadable_change_details(t: Tables) -> DataFrame:
    """Log rows whose details are not a list of entries, for repair at the source."""
    return _with_entries(t.employee_change_log).filter(~F.col("_readable")).drop("_entries", "_readable")


def _value(written: str) -> Column:
    return F.nullif(F.col(written), F.lit("EMPTY"))


def _logged_values(log: DataFrame) -> DataFrame:
    """One row per readable entry: employee, label, old and new value, and when and where it stands in the log."""
    return _with_entries(log.select("id", "employee_id_fk", "create_datetime", "change_details")).filter("_readable").select(
        F.col("id").alias("log_id"), "employee_id_fk", F.col("create_datetime").alias("valid_from"),
        F.posexplode("_entries").alias("_at", "_e")).select(
        "log_id", (F.col("_at") + 1).alias("position"), "employee_id_fk", F.col("_e.label").alias("label"),
        _value("_e.old").alias("old_value"), _value("_e.new").alias("new_value"), "valid_from")


def field_value_history(t: Tables) -> DataFrame:
    """Every logged value of every employee field: when it held, and whether it continues the entry before it.

    Entries of an employee and label follow each other by time, log id and position. ``valid_to`` is when the next
    entry begins, NULL for the last. ``follows_previous`` is false where the old value differs from the value that
    the entry before it left, so where the log has a gap. Log rows of :func:`unreadable_change_details` are left out.
    """
    entries = _logged_values(t.employee_change_log)
    placed = with_neighbours(entries, ["employee_id_fk", "label"], "valid_from", ["log_id", "position"],
                             ["valid_from", "new_value"])
    return placed.select(
        "log_id", "position", "employee_id_fk", "label", "old_value", "new_value", "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        F.when(F.col("previous").isNotNull(), F.col("old_value").eqNullSafe(F.col("previous.new_value")))
        .alias("follows_previous"))


def employee_table_as_of(t: Tables, moment: dt.datetime) -> DataFrame:
    """The employees that existed at a past moment, with the values their logged fields had then.

    A field had the value that the first change after the moment replaced, or today's if none did. All logged fields
    are text, with NULL for ''. ``is_deleted`` undoes later deletions, and ``employment_state`` follows from the last
    activation or deactivation up to the moment. Log rows whose details cannot be read undo nothing.
    """
    at = wall_time(moment)
    log = t.employee_change_log
    changed = _logged_values(log.where(F.col("create_datetime") > at)).where(F.col("label").isin(*LOGGED_COLUMNS)).groupBy(
        "employee_id_fk", "label").agg(F.min_by("old_value", F.struct("valid_from", "log_id", "position")).alias("value"))
    # Written out, so that the join below is planned by the size of what really changed.
    undo = reliable_checkpoint(changed.groupBy(F.col("employee_id_fk").alias("_changed")).agg(
        F.map_from_entries(F.collect_list(F.struct("label", "value"))).alias("_undo")))
    status = log.where((F.col("create_datetime") <= at) & F.col("type_of_change").isin("ACTIVATE_EMPLOYMENT", "DEACTIVATE_EMPLOYMENT"))
    state = latest_per_key(status, ["employee_id_fk"], ["type_of_change"])

    def then(label: str, column: str) -> Column:
        past = F.when(F.map_contains_key("_undo", F.lit(label)), F.col("_undo")[label]).otherwise(F.col(column).cast("string"))
        return F.nullif(past, F.lit("")).alias(column)

    deleted_later = (F.col("is_deleted") == "Y") & (F.col("deleted_datetime") > at)
    return (t.employee.where(F.col("create_datetime") <= at).join(undo, F.col("id") == F.col("_changed"), "left")
            .join(state, F.col("id") == F.col("employee_id_fk"), "left").select(
                "id", "organization_id_fk", *[then(label, column) for label, column in LOGGED_COLUMNS.items()],
                F.when(deleted_later, F.lit("N")).otherwise(F.col("is_deleted")).alias("is_deleted"),
                F.when(F.col("type_of_change") == "ACTIVATE_EMPLOYMENT", F.lit("active"))
                .when(F.col("type_of_change").isNotNull(), F.lit("inactive")).alias("employment_state")))


def edit_sessions(t: Tables, requests: DataFrame, pause: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each person's edits, logged or requested, grouped into sessions that a longer pause than ``pause`` ends.

    A person is an employee number within the tenant of the edited employee. Edits of unknown employees, or by nobody,
    are left out; rejected requests count.
    """
    people = t.employee.select("id", "organization_id_fk")
    logged = t.employee_change_log.select(F.col("employee_id_fk").alias("id"), F.col("created_by").alias("actor"), "create_datetime")
    asked = requests.where("quarantine_reason is null").select(
        F.col("fields")["employee_id"].alias("_text"), F.col("fields")["logedInEmpNo"].alias("actor"),
        F.col("received_at").alias("create_datetime"))
    asked = asked.withColumn("id", F.col("_text").try_cast("bigint")).where(F.col("id").cast("string") == F.col("_text")).drop("_text")
    # One row for edits alike, so that the order of a person's rows is the same each time.
    edits = reliable_checkpoint(logged.unionByName(asked).where("actor != ''").join(people, "id").groupBy(
        "organization_id_fk", "actor", "create_datetime", "id").agg(F.count("*").alias("edits")))
    who = ["organization_id_fk", "actor"]
    placed = previous_value_in_order(edits, who, "create_datetime", "id", "create_datetime", "_before")
    starts = F.when(F.col("_before").isNull() | (F.col("create_datetime") - F.col("_before") > F.lit(pause)), F.col("create_datetime"))
    return last_non_null_in_order(placed, who, "create_datetime", "id", starts, "started_at").groupBy(*who, "started_at").agg(
        F.max("create_datetime").alias("ended_at"), F.sum("edits").alias("edits"), F.countDistinct("id").alias("employees"))
