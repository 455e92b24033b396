"""Data-quality checks over the stored tables.

Each check returns the offending rows (or groups) with the reason, so a data
team can fix them at the source. All checks are scans plus keyed aggregates
and equi-joins; none compares all pairs of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid import schemas
from staffgrid.functions import rules as R
from staffgrid.functions.text import is_blank_unicode, trim_unicode
from staffgrid.operators.relational import is_live
from staffgrid.operators.sequences import last_non_null_in_order, previous_row_in_order
from staffgrid.sources.tables import Tables

IDENTIFIER_FIELDS = ("mobile", "email", "aadhaar_no", "uan_no", "esic_no", "pan_no")
SATURDAY_RULE = "4TH_SATURDAY_APPLICABLE"
DUPLICATE_WINDOW_SECONDS = 5


def stored_identifier_duplicates(t: Tables) -> DataFrame:
    """Identifier values (lower-cased, untrimmed) held by two or more employees of a tenant.

    The identifiers are unpivoted into one (tenant, field, value, id) stream and
    de-duplicated on all four columns first, so the grouping shuffle carries
    each holder once.
    """
    stacked = t.employee.select(
        "organization_id_fk", "id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.lower(F.col(f)).alias("value"))
                            for f in IDENTIFIER_FIELDS])).alias("_kv"),
    ).select("organization_id_fk", "id", "_kv.field", "_kv.value")
    stacked = stacked.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    return (stacked.groupBy("organization_id_fk", "field", "value")
            .agg(F.count("*").alias("holder_count"), F.array_sort(F.collect_list("id")).alias("holder_ids"))
            .filter(F.col("holder_count") >= 2))


def employee_number_collisions(t: Tables) -> DataFrame:
    """Employee numbers shared in a tenant after trimming and upper-casing, with exact repeats flagged."""
    emp = t.employee.filter(F.col("emp_no").isNotNull()).select(
        "organization_id_fk", "id", "emp_no", F.upper(trim_unicode("emp_no")).alias("emp_no_normal"))
    exact = (emp.groupBy("organization_id_fk", "emp_no_normal", "emp_no")
             .agg(F.collect_set("id").alias("_ids")))
    grouped = exact.groupBy("organization_id_fk", "emp_no_normal").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_ids")))).alias("holder_ids"),
        F.max(F.size("_ids")).alias("_max_exact"))
    return grouped.filter(F.size("holder_ids") >= 2).select(
        "organization_id_fk", "emp_no_normal", "holder_ids", (F.col("_max_exact") >= 2).alias("exact_duplicate"))


def dangling_manager_references(t: Tables) -> DataFrame:
    """Live employees whose manager number names themselves, nobody, only deleted
    employees, or nobody flagged as manager in the tenant."""
    emp = t.employee
    cands = emp.filter(is_live() & F.col("manager_empid").isNotNull() & (F.col("manager_empid") != "")).select(
        "id", "organization_id_fk", "emp_no", "manager_empid")
    holders = (emp.filter(F.col("emp_no").isNotNull()).groupBy("organization_id_fk", "emp_no")
               .agg(F.count_if(is_live()).alias("_live"),
                    F.count_if(is_live() & (F.col("is_manager") == 1)).alias("_live_mgr"))
               .withColumnRenamed("organization_id_fk", "_h_org").withColumnRenamed("emp_no", "_h_no"))
    j = cands.join(holders, (cands["organization_id_fk"] == holders["_h_org"])
                   & (cands["manager_empid"] == holders["_h_no"]), "left")
    problem = (F.when(F.col("emp_no") == F.col("manager_empid"), F.lit("self"))
               .when(F.col("_h_no").isNull(), F.lit("no_such_employee"))
               .when(F.col("_live") == 0, F.lit("manager_deleted"))
               .when(F.col("_live_mgr") == 0, F.lit("not_flagged_manager")))
    return j.select("id", "organization_id_fk", "manager_empid", problem.alias("problem")).filter(
        F.col("problem").isNotNull())


def orphan_mapping_rows(t: Tables) -> DataFrame:
    """Office and rule mapping rows that repeat, or point to no employee, no
    location/rule, or a location/rule whose code differs."""
    loc = (t.employee_location_mapping.select(F.lit("location").alias("bridge"), "employee_id_fk",
                                              F.col("location_id_fk").alias("ref_id"),
                                              F.col("location_code").alias("code")))
    rule = (t.employee_rule_mapping.select(F.lit("rule").alias("bridge"), "employee_id_fk",
                                           F.col("rule_id_fk").alias("ref_id"), F.col("rule_code").alias("code")))
    groups = loc.unionByName(rule).groupBy("bridge", "employee_id_fk", "ref_id", "code").agg(
        F.count("*").alias("copies"))
    refs = (t.employee_location.select(F.lit("location").alias("_r_bridge"), F.col("id").alias("_r_id"),
                                       F.col("location_code").alias("_r_code"))
            .unionByName(t.config_master.select(F.lit("rule").alias("_r_bridge"), F.col("id").alias("_r_id"),
                                                F.col("code").alias("_r_code")))
            .groupBy("_r_bridge", "_r_id").agg(F.collect_set("_r_code").alias("_r_codes")))
    emp_ids = t.employee.select(F.col("id").alias("_e_id")).distinct()
    j = (groups.join(refs, (groups["bridge"] == refs["_r_bridge"]) & (groups["ref_id"] == refs["_r_id"]), "left")
         .join(emp_ids, groups["employee_id_fk"] == emp_ids["_e_id"], "left"))
    unknown_ref = F.col("_r_id").isNull()
    mismatch = ~unknown_ref & ~F.array_contains(F.col("_r_codes"), F.col("code"))
    out = j.select("bridge", "employee_id_fk", "ref_id", "code", "copies",
                   F.col("_e_id").isNull().alias("unknown_employee"), unknown_ref.alias("unknown_ref"),
                   F.coalesce(mismatch, F.lit(False)).alias("code_mismatch"))
    return out.filter((F.col("copies") > 1) | F.col("unknown_employee") | F.col("unknown_ref")
                      | F.col("code_mismatch"))


def login_status_mismatch(t: Tables) -> DataFrame:
    """Login rows whose employee is missing, or whose active flag or user name disagrees with it."""
    emp = t.employee.select(F.col("id").alias("_e_id"), F.col("status").alias("employee_status"), "mobile")
    j = t.user_login.join(emp, F.col("employee_id_fk") == emp["_e_id"], "left")
    exists = F.col("_e_id").isNotNull()
    out = j.select(
        "employee_id_fk", "username", "isactive", "employee_status", "mobile",
        (~exists).alias("employee_missing"),
        (exists & ~F.col("isactive").eqNullSafe(F.col("employee_status"))).alias("status_mismatch"),
        (exists & ~F.col("username").eqNullSafe(F.col("mobile"))).alias("username_mismatch"))
    return out.filter(F.col("employee_missing") | F.col("status_mismatch") | F.col("username_mismatch"))


def saturday_flag_mismatch(t: Tables) -> DataFrame:
    """Employees whose stored fourth-Saturday flag differs from their rule mappings."""
    holders = (t.employee_rule_mapping.filter(F.col("rule_code") == SATURDAY_RULE)
               .select(F.col("employee_id_fk").alias("_h_id")).distinct())
    emp = t.employee.select("id", "organization_id_fk", F.col("is_4th_saturday_allowed").alias("stored_flag"))
    j = emp.join(holders, emp["id"] == holders["_h_id"], "left")
    expected = F.when(F.col("_h_id").isNotNull(), F.lit("Y")).otherwise(F.lit("N"))
    return j.select("id", "organization_id_fk", "stored_flag", expected.alias("expected_flag")).filter(
        ~F.col("stored_flag").eqNullSafe(F.col("expected_flag")))


def inactive_posting_assignments(t: Tables) -> DataFrame:
    """Live employees posted to a location their tenant does not list, or lists only as inactive."""
    emp = t.employee.filter(is_live() & F.col("posting_location").isNotNull()
                            & ~F.col("posting_location").isin("", " ")).select(
        "id", "organization_id_fk", "posting_location")
    posts = (t.organization_master_posting.groupBy("organization_id_fk", "value")
             .agg(F.max((F.col("status") == 1).cast("int")).alias("_active"))
             .withColumnRenamed("organization_id_fk", "_p_org"))
    j = emp.join(posts, (emp["organization_id_fk"] == posts["_p_org"]) & (emp["posting_location"] == posts["value"]),
                 "left")
    problem = F.when(F.col("value").isNull(), F.lit("unknown")).when(
        F.coalesce(F.col("_active"), F.lit(0)) == 0, F.lit("inactive"))
    return j.select("id", "organization_id_fk", "posting_location", problem.alias("problem")).filter(
        F.col("problem").isNotNull())


def inconsistent_status_flags(t: Tables) -> DataFrame:
    """Employee rows whose status, block flag, delete flag and dates contradict each other."""
    s = F.col("status")
    valid_status = s.isin(1, 2, 3, 4)
    expected_block = F.when(s == 1, 0).otherwise(1)
    checks = [
        ("bad_status", s.isNull() | ~valid_status),
        ("block_flag", F.coalesce(valid_status, F.lit(False))
         & ~F.coalesce(F.col("isblocked") == expected_block, F.lit(False))),
        ("leaver_without_date", s.isin(3, 4) & F.col("date_of_leaving").isNull()),
        ("active_with_leaving_date", (s == 1) & F.col("date_of_leaving").isNotNull()),
        ("bad_delete_flag", ~F.coalesce(F.col("is_deleted").isin("Y", "N"), F.lit(False))),
        ("deleted_without_stamp", (F.col("is_deleted") == "Y") & F.col("deleted_datetime").isNull()),
        ("probation_before_joining", F.col("probation_period_end_date") < F.col("date_of_joining")),
    ]
    problems = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]))
    return t.employee.select("id", "organization_id_fk", F.explode(problems).alias("problem"))


CONTENT = ["employee_id_fk", "type_of_change", "reason_of_change", "change_details", "created_by"]


def duplicate_change_log_rows(t: Tables, window_seconds: int = DUPLICATE_WINDOW_SECONDS) -> DataFrame:
    """Log rows repeating the previous row of the same content within ``window_seconds``.

    Rows of one content are ordered by time, then id; a repeat's ``first_id``
    is the row that started its unbroken run. Runs are found with the
    skew-safe ordered operators, so a content with very many rows does not land
    in one task.
    """
    log = t.employee_change_log.select("id", *CONTENT, "create_datetime")
    with_prev = previous_row_in_order(log, CONTENT, "create_datetime", "id", [], prefix="_prev_")
    gap_us = F.expr("timestampdiff(MICROSECOND, _prev_create_datetime, create_datetime)")
    repeat = F.col("_prev_exists") & (gap_us <= window_seconds * 1_000_000)
    flagged = with_prev.withColumn("_repeat", F.coalesce(repeat, F.lit(False))).withColumn(
        "seconds_after", F.floor(gap_us / 1_000_000).cast("bigint"))
    runs = last_non_null_in_order(flagged, CONTENT, "create_datetime", "id",
                                  F.when(~F.col("_repeat"), F.col("id")), "first_id")
    return runs.filter(F.col("_repeat")).select("id", "employee_id_fk", "first_id", "seconds_after")


def unmatched_shift_codes(t: Tables) -> DataFrame:
    """Shift codes of live employees with no exact timetable row in their tenant ('case_only' or 'none')."""
    cands = (t.employee.filter(is_live() & F.col("shift").isNotNull())
             .groupBy("organization_id_fk", "shift").agg(F.countDistinct("id").alias("employees")))
    tt = t.organization_time_table.select(F.col("organization_id_fk").alias("_t_org"), "shift_code")
    exact = tt.select("_t_org", F.col("shift_code").alias("_x")).distinct()
    loose = tt.select(F.col("_t_org").alias("_l_org"), F.lower("shift_code").alias("_l")).distinct()
    j = (cands.join(exact, (cands["organization_id_fk"] == exact["_t_org"]) & (cands["shift"] == exact["_x"]),
                    "left_anti")
         .join(loose, (F.col("organization_id_fk") == loose["_l_org"]) & (F.lower(F.col("shift")) == loose["_l"]),
               "left"))
    match = F.when(F.col("_l").isNotNull(), F.lit("case_only")).otherwise(F.lit("none"))
    return j.select("organization_id_fk", "shift", match.alias("match"), "employees")


def _digits(n: int, label: str):
    return (R.matches(rf"^[0-9]{{{n}}}\z"), f"{label} must be {n} digits.")


STORED_FIELD_RULES = [
    R.Field("mobile", [_digits(10, "mobile")], required=True),
    R.Field("aadhaar_no", [_digits(12, "aadhaar_no")], required=True),
    R.Field("email", [(R.matches(R.EMAIL), "email is malformed."), (R.max_len(50), "email is too long.")],
            required=True),
    R.Field("fname", [(R.matches(R.PERSON_NAME), "fname is malformed."), (R.max_len(30), "fname is too long.")],
            required=True),
    R.Field("lname", [(R.matches(R.PERSON_NAME), "lname is malformed."), (R.max_len(30), "lname is too long.")],
            required=True),
    R.Field("address_current", [(R.matches(R.ADDRESS), "address_current is malformed."),
                                (R.max_len(150), "address_current is too long.")], required=True),
    R.Field("mname", [(R.matches(R.PERSON_NAME), "mname is malformed."), (R.max_len(30), "mname is too long.")]),
    R.Field("emerg_contact_name", [(R.matches(R.PERSON_NAME), "emerg_contact_name is malformed."),
                                   (R.max_len(30), "emerg_contact_name is too long.")]),
    R.Field("email_office", [(R.matches(R.EMAIL), "email_office is malformed."),
                             (R.max_len(50), "email_office is too long.")]),
    R.Field("emerg_contact_number", [_digits(10, "emerg_contact_number")]),
    R.Field("uan_no", [_digits(12, "uan_no")]),
    R.Field("esic_no", [_digits(10, "esic_no")]),
    R.Field("bank_accnt_no", [(R.matches(r"^[0-9]{9,18}\z"), "bank_accnt_no must be 9 to 18 digits.")]),
    R.Field("bank_ifsc", [(R.matches(r"^[a-zA-Z0-9]{11}\z"), "bank_ifsc must be 11 letters or digits.")]),
    R.Field("pan_no", [(R.matches(r"^[a-zA-Z0-9]{10}\z"), "pan_no must be 10 letters or digits.")]),
    R.Field("bank_name", [(R.matches(R.BANK_TEXT), "bank_name is malformed."),
                          (R.max_len(50), "bank_name is too long.")]),
    R.Field("bank_branch", [(R.matches(R.BANK_TEXT), "bank_branch is malformed."),
                            (R.max_len(50), "bank_branch is too long.")]),
]


def stored_employee_field_checks(t: Tables) -> DataFrame:
    """Stored employee rows checked with the request field rules (NULL read as '')."""
    failed, _ = R.apply_rules(STORED_FIELD_RULES, lambda c: F.coalesce(F.col(c), F.lit("")))
    return t.employee.select("id", "organization_id_fk", failed.alias("failed_fields"))


def missing_values_by_tenant(t: Tables) -> DataFrame:
    """NULL and blank counts of every text column of the employee table, per tenant.

    One scan and one aggregate computes every column's counts; the result is
    then unpivoted to one row per (tenant, column).
    """
    text_cols = [f.name for f in schemas.EMPLOYEE.fields if f.dataType.typeName() == "string"]
    aggs = [F.count("*").alias("row_count")]
    for c in text_cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        aggs.append(F.count_if(is_blank_unicode(c)).alias(f"b__{c}"))
    wide = t.employee.groupBy("organization_id_fk").agg(*aggs)
    long = wide.select("organization_id_fk", "row_count", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("null_count"),
                 F.col(f"b__{c}").alias("blank_count")) for c in text_cols])).alias("_c"))
    return long.select("organization_id_fk", "_c.column_name", "row_count", "_c.null_count", "_c.blank_count")
