"""Read-only reports: rosters, profiles, name lists, histories and lookups.

Each report is one lazy plan over whole tables and every tenant at once.
Dimension tables (organizations, timetables, postings, offices, configuration)
have a fixed size, so Spark broadcasts them under its size threshold, and they
are reduced to one row per key before the join. Bridge tables are aggregated
to one row per employee before they meet the employee table, so no join fans
out. Employee-sized joins shuffle on the employee id or on
``(tenant, emp_no)``, never on the tenant alone: one tenant can hold a large
share of all employees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffgrid.functions.codes import increment_code
from staffgrid.functions.dates import format_date, format_datetime, month_end
from staffgrid.functions.names import full_name, strict_full_name
from staffgrid.operators.relational import (
    active_posting_state,
    any_posting_state,
    first_office_by_employee,
    is_live,
    latest_per_key,
    people_by_number,
    rule_codes_by_employee,
    shift_by_code,
    sorted_distinct_list,
)
from staffgrid.session import reliable_checkpoint
from staffgrid.sources.tables import Tables

STATUSES = (1, 2, 3, 4)
ACTIVATE = "ACTIVATE_EMPLOYMENT"
DEACTIVATE = "DEACTIVATE_EMPLOYMENT"
NUMBER_ATTEMPTS = 99
NUMBER_EXHAUSTED = "Unable to generate unique employee number after multiple attempts."
SEARCHABLE_IDENTIFIERS = ("aadhaar_no", "pan_no", "uan_no", "esic_no")


def _by_name(df: DataFrame, *leading: str) -> DataFrame:
    """Sort by the leading columns, then by name (NULL first), then by id."""
    return df.orderBy(*[F.col(c).asc() for c in leading], F.col("name").asc_nulls_first(), F.col("id").asc())


def _with_manager(df: DataFrame, employee: DataFrame, columns: dict[str, str],
                  number_col: str = "manager_empid") -> DataFrame:
    """Attach columns of the same-tenant employee whose emp_no equals ``number_col``.

    Rows without a number match nobody. Rather than hashing them all to the
    one partition of the NULL key (employees without a manager can be a large
    share of a table), they join on their own id under a flag no person row
    carries, so they spread over all partitions and still find no match.
    """
    # Written out, so that the join can split a number that very many employees name.
    people = reliable_checkpoint(people_by_number(employee, list(columns)))
    people = people.select(
        F.col("organization_id_fk").alias("_m_org"), F.lit(False).alias("_m_alone"),
        F.col("emp_no").alias("_m_no"), *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    alone = df[number_col].isNull()
    keyed = df.withColumn("_k_alone", alone).withColumn(
        "_k_no", F.when(alone, F.col("id").cast("string")).otherwise(df[number_col]))
    cond = ((keyed["organization_id_fk"] == people["_m_org"]) & (keyed["_k_alone"] == people["_m_alone"])
            & (keyed["_k_no"] == people["_m_no"]))
    return keyed.join(people, cond, "left").drop("_m_org", "_m_alone", "_m_no", "_k_alone", "_k_no")


def employee_roster(t: Tables, employees: DataFrame | None = None) -> DataFrame:
    """Denormalised roster of every live employee of status 1-4 in all tenants, or of the live ones of ``employees``.

    Resolves the employee's first office, sorted rule codes, organization,
    manager (same tenant, exact number), shift (same tenant, code ignoring
    case) and posting state (any posting status). Unsorted.
    """
    emp = (t.employee.filter(is_live() & F.col("status").isin(*STATUSES)) if employees is None
           else employees.filter(is_live()))
    offices = first_office_by_employee(t.employee_location_mapping, t.employee_location).drop("location_code")
    rules = rule_codes_by_employee(t.employee_rule_mapping)
    org = t.organization.groupBy("id").agg(F.min(F.struct("name", "code")).alias("_o")).select(
        F.col("id").alias("_org_id"), F.col("_o.name").alias("org_name"), F.col("_o.code").alias("org_code"))
    shifts = shift_by_code(t.organization_time_table, ["shift_name"]).withColumnRenamed(
        "organization_id_fk", "_s_org")
    postings = any_posting_state(t.organization_master_posting).withColumnRenamed("organization_id_fk", "_p_org")

    manager_source = t.employee.select("id", "organization_id_fk", "emp_no",
                                       strict_full_name().alias("_m_name"))
    out = (
        emp.join(offices, emp["id"] == offices["employee_id_fk"], "left").drop("employee_id_fk")
        .join(rules, F.col("id") == rules["employee_id_fk"], "left").drop("employee_id_fk")
        .join(org, F.col("organization_id_fk") == org["_org_id"], "left")
    )
    out = _with_manager(out, manager_source, {"_m_name": "manager_name"})
    out = out.join(shifts, (F.col("organization_id_fk") == shifts["_s_org"])
                   & (F.lower(F.col("shift")) == shifts["_shift_key"]), "left")
    out = out.join(postings, (F.col("organization_id_fk") == postings["_p_org"])
                   & (F.col("posting_location") == postings["value"]), "left")
    return out.select(
        "organization_id_fk", "id", "emp_no", strict_full_name().alias("name"), "status", "isblocked",
        "is_manager", format_date("dob").alias("dob"), format_date("date_of_joining").alias("date_of_joining"),
        format_date("probation_period_end_date").alias("probation_period_end_date"),
        format_date("date_of_leaving").alias("date_of_leaving"),
        format_datetime("create_datetime").alias("create_datetime"), "shift", "shift_name",
        "office_location", "rule_code", "org_name", "org_code", "manager_empid", "manager_name",
        "posting_location", "posting_state",
    )


def _blank_posting():
    return F.col("posting_location").isNull() | F.col("posting_location").isin("", " ")


def _blank_aadhaar():
    return F.col("aadhaar_no").isNull() | (F.col("aadhaar_no") == "")


def _number_sentence(count, items, what: str):
    """'<n> employee (<numbers>) don't have <what> assigned.' or '' for zero."""
    listed = F.array_join(F.transform(F.array_sort(items), lambda x: F.coalesce(x["emp_no"], F.lit(""))), ", ")
    return F.when(count == 0, F.lit("")).otherwise(
        F.format_string(f"%d employee (%s) don't have {what} assigned.", count, listed))


def completeness_offenders(t: Tables) -> DataFrame:
    """The rows behind :func:`roster_completeness`: status 1-4 employees (deleted
    included) lacking an Aadhaar number or a posting location, one row each."""
    return t.employee.filter(F.col("status").isin(*STATUSES) & (_blank_aadhaar() | _blank_posting())).select(
        "organization_id_fk", "id", "emp_no", "status",
        _blank_aadhaar().alias("missing_aadhaar"), _blank_posting().alias("missing_posting"))


def _missing_aadhaar_counts(t: Tables) -> DataFrame:
    """``_a_org`` and ``_a_count``: each tenant's employees of status 1 without an Aadhaar number."""
    return t.employee.filter((F.col("status") == 1) & _blank_aadhaar()).groupBy(
        F.col("organization_id_fk").alias("_a_org")).agg(F.count("*").alias("_a_count"))


def roster_completeness(t: Tables, **filters) -> DataFrame:
    """Per tenant with a roster, the counts and sentences about missing Aadhaar
    numbers and posting locations, deleted employees included.

    The optional filters are those of :func:`filtered_employees`. The Aadhaar count covers the tenant's
    employees of status 1, whatever the filters, while its list covers those who pass them, so the two can differ.
    """
    key = F.struct("emp_no", "id")
    agg = filtered_employees(t, **filters).groupBy("organization_id_fk").agg(
        F.count_if(is_live()).alias("_roster"),
        F.collect_list(F.when(_blank_aadhaar(), key)).alias("_aadhaar"),
        F.count_if(_blank_posting()).alias("loc_not_assigned_count"),
        F.collect_list(F.when(_blank_posting(), key)).alias("_loc"),
    ).filter(F.col("_roster") > 0)
    agg = agg.join(_missing_aadhaar_counts(t), F.col("organization_id_fk") == F.col("_a_org"), "left").withColumn(
        "aadhaar_not_assigned_count", F.coalesce("_a_count", F.lit(0)))
    return agg.select(
        "organization_id_fk", "aadhaar_not_assigned_count",
        _number_sentence(F.col("aadhaar_not_assigned_count"), F.col("_aadhaar"),
                         "an Aadhaar number").alias("aadhaar_not_provided_message"),
        "loc_not_assigned_count",
        _number_sentence(F.col("loc_not_assigned_count"), F.col("_loc"),
                         "a Posting Location").alias("loc_not_assigned_message"),
    )


def deactivation_reasons(t: Tables) -> DataFrame:
    """The deactivation reason every employee's profile shows.

    '' when the latest log row of any type is an activation; otherwise the
    reason of the latest deactivation; otherwise NULL. One aggregate over the
    log keyed by employee (partial aggregation absorbs very active records),
    then one join to the employee ids.
    """
    log = t.employee_change_log
    latest = log.groupBy("employee_id_fk").agg(
        F.max(F.struct("create_datetime", "id", "type_of_change")).alias("_last"),
        F.max(F.when(F.col("type_of_change") == DEACTIVATE,
                     F.struct("create_datetime", "id", "reason_of_change"))).alias("_deact"),
    )
    reason = F.when(F.col("_last.type_of_change") == ACTIVATE, F.lit("")).otherwise(
        F.col("_deact.reason_of_change"))
    emp = t.employee.select("id")
    return emp.join(latest, emp["id"] == latest["employee_id_fk"], "left").select(
        "id", reason.alias("deactivation_reason"))


def employee_profiles(t: Tables) -> DataFrame:
    """Full profile of every employee id, deleted ones included."""
    emp = t.employee
    offices = first_office_by_employee(t.employee_location_mapping, t.employee_location)
    cfg = t.config_master.groupBy("id").agg(F.min("name").alias("_rule_name")).withColumnRenamed("id", "_cfg_id")
    rules = (t.employee_rule_mapping.join(cfg, F.col("rule_id_fk") == cfg["_cfg_id"], "left")
             .groupBy("employee_id_fk").agg(sorted_distinct_list(F.col("rule_code")).alias("rule_code"),
                                            sorted_distinct_list(F.col("_rule_name")).alias("rule_name")))
    org = t.organization.groupBy("id").agg(F.min("name").alias("org_name")).withColumnRenamed("id", "_org_id")
    shifts = shift_by_code(t.organization_time_table, ["shift_name", "in_time", "out_time", "in_grace_time"],
                           tie_break=("shift_name", "in_time")).withColumnRenamed("organization_id_fk", "_s_org")
    postings = active_posting_state(t.organization_master_posting).withColumnRenamed(
        "organization_id_fk", "_p_org")
    reasons = deactivation_reasons(t).withColumnRenamed("id", "_r_id")
    people = emp.select("id", "organization_id_fk", "emp_no", "mobile", strict_full_name().alias("_p_name"))

    out = (emp.join(offices, emp["id"] == offices["employee_id_fk"], "left").drop("employee_id_fk")
           .join(rules, F.col("id") == rules["employee_id_fk"], "left").drop("employee_id_fk")
           .join(reasons, F.col("id") == reasons["_r_id"], "left")
           .join(org, F.col("organization_id_fk") == org["_org_id"], "left"))
    out = _with_manager(out, people, {"_p_name": "manager_name", "mobile": "manager_contact_number"})
    out = _with_manager(out, people, {"_p_name": "updated_by_name"}, number_col="updated_by")
    out = out.join(shifts, (F.col("organization_id_fk") == shifts["_s_org"])
                   & (F.lower(F.col("shift")) == shifts["_shift_key"]), "left")
    out = out.join(postings, (F.col("organization_id_fk") == postings["_p_org"])
                   & (F.col("posting_location") == postings["value"]), "left")
    return out.select(
        "id", "organization_id_fk", "emp_no", strict_full_name().alias("name"), "office_location",
        "location_code", "rule_code", "rule_name", "org_name", "manager_name", "manager_contact_number",
        "shift_name", "in_time", "out_time", "in_grace_time", "updated_by_name", "posting_state",
        format_date("date_of_leaving").alias("date_of_leaving"), "deactivation_reason",
    )


def monthly_name_list(t: Tables, year: int, month: int, status: int | None = None) -> DataFrame:
    """Name list for a month: live employees outside tenant 0 who had not left after it.

    With a status, the status filter replaces the month filter. Earlier
    leavers stay in: this is not "employed during the month". Sorted by name.
    """
    emp = t.employee.filter(is_live() & (F.col("organization_id_fk") != 0))
    if status is not None:
        emp = emp.filter(F.col("status") == status)
    else:
        emp = emp.filter(F.col("date_of_leaving").isNull() | (F.col("date_of_leaving") <= month_end(year, month)))
    return _by_name(emp.select("organization_id_fk", "id", "emp_no", full_name().alias("name"), "status",
                               format_date("date_of_leaving").alias("date_of_leaving")))


def employees_without_leave_record(t: Tables) -> DataFrame:
    """Live employees of status 1 or 2 with no leave-master row in any year, by tenant and name."""
    emp = t.employee.filter(is_live() & F.col("status").isin(1, 2))
    holders = t.employee_leave_master.select(F.col("employee_id_fk").alias("id")).distinct()
    out = emp.join(holders, "id", "left_anti").select("organization_id_fk", "id", "emp_no",
                                                       full_name().alias("name"))
    return _by_name(out, "organization_id_fk")


def change_history(t: Tables, organization_id: int | None = None, employee_id: int | None = None,
                   type_name: str | None = None) -> DataFrame:
    """Change log joined to each row's employee, newest first; deleted employees included.

    Optional filters: one tenant, one employee, and a change type chosen by its
    display name (matched to codes through the configuration table, whatever
    the configuration row's type).
    """
    emp = t.employee
    if organization_id is not None:
        emp = emp.filter(F.col("organization_id_fk") == organization_id)
    emp = emp.select(F.col("id").alias("_e_id"), "organization_id_fk", "emp_no", full_name().alias("name"))
    log = t.employee_change_log
    if employee_id is not None:
        log = log.filter(F.col("employee_id_fk") == employee_id)
    if type_name is not None:
        codes = t.config_master.filter(F.col("name") == type_name).select(F.col("code").alias("_code"))
        log = log.join(codes, log["type_of_change"] == codes["_code"], "left_semi")
    out = log.join(emp, log["employee_id_fk"] == emp["_e_id"], "inner")
    return out.orderBy(F.col("create_datetime").desc(), F.col("id").desc()).select(
        "id", "employee_id_fk", "organization_id_fk", "emp_no", "name", "type_of_change", "reason_of_change",
        "change_details", "created_by", format_datetime("create_datetime").alias("create_datetime"))


def change_history_by_type_name(t: Tables, organization_id: int, type_name: str) -> DataFrame:
    """One tenant's history of the change type with the given display name, newest first."""
    return change_history(t, organization_id=organization_id, type_name=type_name).drop("organization_id_fk")


def change_type_list(t: Tables) -> DataFrame:
    """Change types a history can be filtered by, sorted by name."""
    return (t.config_master.filter(F.col("type") == "employee_change").select("id", "code", "name")
            .orderBy(F.col("name").asc(), F.col("id").asc()))


def team_members(t: Tables, organization_id: int | None = None, manager_emp_no: str | None = None) -> DataFrame:
    """Live, active direct reports grouped by the manager number they name.

    The manager need not exist; matching is exact.
    """
    emp = t.employee.filter(is_live() & (F.col("status") == 1) & F.col("manager_empid").isNotNull()
                            & (F.col("manager_empid") != ""))
    if organization_id is not None:
        emp = emp.filter(F.col("organization_id_fk") == organization_id)
    if manager_emp_no is not None:
        emp = emp.filter(F.col("manager_empid") == manager_emp_no)
    out = emp.select("organization_id_fk", "manager_empid", "id", "emp_no", full_name().alias("name"),
                     "mobile", "status")
    return _by_name(out, "organization_id_fk", "manager_empid")


def manager_list(t: Tables, organization_id: int | None = None) -> DataFrame:
    """Live flagged managers of status 1 or 2, by tenant and name."""
    emp = t.employee.filter(is_live() & (F.col("is_manager") == 1) & F.col("status").isin(1, 2))
    if organization_id is not None:
        emp = emp.filter(F.col("organization_id_fk") == organization_id)
    return _by_name(emp.select("organization_id_fk", "id", "emp_no", full_name().alias("name")),
                    "organization_id_fk")


def identifier_search(t: Tables, organization_id: int, search_by: str, value: str) -> DataFrame:
    """A tenant's live employees whose statutory identifier equals ``value`` ignoring case.

    Lists all offices, all rules and the shift timings; sorted by name.
    """
    if search_by not in SEARCHABLE_IDENTIFIERS:
        raise ValueError(f"search_by must be one of {', '.join(SEARCHABLE_IDENTIFIERS)}")
    emp = t.employee.filter(is_live() & (F.col("organization_id_fk") == organization_id)
                            & (F.lower(F.col(search_by)) == F.lower(F.lit(value))))
    wanted = emp.select(F.col("id").alias("employee_id_fk"))
    offices = (t.employee_location_mapping.select("employee_id_fk", "location_code").join(wanted, "employee_id_fk", "left_semi")
               .join(t.employee_location.select("location_code", F.col("name").alias("_loc_name")), "location_code")
               .groupBy("employee_id_fk").agg(sorted_distinct_list(F.col("_loc_name")).alias("office_locations")))
    rules = rule_codes_by_employee(t.employee_rule_mapping.join(wanted, "employee_id_fk", "left_semi"), alias="rule_codes")
    shifts = shift_by_code(t.organization_time_table, ["shift_name", "in_time", "out_time"],
                           tie_break=("shift_name", "in_time")).withColumnRenamed("organization_id_fk", "_s_org")
    out = (emp.join(offices, emp["id"] == offices["employee_id_fk"], "left").drop("employee_id_fk")
           .join(rules, F.col("id") == rules["employee_id_fk"], "left").drop("employee_id_fk")
           .join(shifts, (F.col("organization_id_fk") == shifts["_s_org"])
                 & (F.lower(F.col("shift")) == shifts["_shift_key"]), "left"))
    return _by_name(out.select("id", "emp_no", full_name().alias("name"), "status", "office_locations",
                               "rule_codes", "shift_name", "in_time", "out_time"))


def posting_location_list(t: Tables) -> DataFrame:
    """Distinct posting locations of live employees per tenant, exact text, sorted."""
    emp = t.employee.filter(is_live() & F.col("posting_location").isNotNull() & (F.col("posting_location") != ""))
    return (emp.select("organization_id_fk", "posting_location").distinct()
            .orderBy("organization_id_fk", "posting_location"))


SHIFT_COLUMNS = ["shift_code", "shift_name", "in_time", "out_time", "in_grace_time", "weekly_off_day",
                 "office_hours", "create_datetime", "update_datetime"]


def shift_details_lookup(t: Tables) -> DataFrame:
    """Every live employee's timetable row, matched by tenant and shift code ignoring case.

    Several candidates: earliest create_datetime, then smallest in_grace_time,
    then smallest shift_code. The outcome says when no row exists.
    """
    emp = t.employee.filter(is_live()).select("id", "organization_id_fk", "emp_no", "shift")
    shifts = shift_by_code(t.organization_time_table, SHIFT_COLUMNS, tie_break=("in_grace_time", "shift_code"))
    shifts = shifts.withColumnRenamed("organization_id_fk", "_s_org")
    out = emp.join(shifts, (emp["organization_id_fk"] == shifts["_s_org"])
                   & (F.lower(emp["shift"]) == shifts["_shift_key"]), "left")
    found = F.col("_shift_key").isNotNull()
    return out.select(
        "id", "organization_id_fk", "emp_no",
        F.when(found, F.lit("found")).otherwise(F.lit("Shift details not found")).alias("outcome"),
        *[c for c in SHIFT_COLUMNS if c not in ("create_datetime", "update_datetime")],
        format_datetime("create_datetime").alias("create_datetime"),
        format_datetime("update_datetime").alias("update_datetime"),
    )


def next_employee_numbers(t: Tables) -> DataFrame:
    """Propose the next free employee number of every tenant; writes nothing.

    Starts from the latest joiner's number plus one (or '<tenant>10000001') and
    takes the first of 99 candidates no employee of the tenant holds. The
    candidate table has 99 rows per tenant; Spark broadcasts it where its size
    allows.
    """
    emp = t.employee
    latest = emp.groupBy("organization_id_fk").agg(
        F.max(F.struct(F.col("date_of_joining").isNotNull(), F.col("date_of_joining"), F.col("id"),
                       F.col("emp_no"))).alias("_latest"))
    orgs = t.organization.select(F.col("id").alias("organization_id_fk")).distinct()
    last_no = F.col("_latest.emp_no")
    base = (orgs.join(latest, "organization_id_fk", "left")
            .withColumn("last_employee_no", F.when(last_no.isNull() | (last_no == ""), F.lit("None"))
                        .otherwise(last_no))
            .withColumn("_base", F.when(F.col("last_employee_no") == "None",
                                        F.concat(F.col("organization_id_fk").cast("string"), F.lit("10000001")))
                        .otherwise(increment_code(F.col("last_employee_no"), 1))))
    candidates = base.select(
        "organization_id_fk", F.explode(F.sequence(F.lit(0), F.lit(NUMBER_ATTEMPTS - 1))).alias("_k"), "_base"
    ).withColumn("_cand", F.when(F.col("_k") == 0, F.col("_base")).otherwise(increment_code(F.col("_base"),
                                                                                            F.col("_k"))))
    # Materialised once, so that its size is known when the join is planned.
    cands = reliable_checkpoint(candidates.select("organization_id_fk", "_k", "_cand"))
    taken = emp.select(F.col("organization_id_fk").alias("_t_org"), F.col("emp_no").alias("_t_no")).join(
        cands, (F.col("_t_org") == cands["organization_id_fk"]) & (F.col("_t_no") == cands["_cand"]),
        "left_semi")
    free = cands.join(taken, (cands["organization_id_fk"] == taken["_t_org"]) & (cands["_cand"] == taken["_t_no"]),
                      "left_anti")
    first_free = free.groupBy("organization_id_fk").agg(F.min(F.struct("_k", "_cand")).alias("_f"))
    out = base.select("organization_id_fk", "last_employee_no").join(first_free, "organization_id_fk", "left")
    return out.select(
        "organization_id_fk", "last_employee_no", F.col("_f._cand").alias("new_employee_no"),
        F.when(F.col("_f").isNull(), F.lit(NUMBER_EXHAUSTED)).alias("message"))


def filtered_employees(t: Tables, organization_id: int | None = None, is_blocked: str | None = None,
                       status: str | None = None, is_manager: bool = False, rule: str | None = None,
                       emp_no: str | None = None, employee_type: str | None = None,
                       posting_location: str | None = None, state_code: str | None = None) -> DataFrame:
    """Employees, deleted ones included, that pass the listing's optional filters.

    organization_id: absent keeps every tenant. status: absent keeps 1-4,
    '1'-'4' keeps that status, anything else adds no filter. posting_location
    'N' keeps nothing; absent or 'A' keeps all unless a state is given, which
    keeps employees posted (active or not) in that state; any other value is an
    equality and the state is ignored.
    """
    emp = t.employee
    if organization_id is not None:
        emp = emp.filter(F.col("organization_id_fk") == organization_id)
    if is_blocked is not None:
        emp = emp.filter(F.col("isblocked") == F.lit(is_blocked).cast("int"))
    if status is None:
        emp = emp.filter(F.col("status").isin(*STATUSES))
    elif status in ("1", "2", "3", "4"):
        emp = emp.filter(F.col("status") == int(status))
    if is_manager:
        emp = emp.filter(F.col("is_manager") == 1)
    if rule is not None:
        holders = t.employee_rule_mapping.filter(F.col("rule_code") == rule).select(F.col("employee_id_fk"))
        emp = emp.join(holders, emp["id"] == holders["employee_id_fk"], "left_semi")
    if emp_no is not None:
        emp = emp.filter(F.col("emp_no") == emp_no)
    if employee_type is not None:
        emp = emp.filter(F.col("employee_type") == employee_type)
    if posting_location == "N":
        emp = emp.filter(F.lit(False))
    elif posting_location not in (None, "A"):
        emp = emp.filter(F.col("posting_location") == posting_location)
    elif state_code is not None:
        places = t.organization_master_posting.filter(F.col("state") == state_code).select(
            F.col("organization_id_fk").alias("_place_org"), F.col("value").alias("_place"))
        emp = emp.join(places, (emp["organization_id_fk"] == places["_place_org"])
                       & (emp["posting_location"] == places["_place"]), "left_semi")
    return emp


def roster_filter_selection(t: Tables, organization_id: int, **filters) -> DataFrame:
    """Ids a tenant's roster keeps under its optional filters (see :func:`filtered_employees`)."""
    return filtered_employees(t, organization_id, **filters).filter(is_live()).select("id")


def employee_listing(t: Tables, **filters) -> DataFrame:
    """Roster rows under the optional filters of :func:`filtered_employees`, with department and designation names.

    Two counts repeat on every row of a tenant, deleted employees included: active employees without an Aadhaar
    number, whatever the filters, and employees without a posting who pass them. :func:`roster_completeness` words
    them as messages under the same filters.
    """
    passing = filtered_employees(t, **filters)
    departments = t.organization_master_department.groupBy("code").agg(
        F.min_by("value", "id").alias("department_name"))
    designations = t.organization_master_designation.groupBy(F.col("id").alias("_designation")).agg(
        F.min("value").alias("designation_name"))
    names = passing.filter(is_live()).select(F.col("id").alias("_id"), "department_code", "designation_id_fk").join(
        departments, F.col("department_code") == F.col("code"), "left").join(
        designations, F.col("designation_id_fk") == F.col("_designation"), "left").select(
        "_id", "department_name", "designation_name")
    postings = passing.filter(_blank_posting()).groupBy(F.col("organization_id_fk").alias("_l_org")).agg(
        F.count("*").alias("_loc"))
    roster = employee_roster(t, passing)
    columns = roster.columns
    at = columns.index("manager_name") + 1
    return (roster.join(names, F.col("id") == F.col("_id"))
            .join(_missing_aadhaar_counts(t), F.col("organization_id_fk") == F.col("_a_org"), "left")
            .join(postings, F.col("organization_id_fk") == F.col("_l_org"), "left")
            .select(*columns[:at], "department_name", "designation_name", *columns[at:],
                    F.coalesce("_a_count", F.lit(0)).alias("aadhaar_not_assigned_count"),
                    F.coalesce("_loc", F.lit(0)).alias("loc_not_assigned_count")))


def latest_change_by_type(t: Tables) -> DataFrame:
    """Each employee's latest change-log row of each change type (types exact, NULL its own)."""
    cols = ["id", "reason_of_change", "change_details", "create_datetime", "created_by"]
    return latest_per_key(t.employee_change_log, ["employee_id_fk", "type_of_change"], cols).select(
        "employee_id_fk", "type_of_change", *cols)
