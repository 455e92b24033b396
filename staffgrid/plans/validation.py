"""Request validation: field rules, calendar checks, duplicate claims and code lists.

Validation is a projection over the parsed requests (no shuffle); the
duplicate-claim check is one equi-join against the stored identifiers, which
are first reduced to one row per (tenant, field, value) so a value shared by
many stored employees cannot skew the join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.functions import rules as R
from staffgrid.functions.dates import parse_iso_date
from staffgrid.functions.text import quotes_to_double, trim_unicode
from staffgrid.sources.requests import request_fields
from staffgrid.sources.tables import Tables

PERSONAL_FIELDS = ["employee_id", "logedInEmpNo", "mobile", "aadhaar_no", "email", "fname", "mname", "lname",
                   "gender", "dob", "blood_group", "address_current", "address_permanent", "emerg_contact_name",
                   "emerg_contact_number", "emerg_contact_relation", "email_office"]
WORK_FIELDS = ["employee_id", "logedInEmpNo", "level_code", "rule", "shift", "date_of_joining",
               "probation_period_end_date", "is_manager", "manager_empid", "department_code", "designation_code",
               "posting_location", "employee_type", "emp_no", "office_location"]
BANK_FIELDS = ["employee_id", "logedInEmpNo", "uan_no", "esic_no", "bank_name", "bank_accnt_no", "bank_branch",
               "bank_ifsc", "pan_no"]
STATUS_FIELDS = ["employee_id", "status", "reason", "date_of_leaving", "your_emp_id", "logedInEmpNo"]
ASSIGN_FIELDS = ["organization_id", "emp_no", "manager_empid"]
REMOVE_FIELDS = ["organization_id", "emp_no"]
DELETE_FIELDS = ["organization_id", "employee_id", "emp_no", "logedInEmpNo"]
ADD_FIELDS = list(dict.fromkeys(["organization_id"] + [f for f in PERSONAL_FIELDS + WORK_FIELDS + BANK_FIELDS
                                                       if f != "employee_id"]))

FIELDS_BY_ENDPOINT = {
    "add": ADD_FIELDS,
    "update_personal_details": PERSONAL_FIELDS,
    "update_work_details": WORK_FIELDS,
    "update_salary_details": BANK_FIELDS,
    "update_status": STATUS_FIELDS,
    "assign_team_member": ASSIGN_FIELDS,
    "remove_team_member": REMOVE_FIELDS,
    "delete": DELETE_FIELDS,
}


def _req(name: str) -> R.Field:
    return R.Field(name, required=True)


def _email(name: str, required: bool) -> R.Field:
    return R.Field(name, [(R.matches(R.EMAIL), f"{name} must be a valid email address."),
                          (R.max_len(50), f"{name} must be at most 50 characters.")], required)


def _phone(name: str, required: bool) -> R.Field:
    return R.Field(name, [R.numeric(name), (R.exact_len(10), f"{name} must be exactly 10 digits.")], required)


def _person(name: str, required: bool) -> R.Field:
    return R.Field(name, [(R.matches(R.PERSON_NAME), f"{name} must start with a capital letter and hold only letters."),
                          (R.max_len(30), f"{name} must be at most 30 characters.")], required)


def _address(name: str) -> R.Field:
    return R.Field(name, [(R.matches(R.ADDRESS), f"{name} holds characters that are not allowed."),
                          (R.max_len(150), f"{name} must be at most 150 characters.")], required=True)


def _exact_numeric(name: str, n: int) -> R.Field:
    return R.Field(name, [(R.exact_len(n), f"{name} must be exactly {n} characters."), R.numeric(name)])


def _alnum(name: str, n: int) -> R.Field:
    return R.Field(name, [(R.exact_len(n), f"{name} must be exactly {n} characters."),
                          (R.matches(R.ALNUM), f"{name} must hold only letters and digits.")])


def _bank_text(name: str) -> R.Field:
    return R.Field(name, [(R.matches(R.BANK_TEXT), f"{name} must hold only letters and spaces."),
                          (R.max_len(50), f"{name} must be at most 50 characters.")])


def _date(name: str) -> R.Field:
    return R.Field(name, [(R.calendar_date, f"Invalid {name}. Please provide a valid date.")])


def _max(name: str, n: int, required: bool = False) -> R.Field:
    return R.Field(name, [(R.max_len(n), f"{name} must be at most {n} characters.")], required)


def _numeric_max(name: str, n: int) -> R.Field:
    return R.Field(name, [R.numeric(name), (R.max_len(n), f"{name} must be at most {n} characters.")], True)


PERSONAL_RULES = [
    _req("employee_id"), _req("logedInEmpNo"), _email("email", True), _email("email_office", False),
    _phone("mobile", True), _phone("emerg_contact_number", False),
    R.Field("aadhaar_no", [R.numeric("aadhaar_no"), (R.exact_len(12), "aadhaar_no must be exactly 12 digits.")],
            required=True),
    _person("fname", True), _person("mname", False), _person("lname", True),
    _address("address_permanent"), _address("address_current"),
    _person("emerg_contact_name", False), _person("emerg_contact_relation", False),
]

WORK_RULES = [
    _req("employee_id"), _req("emp_no"), _req("logedInEmpNo"),
    _date("date_of_joining"), _date("probation_period_end_date"),
    R.Field("is_manager", [R.numeric("is_manager"), (R.one_of("0", "1"), "is_manager must be 0 or 1.")]),
    R.Field("level_code", [R.numeric("level_code")]), R.Field("designation_code", [R.numeric("designation_code")]),
    _max("shift", 50), _max("department_code", 50), _max("posting_location", 100),
    R.Field("employee_type", [(R.exact_len(1), "employee_type must be one character."),
                              (R.one_of("F", "P", "C", "T"), "employee_type must be one of F, P, C, T.")]),
    _max("manager_empid", 20),
    R.Field("office_location", [(R.matches(R.CODE_LIST), "office_location must be a list of codes.")]),
    R.Field("rule", [(R.matches(R.CODE_LIST), "rule must be a list of codes.")]),
]

BANK_RULES = [
    _req("employee_id"), _req("logedInEmpNo"),
    _exact_numeric("uan_no", 12), _exact_numeric("esic_no", 10),
    R.Field("bank_accnt_no", [(R.len_between(9, 18), "bank_accnt_no must be 9 to 18 characters."),
                              R.numeric("bank_accnt_no")]),
    _alnum("bank_ifsc", 11), _bank_text("bank_name"), _bank_text("bank_branch"), _alnum("pan_no", 10),
]

STATUS_RULES = [
    _numeric_max("employee_id", 11),
    R.Field("status", [R.numeric("status"), (R.max_len(2), "status must be at most 2 characters."),
                       (R.one_of("1", "2", "3", "4"), "status must be 1, 2, 3 or 4.")], required=True),
    _max("reason", 50, required=True), _max("logedInEmpNo", 20, required=True),
    _numeric_max("your_emp_id", 11),
    _date("date_of_leaving"),
]

KEY_RULES = {
    "emp_no": _numeric_max("emp_no", 20),
    "manager_empid": _numeric_max("manager_empid", 20),
    "employee_id": _numeric_max("employee_id", 11),
    "organization_id": _numeric_max("organization_id", 2),
    "logedInEmpNo": _max("logedInEmpNo", 20, required=True),
}
KEY_FIELDS_BY_ENDPOINT = {
    "assign_team_member": ["emp_no", "manager_empid", "organization_id"],
    "remove_team_member": ["emp_no", "organization_id"],
    "delete": ["employee_id", "emp_no", "logedInEmpNo", "organization_id"],
}

NEW_HIRE_RULES = [
    _req("organization_id"), _req("logedInEmpNo"), _req("emp_no"), _req("gender"),
    R.Field("dob", [(R.calendar_date, "Invalid dob. Please provide a valid date.")], required=True),
    R.Field("date_of_joining", [(R.calendar_date, "Invalid date_of_joining. Please provide a valid date.")],
            required=True),
    _email("email", True), _email("email_office", False), _phone("mobile", True),
    _phone("emerg_contact_number", False),
    R.Field("aadhaar_no", [R.numeric("aadhaar_no"), (R.exact_len(12), "aadhaar_no must be exactly 12 digits.")],
            required=True),
    _address("address_permanent"), _address("address_current"),
    _person("fname", True), _person("mname", False), _person("lname", True),
    _person("emerg_contact_name", False), _person("emerg_contact_relation", False),
    _exact_numeric("uan_no", 12), _exact_numeric("esic_no", 10),
    R.Field("bank_accnt_no", [(R.len_between(9, 18), "bank_accnt_no must be 9 to 18 characters."),
                              R.numeric("bank_accnt_no")]),
    _alnum("bank_ifsc", 11), _bank_text("bank_name"), _bank_text("bank_branch"), _alnum("pan_no", 10),
    R.Field("is_manager", [R.numeric("is_manager")]), R.Field("designation_code", [R.numeric("designation_code")]),
    R.Field("level_code", [R.numeric("level_code")]),
    _date("probation_period_end_date"),
]


def _validate(requests: DataFrame, endpoint: str, rules: Sequence[R.Field]) -> DataFrame:
    names = list(dict.fromkeys(f.name for f in rules))
    table = request_fields(requests, endpoint, names)
    failed, errors = R.apply_rules(rules, lambda c: F.coalesce(F.col(c), F.lit("")))
    return table.select("request_seq", failed.alias("failed_fields"), errors.alias("errors")).select(
        "request_seq", (F.size("failed_fields") == 0).alias("valid"), "failed_fields", "errors")


def validate_new_hires(requests: DataFrame) -> DataFrame:
    """Onboarding requests checked against the new-hire rules (required fields,
    formats, and real calendar dates)."""
    return _validate(requests, "add", NEW_HIRE_RULES)


def validate_personal_requests(requests: DataFrame) -> DataFrame:
    """Personal-detail requests checked against contact, name and address rules."""
    return _validate(requests, "update_personal_details", PERSONAL_RULES)


def validate_work_requests(requests: DataFrame) -> DataFrame:
    """Work-detail requests checked for keys, dates, codes, lengths and the type enumeration."""
    return _validate(requests, "update_work_details", WORK_RULES)


def validate_bank_requests(requests: DataFrame) -> DataFrame:
    """Bank and statutory-identifier requests checked for lengths, digits and letters."""
    return _validate(requests, "update_salary_details", BANK_RULES)


def validate_status_requests(requests: DataFrame) -> DataFrame:
    """Status requests checked for ids, status code, reason, actor and leaving date."""
    return _validate(requests, "update_status", STATUS_RULES)


def validate_key_requests(requests: DataFrame) -> DataFrame:
    """Assign, remove and delete requests checked on their key fields, by endpoint, in one pass."""
    table = request_fields(requests, list(KEY_FIELDS_BY_ENDPOINT), list(KEY_RULES), keep=("request_seq", "endpoint"))
    found = F.lit(None)
    for endpoint, names in KEY_FIELDS_BY_ENDPOINT.items():
        failed, errors = R.apply_rules([KEY_RULES[n] for n in names], lambda c: F.coalesce(F.col(c), F.lit("")))
        found = F.when(F.col("endpoint") == endpoint, F.struct(
            failed.alias("failed_fields"), errors.alias("errors"))).otherwise(found)
    return table.select("request_seq", found.alias("_found")).select(
        "request_seq", (F.size("_found.failed_fields") == 0).alias("valid"), "_found.failed_fields", "_found.errors")


DOB_FUTURE = "Date of birth cannot be a future date."
PROBATION_BEFORE_JOINING = "Probation period end date cannot be earlier than date of joining."
LEAVING_FUTURE = "Date of leaving cannot be a future date."


def date_failure(value_of: Callable[[str], Column], as_of: dt.date) -> Column:
    """The first calendar check that an onboarding, work or status request fails, as ``(failed_check, message)``, else NULL.

    ``value_of(name)`` gives a field's text; the request's ``endpoint`` is read from the row.
    """
    def text(field: str) -> Column:
        return F.coalesce(value_of(field), F.lit(""))

    def date(field: str) -> Column:
        return parse_iso_date(value_of(field))

    def fail(code: str, message: str | Column) -> Column:
        return F.struct(F.lit(code).alias("failed_check"),
                        (F.lit(message) if isinstance(message, str) else message).alias("message"))

    def unreadable(field: str) -> Column:
        return (text(field) != "") & date(field).isNull()

    def invalid(field: str) -> Column:
        return F.format_string(f"Invalid {field}: %s. Please provide a valid date.", value_of(field))

    hire, work, status = [F.col("endpoint") == e for e in ("add", "update_work_details", "update_status")]
    return (F.when(hire & unreadable("dob"), fail("dob_invalid", invalid("dob")))
            .when(hire & (date("dob") > F.lit(as_of)), fail("dob_future", DOB_FUTURE))
            .when(work & unreadable("date_of_joining"), fail("joining_invalid", invalid("date_of_joining")))
            .when(work & unreadable("probation_period_end_date"),
                  fail("probation_invalid", invalid("probation_period_end_date")))
            .when((hire | work) & (date("probation_period_end_date") < date("date_of_joining")),
                  fail("probation_before_joining", PROBATION_BEFORE_JOINING))
            .when(status & text("status").isin("3", "4") & (date("date_of_leaving") > F.lit(as_of)),
                  fail("leaving_future", LEAVING_FUTURE)))


def check_request_dates(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """First failing calendar check of onboarding, work and status requests, else NULL."""
    names = ["dob", "date_of_joining", "probation_period_end_date", "status", "date_of_leaving"]
    table = request_fields(requests, ["add", "update_work_details", "update_status"], names,
                           keep=("request_seq", "endpoint"))
    return table.select("request_seq", "endpoint", date_failure(F.col, as_of).alias("_c")).select(
        "request_seq", "endpoint", "_c.*")


CLAIM_FIELDS = ["emp_no", "mobile", "email", "aadhaar_no", "uan_no", "esic_no", "pan_no"]


def stored_claims(employee: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Stored identifiers as (tenant, field, lower-cased value) with the smallest holder number.

    Deleted employees are included. Reduced to one row per value with a
    partial aggregate, so later joins see each value once.
    """
    stacked = employee.select("organization_id_fk", "emp_no", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.lower(F.col(f)).alias("value")) for f in fields])).alias("_kv"))
    stacked = stacked.filter(F.col("_kv.value").isNotNull() & (F.col("_kv.value") != ""))
    return stacked.groupBy("organization_id_fk", F.col("_kv.field").alias("field"),
                           F.col("_kv.value").alias("value")).agg(
        F.min(F.struct(F.col("emp_no").isNull(), F.col("emp_no"))).alias("_h")).select(
        "organization_id_fk", "field", "value", F.col("_h.emp_no").alias("holder_emp_no"))


def claim_clashes(claims: DataFrame, employee: DataFrame, fields: Sequence[str]) -> DataFrame:
    """First clashing field per request against stored identifiers of the same tenant.

    ``claims`` has ``request_seq``, ``_org`` (tenant id) and one text column per
    field. A value clashes when non-empty and equal to a stored value ignoring
    case. Returns ``request_seq, clash_field, clash_value, holder_emp_no`` for
    requests with a clash.
    """
    asked = claims.select("request_seq", "_org", F.explode(F.array(*[
        F.struct(F.lit(i).alias("prio"), F.lit(f).alias("field"), F.col(f).alias("raw")) for i, f in enumerate(fields)
    ])).alias("_c")).select("request_seq", "_org", "_c.prio", "_c.field", "_c.raw").filter(
        F.col("raw").isNotNull() & (F.col("raw") != ""))
    stored = stored_claims(employee, fields)
    hits = asked.join(stored, (asked["_org"] == stored["organization_id_fk"]) & (asked["field"] == stored["field"])
                      & (F.lower(asked["raw"]) == stored["value"]))
    first = hits.groupBy("request_seq").agg(
        F.min(F.struct(asked["prio"], asked["field"].alias("f"), asked["raw"].alias("r"),
                       stored["holder_emp_no"].alias("h"))).alias("_first"))
    return first.select("request_seq", F.col("_first.f").alias("clash_field"), F.col("_first.r").alias("clash_value"),
                        F.col("_first.h").alias("holder_emp_no"))


def duplicate_message(field, value, holder):
    return F.format_string("%s provided (%s) already exists for employee %s.", field, value, holder)


def find_duplicate_claims(t: Tables, requests: DataFrame) -> DataFrame:
    """For each accepted onboarding request, the first identifier a stored employee
    of its tenant already holds (deleted included), naming the holder."""
    adds = request_fields(requests, "add", ["organization_id", *CLAIM_FIELDS]).withColumn(
        "_org", F.col("organization_id").try_cast("bigint"))
    clashes = claim_clashes(adds, t.employee, CLAIM_FIELDS)
    out = adds.select("request_seq").join(clashes, "request_seq", "left")
    return out.select("request_seq", "clash_field", "clash_value", "holder_emp_no",
                      F.when(F.col("clash_field").isNotNull(),
                             duplicate_message(F.col("clash_field"), F.col("clash_value"), F.col("holder_emp_no")))
                      .alias("message"))


def normalize_text_columns(df: DataFrame) -> DataFrame:
    """Trim names and IFSC (Unicode white space) and turn apostrophes in addresses into double quotes."""
    out = df
    for c in ("fname", "mname", "lname", "bank_ifsc"):
        out = out.withColumn(c, trim_unicode(c))
    for c in ("address_current", "address_permanent"):
        out = out.withColumn(c, quotes_to_double(c))
    return out


def normalize_new_hire_text(requests: DataFrame) -> DataFrame:
    """Text fields of accepted onboarding requests, cleaned as onboarding stores them."""
    cols = ["fname", "mname", "lname", "bank_ifsc", "address_current", "address_permanent"]
    return normalize_text_columns(request_fields(requests, "add", cols))


def split_code_list(df: DataFrame, column: str) -> DataFrame:
    """One row per piece of a ','-separated list: ``position`` from 1, piece trimmed.

    A NULL or '' list gives no pieces; empty pieces keep their position.
    """
    listed = df.filter(F.col(column).isNotNull() & (F.col(column) != ""))
    return listed.select("*", F.posexplode(F.split(F.col(column), ",", -1)).alias("_pos", "_piece")).select(
        *df.columns, (F.col("_pos") + 1).alias("position"), trim_unicode("_piece").alias("code"))


def resolve_codes(pieces: DataFrame, locations: DataFrame, config: DataFrame, list_col: str = "list") -> DataFrame:
    """Resolve office pieces to location ids and rule pieces to configuration ids.

    Case-sensitive; the lowest id wins when several rows share a code; pieces
    that resolve to nothing (and empty pieces) are dropped. Both dimensions are
    reduced to one row per code first, so the join never fans out.
    """
    offices = locations.groupBy("location_code").agg(F.min("id").alias("_id")).select(
        F.lit("office_location").alias("_list"), F.col("location_code").alias("_code"), "_id")
    rules = config.groupBy("code").agg(F.min("id").alias("_id")).select(
        F.lit("rule").alias("_list"), F.col("code").alias("_code"), "_id")
    dims = offices.unionByName(rules)
    j = pieces.join(dims, (pieces[list_col] == dims["_list"]) & (pieces["code"] == dims["_code"]))
    return j.drop("_list", "_code").withColumnRenamed("_id", "resolved_id")


def resolve_code_lists(t: Tables, requests: DataFrame) -> DataFrame:
    """Office and rule code lists of onboarding and work requests, resolved piece by piece."""
    table = request_fields(requests, ["add", "update_work_details"], ["office_location", "rule"])
    lists = table.select("request_seq", F.explode(F.array(
        F.struct(F.lit("office_location").alias("list"), F.col("office_location").alias("text")),
        F.struct(F.lit("rule").alias("list"), F.col("rule").alias("text")))).alias("_l")).select(
        "request_seq", "_l.list", "_l.text")
    pieces = split_code_list(lists, "text").drop("text")
    return resolve_codes(pieces, t.employee_location, t.config_master).select(
        "request_seq", "list", "position", "code", "resolved_id")
