"""Declared schemas of the portal tables.

Tables are always read with these schemas, never inferred, so that a file with
an unexpected column type fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
L = LongType()
INT = IntegerType()
D = DateType()
TS = TimestampNTZType()
LEAVE = DecimalType(5, 1)
MONEY = DecimalType(12, 2)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


EMPLOYEE_TEXT_COLUMNS = [
    "emp_no", "fname", "mname", "lname", "gender", "blood_group", "religion",
    "mobile", "email", "email_office", "address_current", "address_permanent",
    "emerg_contact_name", "emerg_contact_number", "emerg_contact_relation",
    "aadhaar_no", "pan_no", "uan_no", "esic_no",
    "bank_name", "bank_accnt_no", "bank_branch", "bank_ifsc",
    "employee_type", "shift", "department_code", "level_code", "posting_location",
    "manager_empid", "is_4th_saturday_allowed", "is_debug_on", "is_reg_image_approved",
    "is_deleted", "created_by", "updated_by", "deleted_by",
]

EMPLOYEE = _struct(
    ("id", L), ("organization_id_fk", L), ("emp_no", S),
    ("fname", S), ("mname", S), ("lname", S), ("gender", S), ("dob", D),
    ("blood_group", S), ("religion", S),
    ("mobile", S), ("email", S), ("email_office", S), ("address_current", S),
    ("address_permanent", S), ("emerg_contact_name", S), ("emerg_contact_number", S),
    ("emerg_contact_relation", S),
    ("aadhaar_no", S), ("pan_no", S), ("uan_no", S), ("esic_no", S),
    ("bank_name", S), ("bank_accnt_no", S), ("bank_branch", S), ("bank_ifsc", S),
    ("employee_type", S), ("shift", S), ("department_code", S), ("designation_id_fk", L),
    ("level_code", S), ("posting_location", S), ("manager_empid", S), ("is_manager", INT),
    ("is_4th_saturday_allowed", S),
    ("date_of_joining", D), ("probation_period_end_date", D), ("date_of_leaving", D),
    ("status", INT), ("isblocked", INT), ("is_debug_on", S), ("is_reg_image_approved", S),
    ("is_deleted", S),
    ("created_by", S), ("create_datetime", TS), ("updated_by", S), ("update_datetime", TS),
    ("upload_datetime", TS), ("deleted_by", S), ("deleted_datetime", TS),
)

ORGANIZATION = _struct(("id", L), ("name", S), ("code", S))

ORGANIZATION_TIME_TABLE = _struct(
    ("organization_id_fk", L), ("shift_code", S), ("shift_name", S), ("in_time", S),
    ("out_time", S), ("in_grace_time", S), ("second_half_start_time", S),
    ("half_day_in_time", S), ("half_day_in_grace_time", S), ("half_day_out_time", S),
    ("weekly_off_day", S), ("office_hours", S), ("create_datetime", TS), ("update_datetime", TS),
)

ORGANIZATION_MASTER_POSTING = _struct(
    ("organization_id_fk", L), ("value", S), ("state", S), ("status", INT),
)

EMPLOYEE_LOCATION = _struct(("id", L), ("location_code", S), ("name", S))

CONFIG_MASTER = _struct(("id", L), ("code", S), ("name", S), ("type", S))

EMPLOYEE_LOCATION_MAPPING = _struct(
    ("employee_id_fk", L), ("location_id_fk", L), ("location_code", S),
)

EMPLOYEE_RULE_MAPPING = _struct(
    ("employee_id_fk", L), ("rule_id_fk", L), ("rule_code", S), ("created_by", S),
    ("create_datetime", TS),
)

EMPLOYEE_LEAVE_MASTER = _struct(
    ("employee_id_fk", L), ("organization_id_fk", L), ("year", INT),
    ("cl_this_year", LEAVE), ("el_this_year", LEAVE), ("sl_this_year", LEAVE),
    ("lta_this_year", LEAVE), ("cl_taken", LEAVE), ("el_taken", LEAVE), ("sl_taken", LEAVE),
    ("lta_taken", LEAVE), ("create_datetime", TS), ("created_by", S),
)

USER_LOGIN = _struct(
    ("employee_id_fk", L), ("username", S), ("isactive", INT), ("updated_by", S),
    ("update_datetime", TS),
)

EMPLOYEE_CHANGE_LOG = _struct(
    ("id", L), ("employee_id_fk", L), ("type_of_change", S), ("reason_of_change", S),
    ("change_details", S), ("create_datetime", TS), ("created_by", S),
)

CHANGE_REQUESTS = _struct(
    ("request_seq", L), ("endpoint", S), ("content_type", S), ("received_at", TS), ("body", S),
)

EMPLOYEE_PAYSCALE = _struct(
    ("id", L), ("employee_id_fk", L), ("effective_from", D), ("annual_salary", MONEY), ("create_datetime", TS),
    ("created_by", S), ("is_deleted", S), ("deleted_by", S), ("deleted_datetime", TS),
)

ORGANIZATION_MASTER_DEPARTMENT = _struct(("id", L), ("code", S), ("value", S))

ORGANIZATION_MASTER_DESIGNATION = _struct(("id", L), ("value", S))

ORGANIZATION_MASTER_LEVEL = _struct(
    ("organization_id_fk", L), ("level_code", S), ("min_salary", MONEY), ("max_salary", MONEY),
)

TABLES: dict[str, StructType] = {
    "employee": EMPLOYEE,
    "organization": ORGANIZATION,
    "organization_time_table": ORGANIZATION_TIME_TABLE,
    "organization_master_posting": ORGANIZATION_MASTER_POSTING,
    "employee_location": EMPLOYEE_LOCATION,
    "config_master": CONFIG_MASTER,
    "employee_location_mapping": EMPLOYEE_LOCATION_MAPPING,
    "employee_rule_mapping": EMPLOYEE_RULE_MAPPING,
    "employee_leave_master": EMPLOYEE_LEAVE_MASTER,
    "user_login": USER_LOGIN,
    "employee_change_log": EMPLOYEE_CHANGE_LOG,
    "change_requests": CHANGE_REQUESTS,
    "employee_payscale": EMPLOYEE_PAYSCALE,
    "organization_master_department": ORGANIZATION_MASTER_DEPARTMENT,
    "organization_master_designation": ORGANIZATION_MASTER_DESIGNATION,
    "organization_master_level": ORGANIZATION_MASTER_LEVEL,
}
