"""One entry point per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding one Parquet file per portal table
(``employee.parquet``, ``employee_change_log.parquet``, ...). Every function
returns a DataFrame. Reports are lazy. Change jobs, the request load and the export write their tables to a fresh
folder under the checkpoint folder when called; streams, reporting lines and models also run Spark jobs then.
Parameters that a report needs (a month, a tenant, a search value) are fixed
here to the values of a typical run; the functions in :mod:`staffgrid.plans`
take them as arguments.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffgrid import schemas
from staffgrid.operators.changes import ChangeResult
from staffgrid.plans import (analytics, attrition, changes, hierarchy, history, persons, pseudonyms, quality, reports,
                             roster_refresh, table_keys, validation)
from staffgrid.session import reliable_checkpoint
from staffgrid.sources.export import as_json_documents, export_json_lines
from staffgrid.sources.requests import load_change_requests, write_request_tables
from staffgrid.sources.tables import Tables, table_glob
from staffgrid.streaming import change_log as log_streams
from staffgrid.streaming import follow_up, ingest, processor
from staffgrid.streaming.common import run_until_caught_up, scratch_dir
from staffgrid.streaming.versions import TableVersions

# The as-of date and time of the standard runs: change stamps, tenure and probation horizons.
AS_OF_DATE = dt.date(2026, 1, 1)
AS_OF_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# Reports -------------------------------------------------------------------

def employee_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.employee_roster(_t(spark, tables_dir))


def roster_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.roster_completeness(_t(spark, tables_dir))


def roster_completeness_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.completeness_offenders(_t(spark, tables_dir))


def employee_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.employee_profiles(_t(spark, tables_dir))


def deactivation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.deactivation_reasons(_t(spark, tables_dir))


def monthly_name_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_name_list(_t(spark, tables_dir), year=2025, month=6)


def employees_without_leave_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.employees_without_leave_record(_t(spark, tables_dir))


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.change_history(_t(spark, tables_dir))


def change_history_by_type_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.change_history_by_type_name(_t(spark, tables_dir), organization_id=7,
                                               type_name="Employment Deactivated")


def change_type_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.change_type_list(_t(spark, tables_dir))


def team_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.team_members(_t(spark, tables_dir))


def manager_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.manager_list(_t(spark, tables_dir))


def identifier_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.identifier_search(_t(spark, tables_dir), organization_id=7, search_by="aadhaar_no",
                                     value="263742571941")


def posting_location_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.posting_location_list(_t(spark, tables_dir))


def shift_details_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shift_details_lookup(_t(spark, tables_dir))


def next_employee_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.next_employee_numbers(_t(spark, tables_dir))


def roster_filter_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.roster_filter_selection(
        _t(spark, tables_dir), organization_id=7, is_blocked="0", status=None, is_manager=True,
        rule="FLEXI_HOURS", emp_no=None, employee_type="F", posting_location=None, state_code="Varunadesh")


def latest_change_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_change_by_type(_t(spark, tables_dir))


# Analytics -----------------------------------------------------------------


def headcount_by_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.headcount_by_tenant(_t(spark, tables_dir))


def joiners_and_leavers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.joiners_and_leavers_by_month(_t(spark, tables_dir))


def probation_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.probation_due(_t(spark, tables_dir), as_of=AS_OF_DATE)


def leave_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.leave_balances(_t(spark, tables_dir))


def change_volume_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.change_volume_by_month(_t(spark, tables_dir))


def manager_span_of_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.manager_span_of_control(_t(spark, tables_dir))


def employees_by_posting_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.employees_by_posting_state(_t(spark, tables_dir))


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.status_transition_counts(_t(spark, tables_dir))


def tenure_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.tenure_percentiles(_t(spark, tables_dir), as_of=AS_OF_DATE)


def approx_distinct_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_identifiers(_t(spark, tables_dir))


def approx_tenure_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_tenure_quantiles(_t(spark, tables_dir), as_of=AS_OF_DATE)


def approx_most_changed_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_most_changed_employees(_t(spark, tables_dir))


# Data quality ---------------------------------------------------------------

def stored_identifier_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stored_identifier_duplicates(_t(spark, tables_dir))


def employee_number_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.employee_number_collisions(_t(spark, tables_dir))


def dangling_manager_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dangling_manager_references(_t(spark, tables_dir))


def orphan_mapping_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_mapping_rows(_t(spark, tables_dir))


def login_status_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.login_status_mismatch(_t(spark, tables_dir))


def saturday_flag_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.saturday_flag_mismatch(_t(spark, tables_dir))


def inactive_posting_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.inactive_posting_assignments(_t(spark, tables_dir))


def inconsistent_status_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.inconsistent_status_flags(_t(spark, tables_dir))


def duplicate_change_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_change_log_rows(_t(spark, tables_dir))


def unmatched_shift_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_shift_codes(_t(spark, tables_dir))


def stored_employee_field_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stored_employee_field_checks(_t(spark, tables_dir))


def missing_values_by_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_values_by_tenant(_t(spark, tables_dir))


def payroll_cost_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.payroll_cost_by_department(_t(spark, tables_dir), as_of=AS_OF_DATE)


def employee_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.employee_listing(_t(spark, tables_dir), is_blocked="0", rule="FLEXI_HOURS", employee_type="F",
                                    posting_location="A")


def duplicate_person_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persons.duplicate_person_groups(_t(spark, tables_dir))


def field_value_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log rows that cannot be read to a quarantine folder, and return the history of all others."""
    t = _t(spark, tables_dir)
    history.unreadable_change_details(t).write.parquet(f"{scratch_dir(spark, 'field_value_history')}/quarantine")
    return history.field_value_history(t)


def employee_table_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.employee_table_as_of(_t(spark, tables_dir), dt.datetime(2024, 1, 1))


def edit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.edit_sessions(_t(spark, tables_dir), _requests(spark, tables_dir))


def discover_table_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    found = [table_keys.smallest_keys(t.table(name)).select(F.lit(name).alias("table_name"), "*") for name in schemas.TABLES]
    return reduce(DataFrame.unionByName, found)


def refresh_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the roster, apply the detail, status and delete requests, and bring the roster up to date."""
    t, run = _t(spark, tables_dir), scratch_dir(spark, "refresh_roster")
    reports.employee_roster(t).write.parquet(f"{run}/stored")
    requests = reliable_checkpoint(_requests(spark, tables_dir, "update_personal_details", "update_work_details", "update_status", "delete"))
    after = t
    for step in (changes.apply_personal_changes, changes.apply_work_changes, changes.apply_status_changes, changes.soft_delete_employees):
        paths = step(after, requests, AS_OF_TIME).write(f"{run}/{step.__name__}")
        for name in schemas.TABLES.keys() & paths.keys():
            after = after.with_table(name, spark.read.parquet(paths[name]))
    stored = spark.read.parquet(f"{run}/stored")
    changed = reliable_checkpoint(roster_refresh.roster_changes(stored, t, after))
    roster_refresh.refreshed_roster(stored, changed).write.parquet(f"{run}/refreshed")
    return changed


def staff_on_duty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.staff_on_duty(_t(spark, tables_dir))


# Requests and validation ----------------------------------------------------

def _requests(spark: SparkSession, tables_dir: str, *endpoints: str) -> DataFrame:
    return load_change_requests(_t(spark, tables_dir).change_requests, list(endpoints) or None)


def load_change_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the accepted requests of every endpoint and the quarantine, and return all parsed requests."""
    requests = reliable_checkpoint(_requests(spark, tables_dir))
    write_request_tables(requests, scratch_dir(spark, "change_requests"), validation.FIELDS_BY_ENDPOINT)
    return requests


def validate_new_hires(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_new_hires(_requests(spark, tables_dir, "add"))


def validate_personal_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_personal_requests(_requests(spark, tables_dir, "update_personal_details"))


def validate_work_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_work_requests(_requests(spark, tables_dir, "update_work_details"))


def validate_bank_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_bank_requests(_requests(spark, tables_dir, "update_salary_details"))


def validate_status_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_status_requests(_requests(spark, tables_dir, "update_status"))


def validate_key_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_key_requests(
        _requests(spark, tables_dir, "assign_team_member", "remove_team_member", "delete"))


def check_request_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.check_request_dates(
        _requests(spark, tables_dir, "add", "update_work_details", "update_status"), as_of=AS_OF_DATE)


def find_duplicate_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.find_duplicate_claims(_t(spark, tables_dir), _requests(spark, tables_dir, "add"))


def normalize_new_hire_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.normalize_new_hire_text(_requests(spark, tables_dir, "add"))


def resolve_code_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.resolve_code_lists(
        _t(spark, tables_dir), _requests(spark, tables_dir, "add", "update_work_details"))


# Batch changes ----------------------------------------------------------------

def _written(spark: SparkSession, job: str, result: ChangeResult) -> DataFrame:
    """Write a change job's new tables to a fresh folder and return its outcomes from there."""
    return spark.read.parquet(result.write(scratch_dir(spark, job))["outcomes"])


def onboard_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "onboard_employees", changes.onboard_employees(
        _t(spark, tables_dir), _requests(spark, tables_dir, "add"), AS_OF_TIME))


def apply_personal_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "apply_personal_changes", changes.apply_personal_changes(
        _t(spark, tables_dir), _requests(spark, tables_dir, "update_personal_details"), AS_OF_TIME))


def apply_work_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "apply_work_changes", changes.apply_work_changes(
        _t(spark, tables_dir), _requests(spark, tables_dir, "update_work_details"), AS_OF_TIME))


def apply_bank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "apply_bank_changes", changes.apply_bank_changes(
        _t(spark, tables_dir), _requests(spark, tables_dir, "update_salary_details"), AS_OF_TIME))


def apply_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "apply_status_changes", changes.apply_status_changes(
        _t(spark, tables_dir), _requests(spark, tables_dir, "update_status"), AS_OF_TIME))


def assign_managers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "assign_managers", changes.assign_managers(
        _t(spark, tables_dir), _requests(spark, tables_dir, "assign_team_member")))


def unassign_managers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "unassign_managers", changes.unassign_managers(
        _t(spark, tables_dir), _requests(spark, tables_dir, "remove_team_member")))


def soft_delete_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, "soft_delete_employees", changes.soft_delete_employees(
        _t(spark, tables_dir), _requests(spark, tables_dir, "delete"), AS_OF_TIME))


# Reporting lines ----------------------------------------------------------------

def reporting_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.reporting_chains(_t(spark, tables_dir))


def reporting_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.reporting_cycles(_t(spark, tables_dir))


def total_reports_under_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.total_reports_under_manager(_t(spark, tables_dir))


def subtree_payroll(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.subtree_payroll(_t(spark, tables_dir), as_of=AS_OF_DATE)


# Streams: each runs until it has caught up with the table, then its result is read back.

def employment_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_dir(spark, "employment_state")
    run_until_caught_up(log_streams.start_employment_state_stream(
        spark, table_glob(tables_dir, "employee_change_log"), f"{run}/out", f"{run}/checkpoint"))
    return log_streams.read_employment_state(spark, f"{run}/out")


def hourly_change_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_dir(spark, "hourly_change_counts")
    run_until_caught_up(log_streams.start_hourly_change_counts_stream(
        spark, table_glob(tables_dir, "employee_change_log"), f"{run}/out", f"{run}/checkpoint"))
    return log_streams.read_hourly_change_counts(spark, f"{run}/out")


def request_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_dir(spark, "request_ingest")
    run_until_caught_up(ingest.start_request_ingest_stream(
        spark, table_glob(tables_dir, "change_requests"), f"{run}/out", f"{run}/checkpoint"))
    return ingest.read_ingested_requests(spark, f"{run}/out")


def suspension_reminders_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_dir(spark, "suspension_reminders")
    run_until_caught_up(follow_up.start_status_history_stream(
        spark, table_glob(tables_dir, "employee_change_log"), f"{run}/out", f"{run}/checkpoint"))
    return follow_up.suspension_reminders(follow_up.read_status_history(spark, f"{run}/out"), _t(spark, tables_dir).employee, AS_OF_TIME)


FINAL_EMPLOYEE = [
    "id", "organization_id_fk", "emp_no", "fname", "mname", "lname", "gender", "dob", "mobile", "email", "email_office",
    "address_current", "address_permanent", "aadhaar_no", "pan_no", "uan_no", "esic_no", "bank_name", "bank_accnt_no",
    "bank_branch", "bank_ifsc", "employee_type", "shift", "department_code", "level_code", "posting_location",
    "manager_empid", "is_manager", "date_of_joining", "probation_period_end_date", "date_of_leaving", "status",
    "isblocked", "is_deleted", "updated_by", "update_datetime", "deleted_by", "deleted_datetime",
]


def process_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all requests in arrival order, write every table they change, and return the employees."""
    run = scratch_dir(spark, "request_processor")
    run_until_caught_up(processor.start_request_processor(
        spark, table_glob(tables_dir, "change_requests"), tables_dir, f"{run}/store", f"{run}/checkpoint",
        as_of=AS_OF_TIME))
    final = TableVersions(spark, tables_dir, f"{run}/store").write_current(f"{run}/tables")
    return final.employee.select(*FINAL_EMPLOYEE)


# Export and models -------------------------------------------------------------------

def export_employees_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the employee table as JSON lines, and return each employee's document."""
    employee = _t(spark, tables_dir).employee
    export_json_lines(employee, scratch_dir(spark, "employee_export"))
    return as_json_documents(employee)


def pseudonymized_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tables with personal data for testers under a sample key, and return the employees. Real copies need
    a secret key of their own."""
    copied = pseudonyms.write_pseudonymized_tables(
        _t(spark, tables_dir), "sample key", scratch_dir(spark, "pseudonymized_tables"))
    return copied.select("id", "organization_id_fk", *pseudonyms.PERSONAL_COLUMNS)


def attrition_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attrition.attrition_risk_scores(_t(spark, tables_dir), as_of=AS_OF_DATE)
