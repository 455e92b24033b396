-- Contradictions between status, block flag, delete flag and dates.
SELECT id, organization_id_fk, 'bad_status' AS problem FROM employee WHERE status IS NULL OR status NOT IN (1, 2, 3, 4)
UNION ALL SELECT id, organization_id_fk, 'block_flag' FROM employee
  WHERE status IN (1, 2, 3, 4) AND isblocked IS DISTINCT FROM (CASE WHEN status = 1 THEN 0 ELSE 1 END)
UNION ALL SELECT id, organization_id_fk, 'leaver_without_date' FROM employee
  WHERE status IN (3, 4) AND date_of_leaving IS NULL
UNION ALL SELECT id, organization_id_fk, 'active_with_leaving_date' FROM employee
  WHERE status = 1 AND date_of_leaving IS NOT NULL
UNION ALL SELECT id, organization_id_fk, 'bad_delete_flag' FROM employee
  WHERE is_deleted IS NULL OR is_deleted NOT IN ('Y', 'N')
UNION ALL SELECT id, organization_id_fk, 'deleted_without_stamp' FROM employee
  WHERE is_deleted = 'Y' AND deleted_datetime IS NULL
UNION ALL SELECT id, organization_id_fk, 'probation_before_joining' FROM employee
  WHERE probation_period_end_date < date_of_joining
