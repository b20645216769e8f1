-- Salary version numbers an employee skips, with the versions around each gap.
WITH v AS (SELECT DISTINCT employee_id, version_no FROM employee_salary_history
           WHERE version_no IS NOT NULL),
     ordered AS (SELECT employee_id, version_no,
                        coalesce(lag(version_no) OVER (PARTITION BY employee_id ORDER BY version_no), 0)
                          AS after_version
                 FROM v)
SELECT employee_id, after_version, version_no, version_no - after_version - 1 AS missing_versions
FROM ordered WHERE version_no - after_version > 1
