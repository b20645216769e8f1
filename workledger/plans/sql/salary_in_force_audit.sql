WITH period AS (
    SELECT DISTINCT instance_id, study_year, study_period,
           make_date(study_year, CAST(substr(study_period, 2) AS INT) * 3 - 2, 1) AS begins
    FROM course_instance
    WHERE study_year BETWEEN 2000 AND 2100 AND study_period IN ('P1', 'P2', 'P3', 'P4')
), placed AS (
    SELECT a.*, p.study_year, p.study_period,
           (SELECT h.salary_version_id
            FROM employee_salary_history h JOIN salary_version_start s USING (salary_version_id)
            WHERE h.employee_id = a.employee_id AND s.effective_from <= p.begins
            ORDER BY s.effective_from DESC, h.version_no DESC, h.salary_version_id DESC LIMIT 1) AS version_in_force
    FROM (SELECT DISTINCT * FROM allocation) a JOIN period p ON p.instance_id = a.course_instance_id
)
SELECT allocation_id, placed.employee_id, study_year, study_period, placed.salary_version_id, version_in_force,
       CAST(round(allocated_hours * paid.salary_hour, 2) AS DECIMAL(12, 2)) AS cost,
       CAST(round(allocated_hours * due.salary_hour, 2) AS DECIMAL(12, 2)) AS cost_in_force,
       CAST(round(allocated_hours * due.salary_hour, 2) - round(allocated_hours * paid.salary_hour, 2)
            AS DECIMAL(13, 2)) AS difference
FROM placed
LEFT JOIN employee_salary_history paid ON paid.salary_version_id = placed.salary_version_id
LEFT JOIN employee_salary_history due ON due.salary_version_id = version_in_force
WHERE placed.salary_version_id IS DISTINCT FROM version_in_force
