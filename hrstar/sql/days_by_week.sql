-- Total 8-hour days worked per employee and week.
WITH employees AS (
    SELECT employee_id, name, location, dev_id, data_id, coord_id
    FROM staff
    WHERE name IS NOT NULL
      AND strlen(name) <= 100
      AND coalesce(strlen(location), 0) <= 50
      AND (dev_id IS NULL OR dev_id IN (SELECT dev_id FROM dev_mentors))
      AND (data_id IS NULL OR data_id IN (SELECT data_id FROM data_mentors))
      AND (coord_id IS NULL OR coord_id IN (SELECT coord_id FROM coordinators))
),
parsed AS (
    SELECT t.*,
           CASE WHEN regexp_matches(start_text, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2} [AaPp][Mm]$')
                THEN try_strptime(start_text, '%d/%m/%Y %I:%M %p') END AS start_date,
           CASE WHEN regexp_matches(end_text, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2} [AaPp][Mm]$')
                THEN try_strptime(end_text, '%d/%m/%Y %I:%M %p') END AS end_date
    FROM timesheet_rows t
),
loaded AS (
    SELECT p.sheet_file, p.line_no, p.employee_id, p.project_id, p.task_id, p.location,
           p.work_type, coalesce(p.created_at, TIMESTAMP '2026-01-01 00:00:00') AS created_at,
           p.start_date, p.end_date, CAST(weekofyear(p.start_date) AS INTEGER) AS week_number
    FROM parsed p
    WHERE p.start_date IS NOT NULL AND p.end_date IS NOT NULL
      AND p.start_date <= p.end_date
      AND CAST(p.start_date AS DATE) = CAST(p.end_date AS DATE)
      AND dayofweek(p.start_date) NOT IN (0, 6)
      AND dayofweek(p.end_date) NOT IN (0, 6)
      AND EXISTS (SELECT 1 FROM project_tasks pt
                  WHERE pt.project_id = p.project_id AND pt.task_id = p.task_id)
      AND p.employee_id IN (SELECT employee_id FROM employees)
      AND p.project_id IN (SELECT project_id FROM projects)
      AND p.task_id IN (SELECT task_id FROM tasks)
      AND coalesce(strlen(p.location), 0) <= 10
      AND coalesce(strlen(p.work_type), 0) <= 100
),
fact AS (
    SELECT l.employee_id, e.name AS employee_name, l.project_id, p.description, l.task_id,
           t.description AS task_description, l.location, l.work_type, l.created_at,
           l.start_date, l.end_date, l.week_number,
           date_diff('second', l.start_date, l.end_date) AS secs
    FROM loaded l
    JOIN employees e ON l.employee_id = e.employee_id
    JOIN projects p ON l.project_id = p.project_id
    JOIN tasks t ON l.task_id = t.task_id
)
SELECT employee_id, employee_name, week_number, CAST(sum(secs) AS BIGINT) / 28800.0::DOUBLE AS total_days_worked
FROM fact
GROUP BY employee_id, employee_name, week_number
ORDER BY employee_id NULLS LAST, week_number NULLS LAST
