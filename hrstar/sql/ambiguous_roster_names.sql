-- Normalised names shared by two or more employees.
WITH employees AS (
    SELECT employee_id, name, location, dev_id, data_id, coord_id
    FROM staff
    WHERE name IS NOT NULL
      AND strlen(name) <= 100
      AND coalesce(strlen(location), 0) <= 50
      AND (dev_id IS NULL OR dev_id IN (SELECT dev_id FROM dev_mentors))
      AND (data_id IS NULL OR data_id IN (SELECT data_id FROM data_mentors))
      AND (coord_id IS NULL OR coord_id IN (SELECT coord_id FROM coordinators))
)
SELECT lower(trim(name)) AS name_key, count(*) AS employees,
       min(employee_id) AS first_id, max(employee_id) AS last_id
FROM employees
GROUP BY 1
HAVING count(*) >= 2
