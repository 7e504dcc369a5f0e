-- Employees with coordinator and mentor names.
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
named AS (
    SELECT employee_id, name, location,
           (SELECT l.name FROM coordinators l WHERE l.coord_id = employees.coord_id) AS coordinator_name,
           (SELECT l.name FROM dev_mentors l WHERE l.dev_id = employees.dev_id) AS dev_mentor_name,
           (SELECT l.name FROM data_mentors l WHERE l.data_id = employees.data_id) AS data_mentor_name
    FROM employees
)
SELECT * FROM named
