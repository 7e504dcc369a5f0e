-- The employees table after every applied update replaced its row.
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
classified AS (
    SELECT u.seq, u.employee_id, u.name, u.location, u.dev_id, u.data_id, u.coord_id, u.changed_at,
           CASE
               WHEN u.employee_id NOT IN (SELECT employee_id FROM employees) THEN 'unknown_employee'
               WHEN u.name IS NULL THEN 'null_name'
               WHEN u.dev_id IS NOT NULL AND u.dev_id NOT IN (SELECT dev_id FROM dev_mentors) THEN 'unknown_dev'
               WHEN u.data_id IS NOT NULL AND u.data_id NOT IN (SELECT data_id FROM data_mentors) THEN 'unknown_data'
               WHEN u.coord_id IS NOT NULL AND u.coord_id NOT IN (SELECT coord_id FROM coordinators) THEN 'unknown_coord'
           END AS reason
    FROM staff_updates u
),
applied AS (
    SELECT * EXCLUDE (reason) FROM classified WHERE reason IS NULL
),
last AS (
    SELECT * FROM (
        SELECT a.*, row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, seq DESC) AS r
        FROM applied a)
    WHERE r = 1
)
SELECT e.employee_id,
       CASE WHEN l.seq IS NOT NULL THEN l.name ELSE e.name END AS name,
       CASE WHEN l.seq IS NOT NULL THEN l.location ELSE e.location END AS location,
       CASE WHEN l.seq IS NOT NULL THEN l.dev_id ELSE e.dev_id END AS dev_id,
       CASE WHEN l.seq IS NOT NULL THEN l.data_id ELSE e.data_id END AS data_id,
       CASE WHEN l.seq IS NOT NULL THEN l.coord_id ELSE e.coord_id END AS coord_id
FROM employees e
LEFT JOIN last l ON e.employee_id = l.employee_id
