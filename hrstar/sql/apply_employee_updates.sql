-- The type 2 history after every detected employee change.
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
lagged AS (
    SELECT a.*,
           row_number() OVER w AS rn,
           lag(a.name) OVER w AS p_name, lag(a.location) OVER w AS p_location,
           lag(a.dev_id) OVER w AS p_dev, lag(a.data_id) OVER w AS p_data, lag(a.coord_id) OVER w AS p_coord
    FROM applied a
    WINDOW w AS (PARTITION BY a.employee_id ORDER BY a.changed_at, a.seq)
),
changes AS (
    SELECT l.seq, l.employee_id, l.name, l.location, l.dev_id, l.data_id, l.coord_id, l.changed_at,
           coalesce(l.name <> CASE WHEN l.rn = 1 THEN e.name ELSE l.p_name END, false)
           OR coalesce(l.location <> CASE WHEN l.rn = 1 THEN e.location ELSE l.p_location END, false)
           OR coalesce(l.dev_id, -1) <> coalesce(CASE WHEN l.rn = 1 THEN e.dev_id ELSE l.p_dev END, -1)
           OR coalesce(l.data_id, -1) <> coalesce(CASE WHEN l.rn = 1 THEN e.data_id ELSE l.p_data END, -1)
           OR coalesce(l.coord_id, -1) <> coalesce(CASE WHEN l.rn = 1 THEN e.coord_id ELSE l.p_coord END, -1)
             AS is_change
    FROM lagged l
    LEFT JOIN employees e ON l.employee_id = e.employee_id
),
changed AS (
    SELECT * FROM changes WHERE is_change
),
first_change AS (
    SELECT employee_id, min(changed_at) AS first_at FROM changed GROUP BY employee_id
),
new_versions AS (
    SELECT CAST((SELECT coalesce(max(hist_id), 0) FROM staff_history) + seq AS BIGINT) AS hist_id,
           employee_id, name, location, dev_id, data_id, coord_id,
           changed_at AS start_date,
           lead(changed_at) OVER w AS end_date,
           CASE WHEN lead(seq) OVER w IS NULL THEN 'Y' ELSE 'N' END AS current_flag
    FROM changed
    WINDOW w AS (PARTITION BY employee_id ORDER BY changed_at, seq)
),
kept AS (
    SELECT h.hist_id, h.employee_id, h.name, h.location, h.dev_id, h.data_id, h.coord_id, h.start_date,
           CASE WHEN f.first_at IS NOT NULL AND h.current_flag = 'Y' THEN f.first_at ELSE h.end_date END AS end_date,
           CASE WHEN f.first_at IS NOT NULL AND h.current_flag = 'Y' THEN 'N' ELSE h.current_flag END AS current_flag
    FROM staff_history h
    LEFT JOIN first_change f ON h.employee_id = f.employee_id
)
SELECT * FROM kept UNION ALL SELECT * FROM new_versions
