-- Hours absent per employee and reason: annual leave 8 hours per day, others 24.
WITH rows AS (
    SELECT city, attendee,
           CASE
               WHEN contains(lower(summary), 'project') OR contains(lower(summary), 'presentation')
                    OR contains(lower(summary), 'master') THEN 'PROJECT'
               WHEN contains(lower(summary), 'exam') OR contains(lower(summary), 'test')
                    OR contains(lower(summary), 'school') OR contains(lower(summary), 'university')
                    OR contains(lower(summary), 'examen') OR contains(lower(summary), 'colocviu') THEN 'EXAM'
               WHEN contains(lower(summary), 'annual leave') OR contains(lower(summary), 'vacanta')
                    OR contains(lower(summary), 'concediu') OR contains(lower(summary), 'vacation')
                    OR contains(lower(summary), 'leave') THEN 'ANNUAL LEAVE'
               WHEN contains(lower(summary), 'graduation') THEN 'GRADUATION'
               ELSE 'FACULTY'
           END AS reason,
           CASE WHEN city = 'Cluj' THEN sdate ELSE dtstart END AS st,
           CASE WHEN city = 'Cluj' THEN edtate ELSE dtend END AS en
    FROM calendar_rows
    WHERE city IN ('Bucuresti', 'Cluj', 'Pitesti') AND attendee IS NOT NULL
),
parts AS (
    SELECT city, attendee, reason,
           CASE WHEN regexp_matches(st, '^[\s\p{Z}\x{0B}\x{85}]*([0-9/]+)[\s\p{Z}\x{0B}\x{85}]+(.+)$') THEN regexp_extract(st, '^[\s\p{Z}\x{0B}\x{85}]*([0-9/]+)[\s\p{Z}\x{0B}\x{85}]+(.+)$', 1) END AS sdate,
           CASE WHEN regexp_matches(st, '^[\s\p{Z}\x{0B}\x{85}]*([0-9/]+)[\s\p{Z}\x{0B}\x{85}]+(.+)$') THEN regexp_extract(st, '^[\s\p{Z}\x{0B}\x{85}]*([0-9/]+)[\s\p{Z}\x{0B}\x{85}]+(.+)$', 2) END AS shour0,
           CASE WHEN regexp_matches(en, '^[\s\p{Z}\x{0B}\x{85}]*([0-9/]+)[\s\p{Z}\x{0B}\x{85}]+(.+)$') THEN regexp_extract(en, '^[\s\p{Z}\x{0B}\x{85}]*([0-9/]+)[\s\p{Z}\x{0B}\x{85}]+(.+)$', 1) END AS edate,
           CASE WHEN regexp_matches(en, '^[\s\p{Z}\x{0B}\x{85}]*([0-9/]+)[\s\p{Z}\x{0B}\x{85}]+(.+)$') THEN regexp_extract(en, '^[\s\p{Z}\x{0B}\x{85}]*([0-9/]+)[\s\p{Z}\x{0B}\x{85}]+(.+)$', 2) END AS ehour0
    FROM rows
),
clocks AS (
    SELECT city, attendee, reason, sdate, edate,
           CASE WHEN city = 'Bucuresti' THEN CASE
            WHEN regexp_matches(shour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ([AaPp][Mm])$') AND TRY_CAST(regexp_extract(shour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12
                 AND CAST(regexp_extract(shour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ([AaPp][Mm])$', 2) AS INTEGER) <= 59 AND coalesce(TRY_CAST(nullif(regexp_extract(shour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ([AaPp][Mm])$', 4), '') AS INTEGER), 0) <= 59
            THEN lpad(CAST(TRY_CAST(regexp_extract(shour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ([AaPp][Mm])$', 1) AS INTEGER) % 12 + CASE WHEN (upper(regexp_extract(shour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ([AaPp][Mm])$', 5)) = 'PM') THEN 12 ELSE 0 END AS VARCHAR), 2, '0') || ':' || regexp_extract(shour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ([AaPp][Mm])$', 2)
            WHEN regexp_matches(shour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$') AND CAST(regexp_extract(shour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 1) AS INTEGER) <= 23
                 AND CAST(regexp_extract(shour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 2) AS INTEGER) <= 59 AND coalesce(TRY_CAST(nullif(regexp_extract(shour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 4), '') AS INTEGER), 0) <= 59
            THEN lpad(regexp_extract(shour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 1), 2, '0') || ':' || regexp_extract(shour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 2)
            ELSE shour0 END ELSE shour0 END AS shour,
           CASE WHEN city = 'Bucuresti' THEN CASE
            WHEN regexp_matches(ehour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ([AaPp][Mm])$') AND TRY_CAST(regexp_extract(ehour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12
                 AND CAST(regexp_extract(ehour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ([AaPp][Mm])$', 2) AS INTEGER) <= 59 AND coalesce(TRY_CAST(nullif(regexp_extract(ehour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ([AaPp][Mm])$', 4), '') AS INTEGER), 0) <= 59
            THEN lpad(CAST(TRY_CAST(regexp_extract(ehour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ([AaPp][Mm])$', 1) AS INTEGER) % 12 + CASE WHEN (upper(regexp_extract(ehour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ([AaPp][Mm])$', 5)) = 'PM') THEN 12 ELSE 0 END AS VARCHAR), 2, '0') || ':' || regexp_extract(ehour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? ([AaPp][Mm])$', 2)
            WHEN regexp_matches(ehour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$') AND CAST(regexp_extract(ehour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 1) AS INTEGER) <= 23
                 AND CAST(regexp_extract(ehour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 2) AS INTEGER) <= 59 AND coalesce(TRY_CAST(nullif(regexp_extract(ehour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 4), '') AS INTEGER), 0) <= 59
            THEN lpad(regexp_extract(ehour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 1), 2, '0') || ':' || regexp_extract(ehour0, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 2)
            ELSE ehour0 END ELSE ehour0 END AS ehour
    FROM parts
),
clean AS (
    SELECT regexp_replace(token, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS name,
           reason, sdate, shour, edate, ehour, city
    FROM (SELECT unnest(string_split(attendee, ';')) AS token, * EXCLUDE (attendee) FROM clocks)
),
staged AS (
    SELECT nullif(name, '') AS name, nullif(reason, '') AS reason,
           CASE WHEN regexp_matches(sdate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN TRY(make_date(CAST(regexp_extract(sdate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS BIGINT), CAST(regexp_extract(sdate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS BIGINT), CAST(regexp_extract(sdate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS BIGINT))) END AS sdate,
           nullif(regexp_replace(shour, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '') AS shour,
           CASE WHEN regexp_matches(edate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN TRY(make_date(CAST(regexp_extract(edate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS BIGINT), CAST(regexp_extract(edate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS BIGINT), CAST(regexp_extract(edate, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS BIGINT))) END AS edate,
           nullif(regexp_replace(ehour, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '') AS ehour,
           nullif(city, '') AS city
    FROM clean
),
absence AS (
    SELECT * FROM staged
    WHERE sdate IS NOT NULL AND edate IS NOT NULL
      AND coalesce(strlen(name), 0) <= 100 AND coalesce(strlen(reason), 0) <= 30
      AND coalesce(strlen(shour), 0) <= 10 AND coalesce(strlen(ehour), 0) <= 10
      AND coalesce(strlen(city), 0) <= 50
),
employees AS (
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
           (SELECT l.name FROM coordinators l WHERE l.coord_id = employees.coord_id) AS coordinator_name
    FROM employees
),
fact AS (
    SELECT e.employee_id, e.location AS employee_location, a.reason, a.shour, a.ehour, a.sdate, a.edate
    FROM absence a
    JOIN employees e ON lower(trim(a.name)) = lower(trim(e.name))
),
kept AS (
    SELECT employee_id, reason,
           coalesce(regexp_matches(shour, '^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$') AND regexp_matches(ehour, '^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$'), false) AS kept,
           (date_diff('day', sdate, edate) * 86400 + CASE WHEN regexp_matches(ehour, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$') AND CAST(regexp_extract(ehour, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 1) AS BIGINT) <= 23 AND CAST(regexp_extract(ehour, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 2) AS BIGINT) <= 59 AND coalesce(TRY_CAST(nullif(regexp_extract(ehour, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 4), '') AS BIGINT), 0) <= 59 THEN CAST(regexp_extract(ehour, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(ehour, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(ehour, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 4), '') AS BIGINT), 0) END - CASE WHEN regexp_matches(shour, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$') AND CAST(regexp_extract(shour, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 1) AS BIGINT) <= 23 AND CAST(regexp_extract(shour, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 2) AS BIGINT) <= 59 AND coalesce(TRY_CAST(nullif(regexp_extract(shour, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 4), '') AS BIGINT), 0) <= 59 THEN CAST(regexp_extract(shour, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 1) AS BIGINT) * 3600 + CAST(regexp_extract(shour, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 2) AS BIGINT) * 60 + coalesce(TRY_CAST(nullif(regexp_extract(shour, '^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', 4), '') AS BIGINT), 0) END)
             * CASE WHEN reason = 'ANNUAL LEAVE' THEN 8 ELSE 24 END AS w
    FROM fact
),
totals AS (
    SELECT employee_id, reason, sum(CASE WHEN kept THEN w END) AS w
    FROM kept
    GROUP BY employee_id, reason
    HAVING count(*) FILTER (WHERE kept) > 0
)
SELECT d.employee_id, d.name AS employee_name, d.coordinator_name, t.reason,
       CAST(sign(t.w) * floor((abs(t.w) * 100 * 2 + 86400) / 172800) AS DOUBLE) / 100.0 AS total_hours_absent
FROM totals t
JOIN named d ON t.employee_id = d.employee_id
ORDER BY d.employee_id, t.reason
