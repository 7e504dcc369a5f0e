-- Clean absence rows: one per event and listed attendee, by city profile.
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
)
SELECT name, reason, sdate, shour, edate, ehour, city FROM clean
