-- Projects and their descriptions.
WITH p AS (SELECT 1)
SELECT project_id, description FROM projects
