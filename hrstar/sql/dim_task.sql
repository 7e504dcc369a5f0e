-- Tasks and their descriptions.
WITH t AS (SELECT 1)
SELECT task_id, description FROM tasks
