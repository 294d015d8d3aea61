WITH edits AS (
    SELECT *, lag(changed_at) OVER (PARTITION BY actor_id ORDER BY changed_at, change_id) AS previous_at
    FROM (SELECT DISTINCT * FROM ticket_changes)
    WHERE actor_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed_at > previous_at + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY actor_id ORDER BY changed_at, change_id) AS session_number
    FROM edits
)
SELECT actor_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
       count(*) AS n_changes, count(*) FILTER (field_name = 'status') AS n_status_changes
FROM numbered
GROUP BY actor_id, session_number
