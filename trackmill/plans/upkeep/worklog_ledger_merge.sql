WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY entry_id) AS n_revisions
    FROM (SELECT DISTINCT * FROM worklogs)
    QUALIFY revision = max(revision) OVER (PARTITION BY entry_id)
)
SELECT entry_id, revision, ticket_id, member_id, started_at, spent_minutes, n_revisions,
       CASE WHEN ticket_id IS NULL OR member_id IS NULL OR started_at IS NULL OR spent_minutes IS NULL
                THEN 'incomplete'
            WHEN spent_minutes NOT BETWEEN 1 AND 1440 THEN 'bad_minutes'
            WHEN ticket_id NOT IN (SELECT ticket_id FROM tickets) THEN 'unknown_ticket'
            ELSE 'ok' END AS verdict
FROM winners
WHERE NOT is_deleted
