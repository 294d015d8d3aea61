-- The true counts that approx_active_members estimates.
WITH edits AS (
    SELECT board_id, changed_at::DATE AS edited_on, actor_id, ticket_id
    FROM ticket_changes JOIN tickets USING (ticket_id)
)
SELECT d.board_id, d.edited_on AS activity_date,
       count(DISTINCT actor_id) AS n_members, count(DISTINCT ticket_id) AS n_tickets
FROM (SELECT DISTINCT board_id, edited_on FROM edits) d
JOIN edits e ON e.board_id = d.board_id AND e.edited_on BETWEEN d.edited_on - 27 AND d.edited_on
GROUP BY d.board_id, d.edited_on
