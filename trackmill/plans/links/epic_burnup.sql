WITH RECURSIVE tree(ticket_id, epic_id) AS (
    SELECT ticket_id, ticket_id FROM tickets WHERE parent_id IS NULL OR parent_id NOT IN (SELECT ticket_id FROM tickets)
    UNION ALL
    SELECT tickets.ticket_id, epic_id FROM tickets JOIN tree ON parent_id = tree.ticket_id
), items AS (
    SELECT ticket_id, epic_id, date_trunc('week', created_at)::DATE AS filed_in, greatest(estimate_minutes, 0) AS filed
    FROM tree JOIN tickets USING (ticket_id) WHERE ticket_id <> epic_id
), edits AS (
    SELECT *, date_trunc('week', changed_at)::DATE AS changed_in, coalesce(lower(trim(new_value, ' ')), '') AS given
    FROM ticket_changes
    WHERE field_name = 'status' AND given <> '' OR field_name = 'estimate_minutes' AND given SIMILAR TO '[0-9]{0,9}'
), weeks(epic_id, week_start) AS (
    SELECT epic_id, filed_in FROM items UNION SELECT epic_id, changed_in FROM items JOIN edits USING (ticket_id)
), states AS (
    SELECT epic_id, week_start,
           coalesce(last(given ORDER BY changed_at, change_id) FILTER (field_name = 'status'), 'open') AS status,
           coalesce(('0' || last(given ORDER BY changed_at, change_id) FILTER (field_name <> 'status'))::BIGINT, filed)
               AS minutes
    FROM weeks JOIN items USING (epic_id)
    LEFT JOIN edits ON edits.ticket_id = items.ticket_id AND changed_in <= week_start
    WHERE filed_in <= week_start
    GROUP BY epic_id, week_start, items.ticket_id, filed
), totals AS (
    SELECT epic_id, week_start, count_if(status <> 'cancelled')::BIGINT AS n_items,
           sum(if(status <> 'cancelled', minutes, 0))::BIGINT AS scope_minutes,
           count_if(status = 'done')::BIGINT AS n_done, sum(if(status = 'done', minutes, 0))::BIGINT AS done_minutes
    FROM states
    GROUP BY ALL
)
SELECT * FROM totals
QUALIFY [n_items, scope_minutes, n_done, done_minutes] <> lag([n_items, scope_minutes, n_done, done_minutes], 1, [0, 0, 0, 0])
    OVER (PARTITION BY epic_id ORDER BY week_start)
