WITH steps AS (
    SELECT ticket_id, changed_at, change_id, lower(trim(new_value, ' ')) AS status
    FROM ticket_changes
    WHERE field_name = 'status' AND trim(new_value, ' ') <> ''
    QUALIFY status <> lag(status, 1, 'open') OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id)
), sequences AS (
    SELECT kind, list_concat(['open'], statuses) AS statuses
    FROM tickets
    LEFT JOIN (
        SELECT ticket_id, list(status ORDER BY changed_at, change_id) AS statuses FROM steps GROUP BY ticket_id
    ) USING (ticket_id)
), variants AS (
    SELECT kind, array_to_string(statuses, '>') AS route, count(*) AS n_tickets,
           count(*) FILTER (list_unique(statuses) < len(statuses)) AS n_reworked
    FROM sequences
    GROUP BY kind, route
)
SELECT *,
       n_tickets / sum(n_tickets) OVER (PARTITION BY kind) AS kind_share,
       rank() OVER (PARTITION BY kind ORDER BY n_tickets DESC)::INT AS kind_rank
FROM variants
