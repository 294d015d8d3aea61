WITH steps AS (
    SELECT ticket_id, changed_at, change_id, lower(trim(new_value, ' ')) AS status
    FROM ticket_changes
    WHERE field_name = 'status' AND trim(new_value, ' ') <> ''
    QUALIFY status <> lag(status, 1, 'open') OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id)
), starts AS (
    SELECT ticket_id, changed_at, change_id, status, greatest(changed_at, created_at) AS valid_from
    FROM steps JOIN tickets USING (ticket_id)
    UNION ALL
    SELECT ticket_id, NULL, NULL, 'open', created_at FROM tickets
)
SELECT ticket_id, row_number() OVER history::INT AS seq, status, change_id, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY ticket_id ORDER BY changed_at NULLS FIRST, change_id)
