WITH edits AS (
    SELECT DISTINCT change_id, ticket_id, changed_at, field_name, nullif(lower(trim(new_value, ' ')), '') AS val
    FROM ticket_changes
), latest AS (
    SELECT * FROM edits
    WHERE CASE field_name
        WHEN 'status' THEN val IS NOT NULL
        WHEN 'due_date' THEN val IS NULL OR (
            regexp_full_match(val, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(val AS DATE) >= DATE '0001-01-01')
        ELSE true END
    QUALIFY row_number() OVER (PARTITION BY ticket_id, field_name ORDER BY changed_at DESC, change_id DESC) = 1
), activity AS (
    SELECT ticket_id, count(*) AS n_changes, max(changed_at) AS last_at FROM edits GROUP BY ticket_id
)
SELECT t.ticket_id,
       coalesce(s.val, 'open') AS status,
       CASE WHEN p.change_id IS NULL THEN nullif(lower(trim(t.priority, ' ')), '') ELSE p.val END AS priority,
       a.val AS assignee,
       CASE WHEN d.change_id IS NULL THEN t.due_date ELSE TRY_CAST(d.val AS DATE) END AS due_date,
       coalesce(n_changes, 0) AS n_changes,
       greatest(t.created_at, last_at) AS updated_at
FROM tickets t
LEFT JOIN activity ON activity.ticket_id = t.ticket_id
LEFT JOIN latest s ON s.ticket_id = t.ticket_id AND s.field_name = 'status'
LEFT JOIN latest p ON p.ticket_id = t.ticket_id AND p.field_name = 'priority'
LEFT JOIN latest a ON a.ticket_id = t.ticket_id AND a.field_name = 'assignee'
LEFT JOIN latest d ON d.ticket_id = t.ticket_id AND d.field_name = 'due_date'
