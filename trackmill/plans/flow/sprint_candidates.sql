WITH latest AS (
    SELECT ticket_id, field_name, changed_at, lower(trim(new_value, ' ')) AS value
    FROM ticket_changes
    WHERE changed_at < '2025-01-01' AND (field_name = 'priority' OR field_name = 'status' AND trim(new_value, ' ') <> '')
    QUALIFY row_number() OVER (PARTITION BY ticket_id, field_name ORDER BY changed_at DESC, change_id DESC) = 1
), states AS (
    SELECT t.ticket_id, board_id, estimate_minutes, coalesce(s.value, 'open') AS status, s.changed_at,
           CASE WHEN p.ticket_id IS NULL THEN lower(trim(priority, ' ')) ELSE p.value END AS priority
    FROM tickets t
    LEFT JOIN latest s ON s.ticket_id = t.ticket_id AND s.field_name = 'status'
    LEFT JOIN latest p ON p.ticket_id = t.ticket_id AND p.field_name = 'priority'
    WHERE created_at < '2025-01-01'
), unfinished AS (
    FROM states WHERE status NOT IN ('done', 'cancelled')
)
SELECT ticket_id, board_id, estimate_minutes,
       CASE priority WHEN 'urgent' THEN 8 WHEN 'high' THEN 4 WHEN 'normal' THEN 2 ELSE 1 END AS points,
       (SELECT coalesce(sum(d.estimate_minutes), 0) FROM states d
        WHERE d.board_id = u.board_id AND d.status = 'done' AND d.changed_at >= '2024-12-18'
          AND d.estimate_minutes > 0)::BIGINT AS capacity_minutes
FROM unfinished u
WHERE estimate_minutes > 0 AND NOT EXISTS (
    FROM ticket_links JOIN unfinished blocker ON blocker.ticket_id = from_ticket_id
    WHERE link_type = 'blocks' AND to_ticket_id = u.ticket_id AND from_ticket_id <> to_ticket_id
)
