WITH latest AS (
    SELECT ticket_id, last(lower(trim(new_value, ' ')) ORDER BY changed_at, change_id) AS status
    FROM ticket_changes
    WHERE field_name = 'status' AND trim(new_value, ' ') <> ''
    GROUP BY ticket_id
), unfinished AS (
    SELECT ticket_id, board_id
    FROM tickets LEFT JOIN latest USING (ticket_id)
    WHERE coalesce(status, 'open') NOT IN ('done', 'cancelled')
), blockers AS (
    SELECT blocker.board_id AS blocking_board_id, waiting.board_id AS waiting_board_id, from_ticket_id,
           count(DISTINCT to_ticket_id) AS n_waiting
    FROM ticket_links
    JOIN unfinished blocker ON blocker.ticket_id = from_ticket_id
    JOIN unfinished waiting ON waiting.ticket_id = to_ticket_id
    WHERE link_type = 'blocks' AND from_ticket_id <> to_ticket_id
    GROUP BY ALL
)
SELECT blocking_board_id, waiting_board_id,
       sum(n_waiting)::BIGINT AS n_links,
       count(*) AS n_blockers,
       first(from_ticket_id ORDER BY n_waiting DESC, from_ticket_id) AS top_blocker_id,
       max(n_waiting) AS n_waiting_for_top
FROM blockers
GROUP BY ALL
