WITH known AS (SELECT ticket_id FROM tickets)
SELECT 'ticket_unknown_board' AS rule_name, count(*) AS n_checked,
       count(*) FILTER (board_id NOT IN (SELECT board_id FROM boards)) AS n_failed
FROM tickets
UNION ALL
SELECT 'ticket_unknown_parent', count(*), count(parent_id) FILTER (parent_id NOT IN (FROM known)) FROM tickets
UNION ALL
SELECT 'ticket_bad_estimate', count(*), count(*) FILTER (estimate_minutes < 1) FROM tickets
UNION ALL
SELECT 'ticket_due_before_created', count(*), count(*) FILTER (due_date < created_at::DATE) FROM tickets
UNION ALL
SELECT 'change_repeated', count(*), count(*) - count(DISTINCT change_id) FROM ticket_changes
UNION ALL
SELECT 'change_unknown_ticket', count(*), count(*) FILTER (ticket_id NOT IN (FROM known)) FROM ticket_changes
UNION ALL
SELECT 'change_before_created', count(*), count(*) FILTER (changed_at < created_at)
FROM ticket_changes LEFT JOIN tickets USING (ticket_id)
UNION ALL
SELECT 'change_late', count(*), count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR)
FROM ticket_changes
UNION ALL
SELECT 'comment_unknown_ticket', count(*), count(*) FILTER (ticket_id NOT IN (FROM known))
FROM ticket_comments
UNION ALL
SELECT 'link_to_self', count(*), count(*) FILTER (from_ticket_id = to_ticket_id) FROM ticket_links
UNION ALL
SELECT 'link_unknown_ticket', count(*),
       count(*) FILTER (from_ticket_id NOT IN (FROM known) OR to_ticket_id NOT IN (FROM known))
FROM ticket_links
UNION ALL
SELECT 'worklog_unknown_ticket', count(*), count(ticket_id) FILTER (ticket_id NOT IN (FROM known))
FROM worklogs
