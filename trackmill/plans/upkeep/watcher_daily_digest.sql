WITH involved(ticket_id, member_id, moment) AS (
    SELECT ticket_id, reporter_id, created_at FROM tickets
    UNION ALL
    SELECT ticket_id, author_id, posted_at FROM ticket_comments
    UNION ALL
    SELECT ticket_id, member_id, changed_at FROM ticket_changes JOIN members ON login = lower(trim(new_value, ' '))
    WHERE field_name = 'assignee' AND login <> ''
), watchers AS (
    SELECT ticket_id, member_id, min(moment) AS since
    FROM involved JOIN members USING (member_id) JOIN tickets USING (ticket_id)
    WHERE NOT is_bot
    GROUP BY ALL
), events(event_id, is_change, ticket_id, doer_id, moment) AS (
    SELECT change_id, true, ticket_id, actor_id, changed_at FROM ticket_changes
    UNION
    SELECT comment_id, false, ticket_id, author_id, posted_at FROM ticket_comments
), lines AS (
    SELECT member_id, moment::DATE AS digest_date, ticket_id, count_if(is_change) AS edits, count(*) AS n_events
    FROM watchers JOIN events USING (ticket_id)
    WHERE moment > since AND doer_id IS DISTINCT FROM member_id
    GROUP BY ALL
)
SELECT member_id, digest_date, sum(edits)::BIGINT AS n_changes, sum(n_events - edits)::BIGINT AS n_comments,
       count(*) AS n_tickets, first(ticket_id ORDER BY n_events DESC, ticket_id) AS top_ticket_id
FROM lines
GROUP BY ALL
