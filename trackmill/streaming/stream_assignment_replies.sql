WITH assignments AS (
    SELECT change_id, ticket_id, min(member_id) AS member_id, changed_at AS assigned_at
    FROM ticket_changes JOIN members ON login = lower(trim(new_value, ' '))
    WHERE field_name = 'assignee' AND login <> ''
    GROUP BY change_id, ticket_id, changed_at
)
SELECT change_id, a.ticket_id, member_id, assigned_at,
       count(DISTINCT comment_id) AS n_replies, min(posted_at) AS first_reply_at
FROM assignments a
LEFT JOIN ticket_comments c
  ON c.ticket_id = a.ticket_id AND author_id = member_id
 AND posted_at BETWEEN assigned_at AND assigned_at + INTERVAL 24 HOUR
GROUP BY change_id, a.ticket_id, member_id, assigned_at
