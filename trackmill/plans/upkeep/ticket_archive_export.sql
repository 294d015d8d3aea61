WITH latest AS (
    SELECT ticket_id, changed_at AS closed_at, lower(trim(new_value, ' ')) AS status
    FROM ticket_changes
    WHERE field_name = 'status' AND trim(new_value, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1
), threads AS (
    SELECT ticket_id, count(*) AS n_comments,
           last(comment_id ORDER BY posted_at, comment_id) AS last_comment_id,
           sum(length(body)) AS comment_chars
    FROM (SELECT DISTINCT * FROM ticket_comments)
    GROUP BY ticket_id
)
SELECT ticket_id, ticket_key, closed_at, description, origin.channel AS channel,
       coalesce(n_comments, 0) AS n_comments, last_comment_id,
       coalesce(comment_chars, 0)::BIGINT AS comment_chars
FROM tickets JOIN latest USING (ticket_id) LEFT JOIN threads USING (ticket_id)
WHERE status IN ('done', 'cancelled') AND closed_at < TIMESTAMP '2024-10-01'
