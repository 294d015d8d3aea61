WITH entries AS (
    SELECT * FROM worklogs QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY revision DESC) = 1
), activities(moment, ticket_id, member_id, edits, posts, minutes) AS (
    SELECT changed_at, ticket_id, actor_id, 1, 0, 0 FROM (SELECT DISTINCT * FROM ticket_changes)
    UNION ALL
    SELECT posted_at, ticket_id, author_id, 0, 1, 0 FROM (SELECT DISTINCT * FROM ticket_comments)
    UNION ALL
    SELECT started_at, ticket_id, member_id, 0, 0, spent_minutes
    FROM entries WHERE NOT is_deleted AND started_at IS NOT NULL AND spent_minutes BETWEEN 1 AND 1440
)
SELECT moment::DATE AS activity_date, ticket_id, member_id, ticket_key, department, login,
       sum(edits)::BIGINT AS n_changes, sum(posts)::BIGINT AS n_comments, sum(minutes)::BIGINT AS logged_minutes
FROM activities LEFT JOIN tickets USING (ticket_id) LEFT JOIN boards USING (board_id) LEFT JOIN members USING (member_id)
GROUP BY ALL
