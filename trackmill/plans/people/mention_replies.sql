-- An '@' right after a word character is blanked out first, because this regex dialect has no lookbehind.
WITH addressed AS (
    SELECT comment_id, ticket_id, author_id, posted_at,
           unnest(regexp_extract_all(regexp_replace(body, '\b@', ' ', 'g'), '@(\w+)', 1)) AS handle
    FROM ticket_comments
), mentions AS (
    SELECT DISTINCT comment_id, ticket_id, posted_at, member_id
    FROM addressed JOIN members ON login = lower(handle)
    WHERE author_id IS DISTINCT FROM member_id
), outcomes AS (
    SELECT *, EXISTS (
        SELECT 1 FROM ticket_comments reply
        WHERE reply.ticket_id = m.ticket_id AND reply.author_id = m.member_id
          AND reply.posted_at > m.posted_at AND reply.posted_at <= m.posted_at + INTERVAL 48 HOUR
    ) AS answered
    FROM mentions m
)
SELECT member_id, count(*) AS n_mentions, count(DISTINCT ticket_id) AS n_tickets,
       count(*) FILTER (answered) AS n_answered
FROM outcomes
GROUP BY member_id
