WITH searches(search_text, term) AS (
    VALUES ('export timeout', 'export'), ('export timeout', 'timeout'),
           ('login error', 'login'), ('login error', 'error'),
           ('größe invoice', 'größe'), ('größe invoice', 'invoice')
), texts AS (
    SELECT ticket_id, title AS content, 3 AS weight FROM tickets
    UNION ALL SELECT ticket_id, description, 1 FROM tickets
    UNION ALL SELECT ticket_id, body, 1 FROM (SELECT DISTINCT * FROM ticket_comments)
), words AS (
    SELECT ticket_id, weight, unnest(regexp_extract_all(content, '[\p{L}\p{Nd}]+')) AS word FROM texts
), matches AS (
    SELECT search_text, ticket_id, sum(weight)::BIGINT AS score
    FROM words JOIN searches ON lower(word) = term
    GROUP BY search_text, ticket_id
    HAVING count(DISTINCT term) = 2
)
SELECT search_text, board_id,
       row_number() OVER (
           PARTITION BY search_text, board_id ORDER BY score DESC, created_at DESC, ticket_id
       )::INT AS hit_rank,
       ticket_id, score
FROM matches JOIN tickets USING (ticket_id)
QUALIFY hit_rank <= 10
