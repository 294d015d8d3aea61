WITH records AS (
    SELECT 'ticket' AS record_type, ticket_id AS record_id, reporter_id AS account, title, description AS text,
           false AS is_assignment
    FROM tickets
    UNION SELECT 'comment', comment_id, author_id, NULL, body, false FROM ticket_comments
    UNION SELECT 'change', change_id, actor_id, NULL, new_value, field_name = 'assignee' FROM ticket_changes
), logins AS (
    SELECT login, left(sha256('demo-secret:' || min(member_id)), 32) AS alias FROM members GROUP BY login
), texts AS (
    SELECT text, row_number() OVER (ORDER BY text) AS text_id, regexp_extract_all(text, '\w+|\W+') AS pieces
    FROM (SELECT text FROM records UNION SELECT title FROM records)
), pieces AS (
    SELECT *, lag(piece) OVER (PARTITION BY text_id ORDER BY place) AS previous
    FROM (SELECT text_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM texts)
), rewritten AS (
    SELECT text_id, string_agg(coalesce(alias, if(previous LIKE '%@', '?', piece)), '' ORDER BY place) AS released
    FROM pieces LEFT JOIN logins ON login = if(regexp_matches(piece, '\w'), lower(piece), NULL)
    GROUP BY text_id
), scrubbed AS (
    SELECT text, coalesce(released, text) AS released FROM texts LEFT JOIN rewritten USING (text_id)
)
SELECT record_type, record_id, left(sha256('demo-secret:' || account), 32) AS account_alias,
       of_title.released AS released_title,
       CASE WHEN NOT is_assignment THEN of_text.released
            WHEN trim(records.text, ' ') <> '' THEN coalesce(alias, '?') END AS released_text
FROM records
LEFT JOIN scrubbed of_title ON of_title.text = title
LEFT JOIN scrubbed of_text ON of_text.text = records.text
LEFT JOIN logins ON login = lower(trim(records.text, ' '))
