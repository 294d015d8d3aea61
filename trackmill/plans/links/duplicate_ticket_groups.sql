WITH RECURSIVE marked AS (
    SELECT from_ticket_id AS one, to_ticket_id AS other
    FROM ticket_links
    WHERE link_type = 'duplicates' AND from_ticket_id <> to_ticket_id
      AND from_ticket_id IN (SELECT ticket_id FROM tickets) AND to_ticket_id IN (SELECT ticket_id FROM tickets)
), neighbours AS (
    (SELECT one, other FROM marked) UNION (SELECT other, one FROM marked)
), connected AS (
    SELECT one, other FROM neighbours
    UNION
    SELECT connected.one, neighbours.other FROM connected JOIN neighbours ON neighbours.one = connected.other
)
SELECT one AS ticket_id, first(other ORDER BY created_at, other) AS original_id,
       count(*) AS group_size, count(DISTINCT board_id) AS n_boards
FROM connected JOIN tickets ON tickets.ticket_id = other
GROUP BY one
