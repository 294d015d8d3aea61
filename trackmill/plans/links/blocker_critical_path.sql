WITH RECURSIVE durations AS (
    SELECT ticket_id, greatest(coalesce(estimate_minutes, 0), 0)::BIGINT AS duration FROM tickets
), blocks AS (
    SELECT DISTINCT from_ticket_id AS blocker, to_ticket_id AS blocked, duration
    FROM ticket_links JOIN durations ON ticket_id = from_ticket_id
    WHERE link_type = 'blocks' AND from_ticket_id <> to_ticket_id
      AND to_ticket_id IN (SELECT ticket_id FROM tickets)
), reaches AS (
    SELECT blocker, blocked FROM blocks
    UNION
    SELECT reaches.blocker, blocks.blocked FROM reaches JOIN blocks ON blocks.blocker = reaches.blocked
), stuck AS (
    SELECT DISTINCT blocked AS ticket_id
    FROM reaches
    WHERE blocker IN (SELECT blocker FROM reaches WHERE blocker = blocked)
), chains AS (
    SELECT ticket_id, 0 AS n_links, 0::BIGINT AS waited FROM tickets ANTI JOIN stuck USING (ticket_id)
    UNION
    SELECT blocked, n_links + 1, waited + duration
    FROM chains JOIN blocks ON blocker = ticket_id
    WHERE blocked NOT IN (SELECT ticket_id FROM stuck)
)
SELECT ticket_id, max(n_links) IS NULL AS deadlocked, max(n_links) AS chain_length,
       max(waited) AS start_minute, max(waited) + duration AS finish_minute
FROM durations LEFT JOIN chains USING (ticket_id)
GROUP BY ticket_id, duration
