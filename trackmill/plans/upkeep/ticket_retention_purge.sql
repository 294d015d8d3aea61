WITH RECURSIVE latest AS (
    SELECT ticket_id, changed_at, lower(trim(new_value, ' ')) AS status
    FROM ticket_changes WHERE field_name = 'status' AND trim(new_value, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1
), expired AS (
    SELECT ticket_id FROM tickets JOIN latest USING (ticket_id)
    WHERE status IN ('done', 'cancelled') AND changed_at < '2024-07-01'
), needs AS (
    SELECT ticket_id, parent_id AS needed FROM tickets
    UNION SELECT from_ticket_id, to_ticket_id FROM ticket_links WHERE link_type = 'duplicates'
), kept AS (
    SELECT ticket_id FROM tickets ANTI JOIN expired USING (ticket_id)
    UNION SELECT needed FROM kept JOIN needs USING (ticket_id) WHERE needed IN (SELECT ticket_id FROM tickets)
), revisions AS (
    SELECT arg_max(ticket_id, revision) OVER (PARTITION BY entry_id) AS owner FROM worklogs
), fates AS (
    SELECT ticket_id AS id, ticket_id NOT IN (FROM kept) AS purged FROM expired
)
SELECT id AS ticket_id, purged,
       (SELECT count(*) FROM ticket_changes WHERE purged AND ticket_id = id) AS n_changes,
       (SELECT count(*) FROM ticket_comments WHERE purged AND ticket_id = id) AS n_comments,
       (SELECT count(*) FROM ticket_links WHERE purged AND id IN (from_ticket_id, to_ticket_id)) AS n_links,
       (SELECT count(*) FROM revisions WHERE purged AND owner = id) AS n_worklogs
FROM fates
