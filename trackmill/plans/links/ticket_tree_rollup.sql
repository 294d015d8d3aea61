WITH RECURSIVE rooted AS (
    SELECT ticket_id, estimate_minutes, [ticket_id] AS lineage
    FROM tickets
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT ticket_id FROM tickets)
    UNION ALL
    SELECT child.ticket_id, child.estimate_minutes, list_append(lineage, child.ticket_id)
    FROM rooted JOIN tickets child ON child.parent_id = rooted.ticket_id
), subtrees AS (
    SELECT ticket_id, count(*) AS n_subtree,
           sum(greatest(coalesce(estimate_minutes, 0), 0))::BIGINT AS subtree_minutes
    FROM (SELECT unnest(lineage) AS ticket_id, estimate_minutes FROM rooted)
    GROUP BY ticket_id
)
SELECT ticket_id, lineage IS NULL AS looped, lineage[1] AS root_id, (len(lineage) - 1)::INT AS depth,
       n_subtree, subtree_minutes
FROM tickets LEFT JOIN rooted USING (ticket_id) LEFT JOIN subtrees USING (ticket_id)
