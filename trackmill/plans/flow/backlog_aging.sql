WITH latest AS (
    SELECT ticket_id, lower(trim(new_value, ' ')) AS status
    FROM ticket_changes
    WHERE field_name = 'status' AND trim(new_value, ' ') <> ''
      AND changed_at < TIMESTAMP '2024-10-01' AND received_at < TIMESTAMP '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1
), aged AS (
    SELECT ticket_id, board_id, created_at, coalesce(status, 'open') AS status,
           (epoch_us(TIMESTAMP '2024-10-01') - epoch_us(created_at)) // 86400000000 AS age
    FROM tickets LEFT JOIN latest USING (ticket_id)
    WHERE created_at < TIMESTAMP '2024-10-01'
)
SELECT board_id, status,
       count(*) FILTER (age < 7) AS n_under_7,
       count(*) FILTER (age BETWEEN 7 AND 29) AS n_7_to_29,
       count(*) FILTER (age BETWEEN 30 AND 89) AS n_30_to_89,
       count(*) FILTER (age >= 90) AS n_90_plus,
       first(ticket_id ORDER BY created_at, ticket_id) AS oldest_ticket_id
FROM aged
WHERE status NOT IN ('done', 'cancelled')
GROUP BY board_id, status
