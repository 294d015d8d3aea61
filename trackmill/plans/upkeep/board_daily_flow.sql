WITH day_ends AS (
    SELECT ticket_id, changed_at::DATE AS changed_on, lower(trim(new_value, ' ')) AS status
    FROM ticket_changes
    WHERE field_name = 'status' AND trim(new_value, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY ticket_id, changed_on ORDER BY changed_at DESC, change_id DESC) = 1
), ticket_days AS (
    SELECT ticket_id, board_id,
           unnest(generate_series(
               greatest(created_at::DATE, DATE '2023-12-31')::TIMESTAMP, TIMESTAMP '2024-12-31', INTERVAL 1 DAY
           ))::DATE AS flow_date
    FROM tickets
), statuses AS (
    SELECT t.*, coalesce(d.status, 'open') AS status
    FROM ticket_days t
    ASOF LEFT JOIN day_ends d ON d.ticket_id = t.ticket_id AND t.flow_date >= d.changed_on
), compared AS (
    SELECT *, lag(status) OVER (PARTITION BY ticket_id ORDER BY flow_date) AS day_before FROM statuses
)
SELECT board_id, flow_date, status, count(*) AS n_tickets,
       count(*) FILTER (status IS DISTINCT FROM day_before) AS n_entered
FROM compared
WHERE year(flow_date) = 2024
GROUP BY board_id, flow_date, status
