WITH statuses AS (
    SELECT DISTINCT ticket_id, changed_at, change_id, lower(trim(new_value, ' ')) AS status,
           lower(trim(new_value, ' ')) IN ('done', 'cancelled') AS is_closed
    FROM ticket_changes
    WHERE field_name = 'status' AND trim(new_value, ' ') <> ''
), closings AS (
    SELECT ticket_id, status AS resolution, changed_at AS closed_at,
           epoch_us(min(changed_at) FILTER (NOT is_closed) OVER onward) - epoch_us(changed_at) AS micros_closed
    FROM statuses
    WINDOW history AS (PARTITION BY ticket_id ORDER BY changed_at, change_id),
           onward AS (PARTITION BY ticket_id ORDER BY changed_at, change_id
                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY is_closed AND NOT lag(is_closed, 1, false) OVER history
), watched AS (
    SELECT *, CASE WHEN micros_closed <= 30 * 24 * 3600e6 THEN micros_closed / 3600e6 END AS hours_to_reopen
    FROM closings
    WHERE closed_at + INTERVAL 30 DAY <= TIMESTAMP '2025-01-01'
)
SELECT board_id, date_trunc('month', closed_at)::DATE AS close_month, resolution,
       count(*) AS n_closings,
       count(hours_to_reopen) AS n_reopened,
       count(hours_to_reopen) / count(*) AS reopen_rate,
       avg(hours_to_reopen) AS mean_hours_to_reopen
FROM watched JOIN tickets USING (ticket_id)
GROUP BY ALL
