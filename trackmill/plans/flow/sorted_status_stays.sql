-- The hours of all stays in ascending order, whose percentiles approx_status_dwell estimates.
WITH steps AS (
    SELECT ticket_id, changed_at, change_id, lower(trim(new_value, ' ')) AS status
    FROM ticket_changes
    WHERE field_name = 'status' AND trim(new_value, ' ') <> ''
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id)
), stays AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id) AS left_at FROM steps
)
SELECT board_id, status, list_sort(list((epoch_us(left_at) - epoch_us(changed_at)) / 3.6e9)) AS stays
FROM stays JOIN tickets USING (ticket_id)
WHERE left_at IS NOT NULL
GROUP BY board_id, status
