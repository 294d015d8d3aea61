WITH closes AS (
    SELECT posting_month, lead(posting_month) OVER (ORDER BY posting_month) AS next_month
    FROM (SELECT DISTINCT date_trunc('month', recorded_at)::DATE AS posting_month FROM worklogs)
), states AS (
    SELECT * FROM closes JOIN worklogs ON recorded_at < posting_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY posting_month, entry_id ORDER BY revision DESC) = 1
), booked AS (
    SELECT posting_month, next_month, entry_id, board_id, date_trunc('month', started_at)::DATE AS work_month,
           spent_minutes AS minutes
    FROM states LEFT JOIN tickets USING (ticket_id)
    WHERE NOT is_deleted AND started_at IS NOT NULL AND spent_minutes BETWEEN 1 AND 1440
), movements AS (
    SELECT posting_month, entry_id, board_id, work_month, sum(minutes) AS moved, sum(greatest(minutes, 0)) AS held
    FROM (
        SELECT posting_month, entry_id, board_id, work_month, minutes FROM booked
        UNION ALL
        SELECT next_month, entry_id, board_id, work_month, -minutes FROM booked WHERE next_month IS NOT NULL
    )
    GROUP BY ALL
)
SELECT posting_month, board_id, work_month, sum(greatest(moved, 0))::BIGINT AS added_minutes,
       sum(greatest(-moved, 0))::BIGINT AS reversed_minutes, sum(held)::BIGINT AS balance_minutes
FROM movements
GROUP BY ALL
HAVING bool_or(moved <> 0)
