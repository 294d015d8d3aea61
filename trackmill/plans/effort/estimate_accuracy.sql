WITH newest AS (
    SELECT * FROM worklogs QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY revision DESC) = 1
), logged AS (
    SELECT ticket_id, sum(spent_minutes) AS spent
    FROM newest
    WHERE NOT is_deleted AND started_at IS NOT NULL AND spent_minutes BETWEEN 1 AND 1440
    GROUP BY ticket_id
)
SELECT board_id,
       CASE WHEN estimate_minutes <= 60 THEN 'small' WHEN estimate_minutes <= 480 THEN 'medium' ELSE 'large' END
           AS size_band,
       count(*) AS n_tickets,
       sum(estimate_minutes)::BIGINT AS estimated_minutes,
       sum(spent)::BIGINT AS logged_minutes,
       quantile_cont(spent / estimate_minutes, 0.1) AS p10_ratio,
       quantile_cont(spent / estimate_minutes, 0.5) AS p50_ratio,
       quantile_cont(spent / estimate_minutes, 0.9) AS p90_ratio
FROM tickets t JOIN logged USING (ticket_id)
WHERE estimate_minutes > 0 AND EXISTS (
    SELECT 1 FROM ticket_changes c
    WHERE c.ticket_id = t.ticket_id AND field_name = 'status' AND lower(trim(new_value, ' ')) = 'done'
      AND changed_at >= created_at
)
GROUP BY board_id, size_band
