WITH lives AS (
    SELECT nullif(lower(trim(priority, ' ')), '') AS priority, min(changed_at) IS NOT NULL AS closed,
           ((epoch_us(coalesce(min(changed_at), TIMESTAMP '2025-01-01')) - epoch_us(created_at))
               // 86400000000)::INT AS age_days
    FROM tickets t
    LEFT JOIN ticket_changes c
      ON c.ticket_id = t.ticket_id AND field_name = 'status' AND lower(trim(new_value, ' ')) IN ('done', 'cancelled')
     AND changed_at >= created_at AND changed_at < TIMESTAMP '2025-01-01'
    WHERE created_at < TIMESTAMP '2025-01-01'
    GROUP BY t.ticket_id, t.priority, created_at
), steps AS (
    SELECT step.priority, step.age_days, count(*) AS n_at_risk,
           count(*) FILTER (closed AND lives.age_days = step.age_days) AS n_closed
    FROM (SELECT DISTINCT priority, age_days FROM lives WHERE closed) step
    JOIN lives ON lives.priority IS NOT DISTINCT FROM step.priority AND lives.age_days >= step.age_days
    GROUP BY step.priority, step.age_days
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (PARTITION BY priority ORDER BY age_days) AS open_share FROM steps
