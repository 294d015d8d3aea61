WITH finished AS (
    SELECT board_id, date_trunc('month', min(changed_at))::DATE AS finish_month,
           (epoch_us(min(changed_at)) - epoch_us(created_at)) / 3.6e9 AS lead_hours
    FROM tickets JOIN ticket_changes USING (ticket_id)
    WHERE field_name = 'status' AND lower(trim(new_value, ' ')) = 'done' AND changed_at >= created_at
    GROUP BY ticket_id, board_id, created_at
), monthly AS (
    SELECT board_id, finish_month, count(*) AS n_finished, avg(lead_hours) AS mean_hours,
           quantile_cont(lead_hours, 0.5) AS p50_hours, quantile_cont(lead_hours, 0.9) AS p90_hours
    FROM finished
    GROUP BY board_id, finish_month
)
SELECT this.*, coalesce(previous.n_finished, 0) AS n_finished_before
FROM monthly this
LEFT JOIN monthly previous
  ON previous.board_id = this.board_id AND previous.finish_month + INTERVAL 1 MONTH = this.finish_month
