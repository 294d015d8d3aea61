SELECT board_id, date_trunc('hour', changed_at) AS hour_start,
       count(*) AS n_changes,
       count(*) FILTER (field_name = 'status' AND lower(trim(new_value, ' ')) = 'done') AS n_done,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM ticket_changes) LEFT JOIN tickets USING (ticket_id)
GROUP BY board_id, hour_start
