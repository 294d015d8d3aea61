WITH edits AS (
    SELECT ticket_id, list(TRY_CAST(trim(new_value, ' ') AS DATE) ORDER BY changed_at, change_id) AS later_dates
    FROM ticket_changes
    WHERE field_name = 'due_date' AND regexp_full_match(new_value, ' *\d{4}-\d{2}-\d{2} *')
      AND trim(new_value, ' ') >= '0001'
    GROUP BY ticket_id
), finishes AS (
    SELECT ticket_id, min(changed_at)::DATE AS finished_on
    FROM ticket_changes JOIN tickets USING (ticket_id)
    WHERE field_name = 'status' AND lower(trim(new_value, ' ')) = 'done' AND changed_at >= created_at
    GROUP BY ticket_id
), promised AS (
    SELECT board_id, finished_on, [due FOR due IN list_concat([due_date], later_dates) IF due IS NOT NULL] AS dates
    FROM tickets LEFT JOIN edits USING (ticket_id) LEFT JOIN finishes USING (ticket_id)
), moved AS (
    SELECT *, len([i FOR i IN range(1, len(dates)) IF dates[i + 1] > dates[i]]) AS n_later
    FROM promised
    WHERE len(dates) > 0
)
SELECT board_id, count(*) AS n_tickets,
       count(*) FILTER (n_later > 0) AS n_postponed,
       sum(n_later)::BIGINT AS n_postponements,
       avg(dates[-1] - dates[1]) AS mean_days_slipped,
       count(finished_on) AS n_finished,
       count(*) FILTER (finished_on <= dates[1]) AS n_met_first_date,
       count(*) FILTER (finished_on <= dates[-1]) AS n_met_last_date
FROM moved
GROUP BY board_id
