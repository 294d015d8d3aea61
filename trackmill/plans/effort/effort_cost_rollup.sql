WITH newest AS (
    SELECT * FROM worklogs QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY revision DESC) = 1
), entries AS (
    SELECT * FROM newest WHERE NOT is_deleted AND started_at IS NOT NULL AND spent_minutes BETWEEN 1 AND 1440
), priced AS (
    SELECT ticket_id, spent_minutes, round(spent_minutes * hourly_cents / 60)::BIGINT AS cents
    FROM entries e
    LEFT JOIN member_rates r ON r.member_id = e.member_id AND valid_from <= started_at::DATE
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY valid_from DESC, rate_id DESC) = 1
)
SELECT CASE grouping(department, board_id) WHEN 0 THEN 'board' WHEN 1 THEN 'department' ELSE 'total' END
           AS grain,
       department, board_id,
       count(*) AS n_entries,
       coalesce(sum(spent_minutes), 0)::BIGINT AS total_minutes,
       coalesce(sum(spent_minutes) FILTER (cents IS NULL), 0)::BIGINT AS unpriced_minutes,
       coalesce(sum(cents), 0)::BIGINT AS cost_cents
FROM priced JOIN tickets USING (ticket_id) JOIN boards USING (board_id)
GROUP BY ROLLUP (department, board_id)
