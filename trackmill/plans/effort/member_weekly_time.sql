WITH newest AS (
    SELECT * FROM worklogs QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY revision DESC) = 1
), entries AS (
    SELECT * FROM newest WHERE NOT is_deleted AND started_at IS NOT NULL AND spent_minutes BETWEEN 1 AND 1440
), booked AS (
    SELECT member_id, entry_id,
           date_trunc('minute', started_at) + to_minutes(unnest(range(spent_minutes))) AS booked_minute
    FROM entries
    WHERE member_id IS NOT NULL
)
SELECT member_id, date_trunc('week', booked_minute)::DATE AS week_start,
       count(DISTINCT entry_id) AS n_entries,
       count(*) AS logged_minutes,
       count(DISTINCT booked_minute) AS covered_minutes,
       count(*) - count(DISTINCT booked_minute) AS double_minutes
FROM booked
GROUP BY member_id, week_start
