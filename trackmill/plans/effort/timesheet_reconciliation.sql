WITH split AS (
    SELECT line_id,
           [trim(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, ' ')
            FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS fields
    FROM timesheet_lines
    WHERE regexp_full_match(raw_line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){4}')
), typed AS (
    SELECT line_id,
           (SELECT min(member_id) FROM members WHERE login = lower(fields[1])) AS member_id,
           (SELECT min(ticket_id) FROM tickets WHERE ticket_key = upper(fields[2])) AS ticket_id,
           TRY_CAST(fields[3] AS DATE) AS work_date,
           TRY_CAST(fields[4] AS DOUBLE) AS booked_hours
    FROM split
    WHERE regexp_full_match(fields[3], '\d{4}-\d{2}-\d{2}') AND fields[3] >= '0001'
      AND regexp_full_match(fields[4], '\d+(\.\d{1,2})?')
), booked AS (
    SELECT member_id, ticket_id, work_date, round(arg_max(booked_hours, line_id) * 60)::INT AS in_timesheet
    FROM typed
    WHERE member_id IS NOT NULL AND ticket_id IS NOT NULL AND work_date IS NOT NULL
      AND booked_hours > 0 AND booked_hours <= 24
    GROUP BY ALL
), newest AS (
    SELECT * FROM worklogs QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY revision DESC) = 1
), logged AS (
    SELECT member_id, ticket_id, started_at::DATE AS work_date, sum(spent_minutes) AS in_worklog
    FROM newest
    WHERE NOT is_deleted AND member_id IS NOT NULL AND started_at IS NOT NULL AND spent_minutes BETWEEN 1 AND 1440
    GROUP BY ALL
), daily AS (
    SELECT member_id, work_date,
           coalesce(sum(in_timesheet), 0) AS day_booked,
           coalesce(sum(in_worklog), 0) AS day_logged,
           sum(least(coalesce(in_timesheet, 0), coalesce(in_worklog, 0))) AS day_suspect
    FROM booked FULL JOIN logged USING (member_id, ticket_id, work_date)
    GROUP BY ALL
)
SELECT member_id, date_trunc('month', work_date)::DATE AS work_month,
       sum(day_booked)::BIGINT AS timesheet_minutes,
       sum(day_logged)::BIGINT AS worklog_minutes,
       sum(day_suspect)::BIGINT AS suspect_minutes,
       count(*) FILTER (day_booked + day_logged > 720) AS n_long_days
FROM daily
GROUP BY ALL
