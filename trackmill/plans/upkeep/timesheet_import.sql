WITH split AS (
    SELECT line_id,
           regexp_full_match(raw_line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){4}') AS well_formed,
           [trim(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, ' ')
            FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS fields
    FROM timesheet_lines
    WHERE trim(raw_line, ' ') <> '' AND raw_line <> 'login,ticket_key,work_date,hours,note'
), typed AS (
    SELECT line_id, well_formed,
           (SELECT min(member_id) FROM members WHERE login = lower(fields[1])) AS member_id,
           (SELECT min(ticket_id) FROM tickets WHERE ticket_key = upper(fields[2])) AS ticket_id,
           CASE WHEN regexp_full_match(fields[3], '\d{4}-\d{2}-\d{2}') AND fields[3] >= '0001'
                THEN TRY_CAST(fields[3] AS DATE) END AS work_date,
           CASE WHEN regexp_full_match(fields[4], '\d+(\.\d{1,2})?')
                THEN TRY_CAST(fields[4] AS DOUBLE) END AS booked_hours
    FROM split
), checked AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                   WHEN work_date IS NULL THEN 'bad_date'
                   WHEN booked_hours IS NULL OR booked_hours = 0 OR booked_hours > 24 THEN 'bad_hours'
                   WHEN member_id IS NULL THEN 'unknown_member'
                   WHEN ticket_id IS NULL THEN 'unknown_ticket' END AS problem
    FROM typed
), verdicts AS (
    SELECT *, CASE WHEN problem IS NOT NULL THEN problem
                   WHEN line_id < max(line_id) OVER (PARTITION BY problem, member_id, ticket_id, work_date)
                       THEN 'superseded'
                   ELSE 'accepted' END AS verdict
    FROM checked
)
SELECT line_id, verdict,
       CASE verdict WHEN 'accepted' THEN member_id END AS member_id,
       CASE verdict WHEN 'accepted' THEN ticket_id END AS ticket_id,
       CASE verdict WHEN 'accepted' THEN work_date END AS work_date,
       CASE verdict WHEN 'accepted' THEN round(booked_hours * 60)::INT END AS spent_minutes
FROM verdicts
