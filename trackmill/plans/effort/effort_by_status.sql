WITH newest AS (
    SELECT * FROM worklogs QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY revision DESC) = 1
), entries AS (
    SELECT * FROM newest WHERE NOT is_deleted AND started_at IS NOT NULL AND spent_minutes BETWEEN 1 AND 1440
), attributed AS (
    SELECT board_id, member_id, spent_minutes, coalesce(lower(trim(new_value, ' ')), 'open') AS status
    FROM entries e
    JOIN tickets t ON t.ticket_id = e.ticket_id
    LEFT JOIN (SELECT * FROM ticket_changes WHERE field_name = 'status' AND trim(new_value, ' ') <> '') c
      ON c.ticket_id = e.ticket_id AND changed_at <= started_at
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC, change_id DESC) = 1
), totals AS (
    SELECT board_id, status, count(*) AS n_entries, count(DISTINCT member_id) AS n_members,
           sum(spent_minutes)::BIGINT AS total_minutes
    FROM attributed
    GROUP BY board_id, status
)
SELECT *, total_minutes / sum(total_minutes) OVER (PARTITION BY board_id) AS board_share FROM totals
