WITH silences AS (
    SELECT change_id, ticket_id,
           last_value(CASE field_name WHEN 'status' THEN nullif(lower(trim(new_value, ' ')), '') END
                      IGNORE NULLS) OVER edits AS status,
           changed_at AS silent_since,
           lead(changed_at) OVER edits AS resumed_at
    FROM (SELECT DISTINCT * FROM ticket_changes)
    WINDOW edits AS (PARTITION BY ticket_id ORDER BY changed_at, change_id)
)
SELECT * FROM silences
WHERE status IN ('in_progress', 'blocked', 'in_review')
  AND coalesce(resumed_at, (SELECT max(received_at) FROM ticket_changes)) > silent_since + INTERVAL 168 HOUR
