WITH states AS (
    SELECT last_value(CASE field_name WHEN 'assignee' THEN coalesce(lower(trim(new_value, ' ')), '') END
                      IGNORE NULLS) OVER edits AS login,
           last_value(CASE field_name WHEN 'status' THEN nullif(lower(trim(new_value, ' ')), '') END
                      IGNORE NULLS) OVER edits AS status,
           changed_at AS held_from,
           lead(changed_at, 1, TIMESTAMP '2025-01-01') OVER edits AS held_to
    FROM ticket_changes
    WHERE changed_at < TIMESTAMP '2025-01-01' AND field_name IN ('assignee', 'status')
    WINDOW edits AS (PARTITION BY ticket_id ORDER BY changed_at, change_id)
), holdings AS (
    SELECT * FROM states WHERE login <> '' AND status IN ('in_progress', 'blocked', 'in_review')
), stretches AS (
    SELECT login, moment, lead(moment) OVER (PARTITION BY login ORDER BY moment) AS next_moment
    FROM (SELECT DISTINCT login, unnest([held_from, held_to]) AS moment FROM holdings)
), loads AS (
    SELECT s.login, moment, (epoch_us(next_moment) - epoch_us(moment)) / 3.6e9 AS duration, count(*) AS held
    FROM stretches s JOIN holdings h ON h.login = s.login AND held_from <= moment AND moment < held_to
    GROUP BY s.login, moment, next_moment
)
SELECT login, max(held) AS peak_tickets, first(moment ORDER BY held DESC, moment) AS first_peak_at,
       sum(duration) AS busy_hours, coalesce(sum(duration) FILTER (held > 3), 0) AS overloaded_hours
FROM loads
GROUP BY login
