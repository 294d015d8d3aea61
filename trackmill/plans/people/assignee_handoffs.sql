WITH holders AS (
    SELECT ticket_id, changed_at, change_id, coalesce(lower(trim(new_value, ' ')), '') AS login
    FROM ticket_changes
    WHERE field_name = 'assignee'
    QUALIFY login IS DISTINCT FROM lag(login) OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id)
), handoffs AS (
    SELECT ticket_id, login AS from_login, lead(login) OVER turns AS to_login,
           lead(login, 2) OVER turns AS next_login,
           (epoch_us(lead(changed_at) OVER turns) - epoch_us(changed_at)) / 3.6e9 AS hours_held
    FROM holders
    WINDOW turns AS (PARTITION BY ticket_id ORDER BY changed_at, change_id)
)
SELECT from_login, to_login, count(*) AS n_handoffs, count(DISTINCT ticket_id) AS n_tickets,
       count(*) FILTER (next_login = from_login) AS n_returned, avg(hours_held) AS mean_hours_held
FROM handoffs
WHERE from_login <> '' AND to_login <> ''
GROUP BY from_login, to_login
