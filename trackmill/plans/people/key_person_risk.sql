WITH newest AS (
    SELECT * FROM worklogs QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY revision DESC) = 1
), logged AS (
    SELECT board_id, member_id, sum(spent_minutes) AS spent
    FROM newest JOIN tickets USING (ticket_id)
    WHERE NOT is_deleted AND member_id IS NOT NULL AND started_at IS NOT NULL AND spent_minutes BETWEEN 1 AND 1440
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER busiest AS place,
           2 * sum(spent) OVER busiest >= sum(spent) OVER (PARTITION BY board_id) AS reaches_half
    FROM logged
    WINDOW busiest AS (PARTITION BY board_id ORDER BY spent DESC, member_id)
)
SELECT board_id,
       count(*) AS n_members,
       sum(spent)::BIGINT AS total_minutes,
       arg_min(member_id, place) AS top_member_id,
       max(spent) / sum(spent) AS top_share,
       min(place) FILTER (reaches_half) AS n_core_members
FROM ranked
GROUP BY board_id
