WITH responses AS (
    SELECT ticket_id, min(posted_at) AS responded_at
    FROM ticket_comments JOIN tickets USING (ticket_id) JOIN members ON member_id = author_id
    WHERE NOT is_bot AND author_id IS DISTINCT FROM reporter_id AND posted_at >= created_at
    GROUP BY ticket_id
), waits AS (
    SELECT ticket_id, responded_at, holidays, response_target_minutes,
           created_at + to_minutes(coalesce(utc_offset_minutes, 0)) AS local_start,
           coalesce(responded_at, TIMESTAMP '2025-01-01')
               + to_minutes(coalesce(utc_offset_minutes, 0)) AS local_end
    FROM tickets LEFT JOIN responses USING (ticket_id) LEFT JOIN boards USING (board_id)
), waiting_days AS (
    SELECT *, unnest(generate_series(local_start::DATE::TIMESTAMP, local_end, INTERVAL 1 DAY)) AS midnight
    FROM waits
), worked AS (
    SELECT ticket_id,
           sum(greatest(0, epoch_us(least(local_end, midnight + INTERVAL 17 HOUR))
                         - epoch_us(greatest(local_start, midnight + INTERVAL 9 HOUR)))) AS micros
    FROM waiting_days
    WHERE isodow(midnight) <= 5 AND NOT coalesce(list_contains(holidays, midnight::DATE), false)
    GROUP BY ticket_id
)
SELECT ticket_id, responded_at,
       (coalesce(micros, 0) // 60000000)::BIGINT AS business_minutes,
       business_minutes > response_target_minutes AS breached
FROM waits LEFT JOIN worked USING (ticket_id)
