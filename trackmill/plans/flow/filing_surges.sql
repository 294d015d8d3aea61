WITH daily AS (
    SELECT board_id, created_at::DATE AS filing_date, count(*) AS n_tickets FROM tickets GROUP BY ALL
), history AS (
    SELECT *,
           (filing_date - min(filing_date) OVER (PARTITION BY board_id)) // 7 AS age_weeks,
           (SELECT coalesce(sum(past.n_tickets), 0) FROM daily past
            WHERE past.board_id = daily.board_id
              AND daily.filing_date - past.filing_date IN (7, 14, 21, 28, 35, 42, 49, 56)) AS n_earlier
    FROM daily
), scored AS (
    SELECT board_id, filing_date, n_tickets,
           CASE WHEN age_weeks >= 4 THEN n_earlier / least(age_weeks, 8) END AS expected_tickets,
           2 * (sqrt(n_tickets + 3 / 8) - sqrt(expected_tickets + 3 / 8)) AS surge_score
    FROM history
)
SELECT *, coalesce(surge_score >= 3, false) AS is_surge FROM scored
