SELECT r_name AS region,
       count(*) AS n_orders,
       sum(CASE WHEN isfinite(o_totalprice) THEN round(o_totalprice * 100)::BIGINT END)::BIGINT AS total_cents
FROM orders
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY r_name
ORDER BY r_name
