-- after: segment_policy
, u AS (SELECT avg(y_net_h7) FILTER (WHERE W = 1) - avg(y_net_h7) FILTER (WHERE W = 0) AS u FROM tr),
f AS (SELECT avg(CASE WHEN send THEN 1.0 ELSE 0.0 END) AS f FROM policy),
g AS (
    SELECT (avg(y_net_h7) FILTER (WHERE W = 1 AND offer_type = 'discount') - avg(y_net_h7) FILTER (WHERE W = 0))
           / (avg(y_net_h7) FILTER (WHERE W = 1) - avg(y_net_h7) FILTER (WHERE W = 0)) - 1 AS g
    FROM pool
), sent AS (
    SELECT t.account_id, s.cate AS sent FROM tr t JOIN scores2 s ON s.account_id = t.account_id AND s.offer_id = t.offer_id
    WHERE t.W = 1
), best_any AS (SELECT account_id, max(cate) AS best FROM scores2 GROUP BY account_id),
sb AS (SELECT avg(sent) AS s, avg(greatest(best, 0.0)) AS b FROM sent JOIN best_any USING (account_id))
SELECT u, f, g, 1e6 * u AS value_send_all, 1e6 * u * (1 + g) AS value_mix_only, 1e6 * f * u * (1 + g) AS value_floor,
       1e6 * f * u * b / greatest(s, 1e-9) AS value_ceiling
FROM u, f, g, sb
