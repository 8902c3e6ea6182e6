-- after: segment_policy
, sent AS (
    SELECT t.account_id, s.cate AS sent FROM tr t JOIN scores2 s ON s.account_id = t.account_id AND s.offer_id = t.offer_id
    WHERE t.W = 1
), best_any AS (SELECT account_id, max(cate) AS best FROM scores2 GROUP BY account_id)
SELECT CAST(count(*) AS BIGINT) AS n_rows, avg(sent) AS mean_sent, avg(best) AS mean_best, avg(best - sent) AS mean_gap,
       avg(CASE WHEN abs(best - sent) <= 1e-6 + 1e-5 * abs(sent) THEN 1.0 ELSE 0.0 END) AS share_optimal,
       avg(greatest(best, 0.0)) AS mean_best_positive
FROM sent JOIN best_any USING (account_id)
