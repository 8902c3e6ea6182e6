-- after: sent_and_unsent
, treated AS (SELECT n_active_offers, wave, count(*) AS s, avg(y) AS ys FROM sent GROUP BY ALL
), held_back AS (SELECT n_active_offers, wave, count(*) AS u, avg(y) AS yu FROM unsent GROUP BY ALL
), both_sides AS (SELECT * FROM treated JOIN held_back USING (n_active_offers, wave))
SELECT k.n_active_offers, CAST(COALESCE(sum(s), 0) AS BIGINT) AS n_sent, CAST(COALESCE(sum(u), 0) AS BIGINT) AS n_unsent,
       sum(s * ys) / sum(s) AS mean_sent, sum(s * yu) / sum(s) AS mean_unsent, sum(s * (ys - yu)) / sum(s) AS effect
FROM (SELECT DISTINCT n_active_offers FROM treated) k LEFT JOIN both_sides USING (n_active_offers)
GROUP BY k.n_active_offers
