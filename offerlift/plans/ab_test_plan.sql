-- after: sent_and_unsent
, types AS (SELECT DISTINCT offer_type FROM cat UNION SELECT 'all')
, control AS (SELECT avg(y) AS m, stddev_samp(y) AS sd FROM unsent WHERE n_active_offers = 0)
, treated AS (
    SELECT t.offer_type, avg(p.y) AS m, stddev_samp(p.y) AS sd
    FROM types t JOIN sent p ON p.n_active_offers = 0 AND t.offer_type IN (p.offer_type, 'all')
    GROUP BY t.offer_type
), plan AS (
    SELECT s.offer_type, h AS holdout_share, s.m - u.m AS effect, s.sd AS sd_sent, u.sd AS sd_unsent,
           s.sd ^ 2 / (1 - h) + u.sd ^ 2 / h AS v, (SELECT count(*) FROM profiles) AS n_profiles
    FROM treated s, control u, (SELECT unnest([0.05, 0.1, 0.25, 0.5]::DOUBLE[]) AS h)
)
SELECT offer_type, holdout_share, effect, sd_sent, sd_unsent, CAST(ceil(2.801585 ^ 2 * v / effect ^ 2) AS BIGINT) AS n_needed, n_profiles,
       2.801585 * sqrt(v / n_profiles) AS detectable, ceil(2.801585 ^ 2 * v / effect ^ 2) <= n_profiles AS enough
FROM plan
