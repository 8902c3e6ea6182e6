-- after: segment_policy
, scored AS (
    SELECT t.account_id, t.wave, t.W, t.y_net_h7, p.best_cate FROM tr t JOIN policy p USING (account_id)
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY best_cate DESC NULLS LAST, account_id, wave) AS r, count(*) OVER () AS n
    FROM scored
), banded AS (
    SELECT *, CASE WHEN n <= 1 THEN 1 ELSE greatest(1, CAST(ceil((r - 1) * 5 / (n - 1)) AS INTEGER)) END AS band
    FROM ranked
)
SELECT CAST(band AS INTEGER) AS band, CAST(count(*) FILTER (WHERE W = 1) AS BIGINT) AS n_treated,
       CAST(count(*) FILTER (WHERE W = 0) AS BIGINT) AS n_control, avg(best_cate) AS mean_score,
       avg(y_net_h7) FILTER (WHERE W = 1) - avg(y_net_h7) FILTER (WHERE W = 0) AS uplift
FROM banded GROUP BY band
