-- after: segment_policy
, treated AS (
    SELECT t.offer_type, t.account_id, t.wave, t.y_net_h7 AS y, s.cate AS score, true AS is_t
    FROM tr t LEFT JOIN scores2 s ON s.account_id = t.account_id AND s.offer_id = t.offer_id
    WHERE t.W = 1
), type_mean AS (
    SELECT account_id, offer_type, avg(cate) AS m FROM scores2 GROUP BY ALL
), controls AS (
    SELECT tm.offer_type, t.account_id, t.wave, t.y_net_h7 AS y, tm.m AS score, false AS is_t
    FROM tr t JOIN type_mean tm USING (account_id)
    WHERE t.W = 0 AND tm.offer_type IN (SELECT offer_type FROM treated)
), allr AS (
    SELECT * FROM treated UNION ALL SELECT * FROM controls
), run AS (
    SELECT offer_type, row_number() OVER w AS k,
           sum(CASE WHEN is_t THEN y ELSE 0 END) OVER w AS yt, sum(CAST(is_t AS INTEGER)) OVER w AS nt,
           sum(CASE WHEN NOT is_t THEN y ELSE 0 END) OVER w AS yc, sum(CAST(NOT is_t AS INTEGER)) OVER w AS nc,
           count(*) OVER (PARTITION BY offer_type) AS n
    FROM allr
    WINDOW w AS (PARTITION BY offer_type ORDER BY score DESC NULLS LAST, account_id, wave
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT offer_type, CAST(k AS BIGINT) AS k, k / n AS x,
       CASE WHEN nc = 0 THEN 0.0 ELSE yt - yc * CAST(nt AS DOUBLE) / nc END AS qini
FROM run
UNION ALL
SELECT DISTINCT offer_type, CAST(0 AS BIGINT), 0.0, 0.0 FROM allr
