-- after: campaign_panel
-- Bounds come from a bootstrap; this statement fixes everything else and leaves them NULL.
, c AS (SELECT avg(y_net_h7) AS mean_control FROM pool WHERE W = 0),
t AS (
    SELECT offer_type, CAST(count(*) AS BIGINT) AS n_treated, avg(y_net_h7) AS mean_treated
    FROM pool WHERE W = 1 GROUP BY offer_type
)
SELECT t.offer_type, t.n_treated, t.mean_treated, c.mean_control, t.mean_treated - c.mean_control AS ate,
       CAST(rank() OVER (ORDER BY t.mean_treated - c.mean_control DESC) AS INTEGER) AS rank
FROM t CROSS JOIN c
