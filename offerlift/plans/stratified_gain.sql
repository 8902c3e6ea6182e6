-- after: campaign_panel
, q AS (
    SELECT quantile_cont(spend_pre, 0.25) AS q1, quantile_cont(spend_pre, 0.5) AS q2, quantile_cont(spend_pre, 0.75) AS q3
    FROM pool WHERE spend_pre > 0
), s AS (
    SELECT p.*, CAST(CASE WHEN spend_pre = 0 THEN 0 WHEN spend_pre <= q1 THEN 1 WHEN spend_pre <= q2 THEN 2
                     WHEN spend_pre <= q3 THEN 3 ELSE 4 END AS INTEGER) AS stratum
    FROM pool p CROSS JOIN q
), per AS (
    SELECT stratum,
           CAST(count(*) FILTER (WHERE W = 1) AS BIGINT) AS n_treated,
           CAST(count(*) FILTER (WHERE W = 1 AND offer_type = 'discount') AS BIGINT) AS n_type,
           CAST(count(*) FILTER (WHERE W = 0) AS BIGINT) AS n_control,
           avg(y_net_h7) FILTER (WHERE W = 1) - avg(y_net_h7) FILTER (WHERE W = 0) AS ate_mix,
           avg(y_net_h7) FILTER (WHERE W = 1 AND offer_type = 'discount') - avg(y_net_h7) FILTER (WHERE W = 0) AS ate_type
    FROM s GROUP BY stratum
), per2 AS (SELECT *, ate_type - ate_mix AS diff FROM per)
SELECT per2.*,
       CAST((SELECT count(*) FROM per2 x WHERE x.diff > 0) AS BIGINT) AS n_positive,
       (SELECT sum(n_treated * diff) / sum(n_treated) FROM per2 x WHERE x.diff IS NOT NULL) AS weighted_diff
FROM per2
