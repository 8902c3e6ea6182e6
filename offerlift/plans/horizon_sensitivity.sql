-- after: campaign_panel
, long AS (
    SELECT W, offer_type, h.horizon,
           CASE h.horizon WHEN 3 THEN spend_h3 WHEN 4 THEN spend_h4 WHEN 5 THEN spend_h5
                          WHEN 7 THEN spend_h7 ELSE spend_h10 END - reward_paid AS y
    FROM pool CROSS JOIN (VALUES (3), (4), (5), (7), (10)) h(horizon)
), arms AS (
    SELECT horizon, avg(y) FILTER (WHERE W = 0) AS mean_control, avg(y) FILTER (WHERE W = 1) AS mean_treated
    FROM long GROUP BY horizon
), types AS (
    SELECT l.horizon, l.offer_type, avg(l.y) - a.mean_control AS ate_type
    FROM long l JOIN arms a USING (horizon) WHERE l.W = 1 GROUP BY l.horizon, l.offer_type, a.mean_control
)
SELECT CAST(a.horizon AS INTEGER) AS horizon, a.mean_control, a.mean_treated, a.mean_treated - a.mean_control AS ate,
       CASE WHEN a.mean_control <> 0 THEN 100.0 * (a.mean_treated - a.mean_control) / a.mean_control END AS lift_pct,
       (SELECT string_agg(t.offer_type, ' > ' ORDER BY t.ate_type DESC, t.offer_type) FROM types t WHERE t.horizon = a.horizon) AS type_ranking
FROM arms a
