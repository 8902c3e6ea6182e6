-- after: campaign_panel
, m AS (
    SELECT avg(y_net_h7) FILTER (WHERE W = 1) - avg(y_net_h7) FILTER (WHERE W = 0) AS ate_mix,
           avg(y_net_h7) FILTER (WHERE W = 1 AND offer_type = 'discount') - avg(y_net_h7) FILTER (WHERE W = 0) AS ate_type
    FROM pool
)
SELECT 'discount' AS to_type, ate_mix, ate_type, CASE WHEN ate_mix <> 0 THEN ate_type / ate_mix - 1 END AS gain FROM m
