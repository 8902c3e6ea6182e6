-- after: campaign_panel
SELECT offer_type, CAST(count(*) AS BIGINT) AS n_sends, avg(viewed) AS view_rate, avg(completed) AS comp_rate,
       CASE WHEN offer_type <> 'informational' THEN avg(view_before_comp) END AS response_rate,
       CASE WHEN offer_type = 'informational' THEN avg(CASE WHEN viewed = 1 AND n_tx_after_view > 0 THEN 1 ELSE 0 END) END AS view_then_buy_rate
FROM attr GROUP BY offer_type
