-- after: campaign_panel
, med AS (SELECT median(age) AS m FROM panel WHERE wave IN (0, 7, 14))
SELECT account_id, wave, COALESCE(age, (SELECT m FROM med)) AS age_f, COALESCE(credit_card_limit, 0.0) AS limit_f,
       n_tx_pre, spend_pre, COALESCE(recency_days, 30.0) AS recency_f, n_received_pre
FROM panel
WHERE wave = (SELECT min(wave) FROM panel WHERE wave NOT IN (0, 7, 14))
