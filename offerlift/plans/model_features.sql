-- after: campaign_panel
, med AS (SELECT median(age) AS m FROM panel WHERE wave IN (0, 7, 14))
SELECT account_id, wave,
       COALESCE(age, (SELECT m FROM med)) AS age_f,
       CAST(gender = 'M' AS INTEGER) AS gender_M, CAST(gender = 'F' AS INTEGER) AS gender_F,
       COALESCE(credit_card_limit, 0.0) AS limit_f, incomplete_profile, account_age_days, has_history,
       n_tx_pre, spend_pre, avg_ticket_pre, active_days_pre, COALESCE(recency_days, 30.0) AS recency_f,
       n_received_pre, n_viewed_pre, n_completed_pre,
       COALESCE(view_rate_pre, -1.0) AS view_rate_f, COALESCE(comp_rate_pre, -1.0) AS comp_rate_f,
       n_active_offers, min_value, discount_value, duration, n_channels, ch_web, ch_email, ch_mobile, ch_social
FROM panel
