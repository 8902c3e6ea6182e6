-- after: campaign_panel
SELECT account_id, wave, n_tx_pre, spend_pre, avg_ticket_pre, active_days_pre, recency_days FROM panel
