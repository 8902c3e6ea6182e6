-- after: campaign_panel
SELECT account_id, wave, n_received_pre, n_viewed_pre, n_completed_pre, view_rate_pre, comp_rate_pre, has_history
FROM panel
