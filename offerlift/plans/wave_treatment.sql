-- after: campaign_panel
SELECT account_id, wave, offer_id, W, n_active_offers, control_clean FROM panel
