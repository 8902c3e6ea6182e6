-- after: campaign_panel
SELECT account_id, wave, W, offer_type, n_active_offers, y_net_h7 FROM pool
