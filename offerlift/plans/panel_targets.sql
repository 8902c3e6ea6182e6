-- after: campaign_panel
SELECT account_id, wave, W, offer_type, reward_paid, y_response, y_net_window, y_net_h7 FROM panel
