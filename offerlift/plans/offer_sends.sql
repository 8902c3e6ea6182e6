-- after: campaign_panel
SELECT account_id, offer_id, t_recv, t_end, offer_type, min_value, discount_value, duration FROM sends
