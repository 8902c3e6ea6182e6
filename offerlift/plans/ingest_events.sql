-- after: campaign_panel
SELECT account_id, event, offer_id, amount, reward, t FROM flat
