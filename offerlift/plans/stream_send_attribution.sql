-- after: campaign_panel
SELECT account_id, offer_id, wave, first_view, first_comp, viewed, completed, view_before_comp, reward_paid
FROM attr
