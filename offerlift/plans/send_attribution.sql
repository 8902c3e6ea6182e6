-- after: campaign_panel
SELECT account_id, wave, offer_id, offer_type, t_end, first_view, first_comp, viewed, completed,
       view_before_comp, reward_paid, n_tx_after_view
FROM attr
