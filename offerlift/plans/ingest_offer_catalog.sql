-- after: campaign_panel
SELECT offer_id, offer_type, min_value, discount_value, duration,
       ch_web, ch_email, ch_mobile, ch_social, n_channels
FROM cat2
