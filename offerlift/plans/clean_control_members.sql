-- after: campaign_panel
SELECT wave, account_id FROM panel WHERE control_clean = 1
