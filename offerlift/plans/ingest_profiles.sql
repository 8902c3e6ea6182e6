-- after: campaign_panel
SELECT account_id, gender, age, credit_card_limit, incomplete_profile, registered_on, account_age_days
FROM prof2
