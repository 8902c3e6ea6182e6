-- after: segment_policy
SELECT account_id, offer_id, offer_type, treated_mean, control_mean, cate FROM scores2
