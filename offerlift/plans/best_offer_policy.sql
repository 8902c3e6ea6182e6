-- after: segment_policy
SELECT account_id, best_offer_id, best_type, best_cate, send FROM policy
