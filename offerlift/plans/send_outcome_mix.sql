-- after: campaign_panel
, s AS (
    SELECT CASE WHEN view_before_comp = 1 THEN 'viewed_and_used'
                WHEN completed = 1 AND first_view IS NULL THEN 'used_unseen'
                WHEN completed = 1 THEN 'seen_later'
                WHEN viewed = 1 THEN 'viewed_only'
                ELSE 'neither' END AS outcome
    FROM attr WHERE offer_type IN ('bogo', 'discount')
), o AS (
    SELECT * FROM (VALUES ('viewed_and_used'), ('used_unseen'), ('seen_later'), ('viewed_only'), ('neither')) v(outcome)
)
SELECT o.outcome, CAST(count(s.outcome) AS BIGINT) AS n,
       count(s.outcome) / NULLIF((SELECT count(*) FROM s), 0) AS share
FROM o LEFT JOIN s USING (outcome) GROUP BY o.outcome
