-- after: campaign_panel
, s AS (SELECT * FROM attr WHERE offer_type IN ('bogo', 'discount')),
c AS (
    SELECT offer_type, count(*) AS n_sends, sum(completed) AS n_completed, sum(view_before_comp) AS n_after_view,
           count(*) FILTER (WHERE completed = 1 AND first_view IS NULL) AS n_never_viewed,
           count(*) FILTER (WHERE completed = 1 AND first_view > first_comp) AS n_viewed_later
    FROM s GROUP BY 1
    UNION ALL
    SELECT 'all', count(*), sum(completed), sum(view_before_comp),
           count(*) FILTER (WHERE completed = 1 AND first_view IS NULL),
           count(*) FILTER (WHERE completed = 1 AND first_view > first_comp)
    FROM s
)
SELECT offer_type, CAST(n_sends AS BIGINT) AS n_sends, CAST(n_completed AS BIGINT) AS n_completed,
       CAST(n_after_view AS BIGINT) AS n_after_view, CAST(n_never_viewed AS BIGINT) AS n_never_viewed,
       CAST(n_viewed_later AS BIGINT) AS n_viewed_later,
       n_after_view / NULLIF(n_sends, 0) AS after_view_sends, n_never_viewed / NULLIF(n_sends, 0) AS never_viewed_sends,
       n_viewed_later / NULLIF(n_sends, 0) AS viewed_later_sends,
       n_after_view / NULLIF(n_completed, 0) AS after_view_comps, n_never_viewed / NULLIF(n_completed, 0) AS never_viewed_comps,
       n_viewed_later / NULLIF(n_completed, 0) AS viewed_later_comps
FROM c
