-- after: segment_policy
SELECT CASE WHEN send THEN best_type ELSE 'none' END AS category, CAST(count(*) AS BIGINT) AS n,
       count(*) / (SELECT count(*) FROM policy) AS share_of_customers,
       CASE WHEN CASE WHEN send THEN best_type ELSE 'none' END <> 'none'
            THEN count(*) / NULLIF((SELECT count(*) FROM policy WHERE send), 0) END AS share_of_sends
FROM policy GROUP BY 1
