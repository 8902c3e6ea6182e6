-- after: campaign_panel
, tagged AS (
    SELECT e.event,
           e.event IN ('offer received', 'offer viewed', 'offer completed')
             AND (COALESCE(NULLIF(e.value."offer id", ''), e.value.offer_id) IS NULL
                  OR COALESCE(NULLIF(e.value."offer id", ''), e.value.offer_id) NOT IN (SELECT offer_id FROM cat)) AS unknown_offer,
           COALESCE(e.value."offer id" = '', false) AS empty_offer_id,
           e.event = 'transaction' AND e.value.amount IS NULL AS missing_amount,
           e.event NOT IN ('offer received', 'offer viewed', 'offer completed', 'transaction') AS unknown_kind,
           row_number() OVER (PARTITION BY e.account_id, e.event, e.value, e.time_since_test_start) AS copy_no
    FROM customer_events e
), counts AS (
    SELECT event, 'unknown_offer' AS issue, count(*) FILTER (WHERE unknown_offer) AS n FROM tagged GROUP BY 1
    UNION ALL SELECT event, 'empty_offer_id', count(*) FILTER (WHERE empty_offer_id) FROM tagged GROUP BY 1
    UNION ALL SELECT event, 'repeated_row', count(*) FILTER (WHERE copy_no > 1) FROM tagged GROUP BY 1
    UNION ALL SELECT event, 'missing_amount', count(*) FILTER (WHERE missing_amount) FROM tagged GROUP BY 1
    UNION ALL SELECT event, 'unknown_kind', count(*) FILTER (WHERE unknown_kind) FROM tagged GROUP BY 1
    UNION ALL SELECT event, 'ok', count(*) FILTER (WHERE NOT (unknown_offer OR empty_offer_id OR missing_amount OR unknown_kind) AND copy_no = 1) FROM tagged GROUP BY 1
)
SELECT event, issue, CAST(n AS BIGINT) AS n FROM counts WHERE n > 0
