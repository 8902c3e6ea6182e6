-- The customer-by-wave panel, written directly from its definition (DuckDB dialect).
-- Views offer_catalog, profiles and customer_events must exist. Statements that use the panel
-- append their own CTEs (starting with a comma) or a final SELECT after this WITH clause.
WITH flat AS (
    SELECT account_id,
           event,
           COALESCE(NULLIF(value."offer id", ''), value.offer_id) AS offer_id,
           value.amount AS amount,
           value.reward AS reward,
           time_since_test_start AS t
    FROM customer_events
),
cat AS (
    SELECT id AS offer_id, offer_type, min_value, discount_value, duration,
           CAST(list_contains(channels, 'web') AS INTEGER) AS ch_web,
           CAST(list_contains(channels, 'email') AS INTEGER) AS ch_email,
           CAST(list_contains(channels, 'mobile') AS INTEGER) AS ch_mobile,
           CAST(list_contains(channels, 'social') AS INTEGER) AS ch_social
    FROM offer_catalog
),
cat2 AS (
    SELECT *, CAST(ch_web + ch_email + ch_mobile + ch_social AS INTEGER) AS n_channels FROM cat
),
prof AS (
    SELECT id AS account_id,
           COALESCE(gender, 'unknown') AS gender,
           CASE WHEN age = 118 THEN NULL ELSE age END AS age,
           credit_card_limit,
           CAST(age = 118 AS INTEGER) AS incomplete_profile,
           CASE WHEN length(CAST(registered_on AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(registered_on AS VARCHAR), '%Y%m%d') AS DATE) END AS registered_on
    FROM profiles
),
prof2 AS (
    SELECT *, CAST(date_diff('day', registered_on, (SELECT max(registered_on) FROM prof)) AS INTEGER) AS account_age_days
    FROM prof
),
waves AS (
    SELECT DISTINCT t AS wave FROM flat WHERE event = 'offer received'
),
sends AS (
    SELECT s.account_id, s.offer_id, s.t_recv, s.t_recv + c.duration AS t_end,
           c.offer_type, c.min_value, c.discount_value, c.duration, c.n_channels,
           c.ch_web, c.ch_email, c.ch_mobile, c.ch_social
    FROM (SELECT DISTINCT account_id, offer_id, t AS t_recv FROM flat WHERE event = 'offer received') s
    JOIN cat2 c ON c.offer_id = s.offer_id
),
grid AS (
    SELECT p.*, w.wave FROM prof2 p CROSS JOIN waves w
),
treat AS (
    SELECT g.account_id, g.wave, g.age, g.gender, g.credit_card_limit, g.incomplete_profile, g.account_age_days,
           s.offer_id, s.offer_type, s.min_value, s.discount_value, s.duration, s.n_channels,
           s.ch_web, s.ch_email, s.ch_mobile, s.ch_social, s.t_end,
           CASE WHEN s.offer_id IS NOT NULL THEN 1 ELSE 0 END AS W,
           CAST((SELECT count(*) FROM sends a
                 WHERE a.account_id = g.account_id AND a.t_recv < g.wave AND a.t_end > g.wave) AS BIGINT) AS n_active_offers
    FROM grid g
    LEFT JOIN sends s ON s.account_id = g.account_id AND s.t_recv = g.wave
),
touch AS (
    SELECT s.account_id, s.t_recv AS wave, s.offer_id, s.offer_type, s.t_end, s.discount_value,
           (SELECT min(f.t) FROM flat f
             WHERE f.event = 'offer viewed' AND f.account_id = s.account_id AND f.offer_id = s.offer_id
               AND f.t >= s.t_recv AND f.t <= s.t_end) AS first_view,
           (SELECT min(f.t) FROM flat f
             WHERE f.event = 'offer completed' AND f.account_id = s.account_id AND f.offer_id = s.offer_id
               AND f.t >= s.t_recv AND f.t <= s.t_end) AS first_comp
    FROM sends s
),
attr AS (
    SELECT a.account_id, a.wave, a.offer_id, a.offer_type, a.t_end, a.first_view, a.first_comp,
           CAST(a.first_view IS NOT NULL AS INTEGER) AS viewed,
           CAST(a.first_comp IS NOT NULL AS INTEGER) AS completed,
           CAST(a.first_view IS NOT NULL AND a.first_comp IS NOT NULL AND a.first_view <= a.first_comp AS INTEGER) AS view_before_comp,
           CASE WHEN a.first_comp IS NOT NULL THEN a.discount_value ELSE 0.0 END AS reward_paid,
           CAST(CASE WHEN a.offer_type = 'informational' AND a.first_view IS NOT NULL
                     THEN (SELECT count(*) FROM flat f
                            WHERE f.event = 'transaction' AND f.account_id = a.account_id
                              AND f.t >= a.first_view AND f.t <= a.t_end)
                     ELSE 0 END AS BIGINT) AS n_tx_after_view
    FROM touch a
),
hz AS (
    SELECT g.account_id, g.wave,
           COALESCE(sum(CASE WHEN f.t <= g.wave + 3 THEN f.amount END), 0.0) AS spend_h3,
           CAST(count(CASE WHEN f.t <= g.wave + 3 THEN 1 END) AS BIGINT) AS n_tx_h3,
           COALESCE(sum(CASE WHEN f.t <= g.wave + 4 THEN f.amount END), 0.0) AS spend_h4,
           CAST(count(CASE WHEN f.t <= g.wave + 4 THEN 1 END) AS BIGINT) AS n_tx_h4,
           COALESCE(sum(CASE WHEN f.t <= g.wave + 5 THEN f.amount END), 0.0) AS spend_h5,
           CAST(count(CASE WHEN f.t <= g.wave + 5 THEN 1 END) AS BIGINT) AS n_tx_h5,
           COALESCE(sum(CASE WHEN f.t <= g.wave + 7 THEN f.amount END), 0.0) AS spend_h7,
           CAST(count(CASE WHEN f.t <= g.wave + 7 THEN 1 END) AS BIGINT) AS n_tx_h7,
           COALESCE(sum(CASE WHEN f.t <= g.wave + 10 THEN f.amount END), 0.0) AS spend_h10,
           CAST(count(CASE WHEN f.t <= g.wave + 10 THEN 1 END) AS BIGINT) AS n_tx_h10,
           COALESCE(sum(CASE WHEN g.W = 1 AND f.t <= least(g.t_end, g.wave + 10) THEN f.amount END), 0.0) AS spend_window,
           CAST(count(CASE WHEN g.W = 1 AND f.t <= least(g.t_end, g.wave + 10) THEN 1 END) AS BIGINT) AS n_tx_window
    FROM treat g
    LEFT JOIN flat f
      ON f.event = 'transaction' AND f.account_id = g.account_id AND f.t >= g.wave AND f.t <= g.wave + 10
    GROUP BY g.account_id, g.wave
),
hist AS (
    SELECT g.account_id, g.wave,
           CAST(count(CASE WHEN f.event = 'transaction' THEN 1 END) AS BIGINT) AS n_tx_pre,
           COALESCE(round(sum(CASE WHEN f.event = 'transaction' THEN f.amount END), 2), 0.0) AS spend_pre,
           COALESCE(round(avg(CASE WHEN f.event = 'transaction' THEN f.amount END), 2), 0.0) AS avg_ticket_pre,
           CAST(count(DISTINCT CASE WHEN f.event = 'transaction' THEN floor(f.t) END) AS BIGINT) AS active_days_pre,
           g.wave - max(CASE WHEN f.event = 'transaction' THEN f.t END) AS recency_days,
           CAST(count(CASE WHEN f.event = 'offer received' THEN 1 END) AS BIGINT) AS n_received_pre,
           CAST(count(CASE WHEN f.event = 'offer viewed' THEN 1 END) AS BIGINT) AS n_viewed_pre,
           CAST(count(CASE WHEN f.event = 'offer completed' THEN 1 END) AS BIGINT) AS n_completed_pre
    FROM grid g
    LEFT JOIN flat f ON f.account_id = g.account_id AND f.t < g.wave
    GROUP BY g.account_id, g.wave
),
panel AS (
    SELECT tr.account_id, tr.wave, tr.W,
           CAST(tr.W = 0 AND tr.n_active_offers = 0 AS INTEGER) AS control_clean,
           tr.n_active_offers, tr.offer_id, tr.offer_type, tr.min_value, tr.discount_value, tr.duration,
           tr.n_channels, tr.ch_web, tr.ch_email, tr.ch_mobile, tr.ch_social, tr.t_end,
           tr.age, tr.gender, tr.credit_card_limit, tr.incomplete_profile, tr.account_age_days,
           CAST(tr.wave > 0 AS INTEGER) AS has_history,
           h.n_tx_pre, h.spend_pre, h.avg_ticket_pre, h.active_days_pre, h.recency_days,
           h.n_received_pre, h.n_viewed_pre, h.n_completed_pre,
           CAST(h.n_viewed_pre AS DOUBLE) / NULLIF(h.n_received_pre, 0) AS view_rate_pre,
           CAST(h.n_completed_pre AS DOUBLE) / NULLIF(h.n_received_pre, 0) AS comp_rate_pre,
           a.first_view, a.first_comp,
           COALESCE(a.viewed, 0) AS viewed,
           COALESCE(a.completed, 0) AS completed,
           COALESCE(a.view_before_comp, 0) AS view_before_comp,
           COALESCE(a.reward_paid, 0.0) AS reward_paid,
           COALESCE(a.n_tx_after_view, 0) AS n_tx_after_view,
           z.spend_h3, z.n_tx_h3, z.spend_h4, z.n_tx_h4, z.spend_h5, z.n_tx_h5,
           z.spend_h7, z.n_tx_h7, z.spend_h10, z.n_tx_h10, z.spend_window, z.n_tx_window,
           CAST(CASE WHEN tr.offer_type = 'informational' THEN NULL
                     WHEN tr.W = 0 THEN 0
                     ELSE COALESCE(a.view_before_comp, 0) END AS INTEGER) AS y_response,
           CASE WHEN tr.W = 1 THEN z.spend_window - COALESCE(a.reward_paid, 0.0) END AS y_net_window,
           z.spend_h7 - COALESCE(a.reward_paid, 0.0) AS y_net_h7
    FROM treat tr
    JOIN hist h ON h.account_id = tr.account_id AND h.wave = tr.wave
    JOIN hz z ON z.account_id = tr.account_id AND z.wave = tr.wave
    LEFT JOIN attr a ON a.account_id = tr.account_id AND a.wave = tr.wave
),
pool AS (
    SELECT * FROM panel WHERE (W = 1 AND n_active_offers = 0) OR control_clean = 1
)
