-- after: campaign_panel
, week AS (
    SELECT g.account_id, g.wave, COALESCE(sum(f.amount), 0.0) AS spend
    FROM grid g LEFT JOIN flat f ON f.event = 'transaction' AND f.account_id = g.account_id AND f.t >= g.wave AND f.t <= g.wave + 7
    GROUP BY ALL
), live AS (
    SELECT w.*, (SELECT count(*) FROM sends a WHERE a.account_id = w.account_id AND a.t_recv < w.wave AND a.t_end > w.wave) AS n_active_offers
    FROM week w
), sent AS (
    SELECT a.offer_id, a.offer_type, a.wave, a.view_before_comp, a.reward_paid, l.n_active_offers, l.spend - a.reward_paid AS y
    FROM attr a JOIN live l USING (account_id, wave)
), unsent AS (
    SELECT l.wave, l.n_active_offers, l.spend AS y FROM live l ANTI JOIN sends s ON s.account_id = l.account_id AND s.t_recv = l.wave
)
