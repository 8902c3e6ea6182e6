-- after: campaign_panel
SELECT account_id, wave, spend_h3, n_tx_h3, spend_h4, n_tx_h4, spend_h5, n_tx_h5, spend_h7, n_tx_h7,
       spend_h10, n_tx_h10, spend_window, n_tx_window
FROM panel
