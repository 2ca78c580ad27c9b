-- uses: closes_before_and_after AS lookback_closes, symbol_figures
SELECT later.* EXCLUDE (as_of), earlier.alert AS previous_alert,
       earlier.alert IS NOT NULL AND earlier.alert != later.alert AS alert_changed
FROM symbol_figures AS later
LEFT JOIN symbol_figures AS earlier ON earlier.symbol = later.symbol AND earlier.as_of < later.as_of
WHERE later.as_of = DATE '2025-07-24'
