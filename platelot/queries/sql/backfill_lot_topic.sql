-- Every row comes back unchanged, unless it holds a number that JSON has no form for.
SELECT * FROM tax_lots
WHERE coalesce(isfinite(COLUMNS(['assesstot', 'comarea', 'retailarea'])), true)
