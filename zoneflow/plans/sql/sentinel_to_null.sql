SELECT nullif(COLUMNS(*), 'NA') FROM price_measures
