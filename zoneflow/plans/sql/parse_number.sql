-- Raw price rows with their value as a number, where it is a finite decimal numeral.
SELECT *,
    CASE WHEN regexp_full_match(valor, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(TRY_CAST(valor AS DOUBLE))
         THEN TRY_CAST(valor AS DOUBLE) END AS amount
FROM price_measures
