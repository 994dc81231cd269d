SELECT * REPLACE (
    TRY_CAST(any_year AS INT) AS any_year, TRY_CAST(codi_districte AS INT) AS codi_districte,
    TRY_CAST(codi_barri AS INT) AS codi_barri)
FROM price_measures
