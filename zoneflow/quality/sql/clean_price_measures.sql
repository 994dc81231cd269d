-- uses: parse_number
SELECT TRY_CAST(any_year AS INT) AS year, nom_districte, nom_barri, preu_mitja_habitatge, amount
FROM parse_number
WHERE regexp_full_match(any_year, '[0-9]{4}') AND amount IS NOT NULL
  AND nom_districte <> 'NA' AND nom_barri <> 'NA' AND preu_mitja_habitatge <> 'NA'
