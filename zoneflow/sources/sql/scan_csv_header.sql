WITH checked AS (
    SELECT line_id, raw_line,
        regexp_full_match(raw_line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){6}') AS is_valid
    FROM price_lines
    WHERE trim(raw_line, ' ') <> ''
      AND raw_line <> 'Any,Codi_Districte,Nom_Districte,Codi_Barri,Nom_Barri,Preu_mitja_habitatge,Valor'
), split AS (
    SELECT line_id, is_valid, CASE WHEN is_valid THEN list_transform(
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) END AS fields
    FROM checked
)
SELECT line_id, is_valid, fields[1] AS any_year, fields[2] AS codi_districte, fields[3] AS nom_districte,
    fields[4] AS codi_barri, fields[5] AS nom_barri, fields[6] AS preu_mitja_habitatge, fields[7] AS valor
FROM split
