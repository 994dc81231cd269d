-- uses: parse_number
SELECT any_year, nom_districte, nom_barri,
    max(amount) FILTER (preu_mitja_habitatge = 'Nou. Euros/m2 construït') AS new_eur_m2,
    max(amount) FILTER (preu_mitja_habitatge = 'Nou. Milers d''euros') AS new_keur,
    max(amount) FILTER (preu_mitja_habitatge = 'Total. Euros/m2 construït') AS total_eur_m2,
    max(amount) FILTER (preu_mitja_habitatge = 'Total. Milers d''euros') AS total_keur,
    max(amount) FILTER (preu_mitja_habitatge = 'Usat. Euros/m2 construït') AS used_eur_m2,
    max(amount) FILTER (preu_mitja_habitatge = 'Usat. Milers d''euros') AS used_keur
FROM parse_number
GROUP BY ALL
