-- uses: kpi_income_price_ratio
SELECT year AS "Year", district AS District, neighborhood AS Neighborhood, rfd AS RFD, population AS Population,
    new_eur_m2 AS New_Euros_m2_built, new_keur AS New_Thousand_of_Euros, total_eur_m2 AS Total_Euros_m2_built,
    total_keur AS Total_Thousand_of_Euros, used_eur_m2 AS Used_Euros_m2_built, used_keur AS Used_Thousand_of_Euros,
    kpi AS Kpi
FROM kpi_income_price_ratio
