-- uses: current_adverts
SELECT * FROM current_adverts
