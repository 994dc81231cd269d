-- uses: dim_neighborhood
SELECT DISTINCT id_neighborhood, name AS neighborhood FROM dim_neighborhood
