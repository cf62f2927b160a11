WITH box AS (
    SELECT min(latitude) - 0.02 AS south, max(latitude) + 0.02 AS north,
        min(longitude) - 0.02 AS west, max(longitude) + 0.02 AS east
    FROM located_outlets
)
SELECT element_type, element_id, lat, lon
FROM poi_elements JOIN box ON lat BETWEEN south AND north AND lon BETWEEN west AND east
