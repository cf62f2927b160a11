WITH bodies AS (
    SELECT response_id, from_json(if(json_valid(body), body, NULL), '{"elements": [{
        "type": "VARCHAR", "id": "BIGINT", "lat": "DOUBLE", "lon": "DOUBLE",
        "center": {"lat": "DOUBLE", "lon": "DOUBLE"},
        "tags": {"amenity": "VARCHAR", "highway": "VARCHAR", "shop": "VARCHAR",
            "tourism": "VARCHAR"}
    }]}').elements AS listed
    FROM poi_responses
    WHERE http_status = 200
), copies AS (
    SELECT response_id, unnest(listed) AS e, generate_subscripts(listed, 1) AS place FROM bodies
)
SELECT e.type AS element_type, e.id AS element_id, response_id,
    if(e.lat <> 0, e.lat, e.center.lat) AS lat, if(e.lon <> 0, e.lon, e.center.lon) AS lon,
    e.tags.amenity, e.tags.highway, e.tags.shop, e.tags.tourism
FROM copies
WHERE e.type IS NOT NULL AND e.id IS NOT NULL AND lat <> 0 AND lon <> 0
QUALIFY row_number() OVER (PARTITION BY e.type, e.id ORDER BY response_id, place) = 1
