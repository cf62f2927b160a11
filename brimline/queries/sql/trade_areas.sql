WITH RECURSIVE links AS (
    SELECT outlet_a AS here, outlet_b AS there FROM pair_distances
    UNION ALL SELECT outlet_b, outlet_a FROM pair_distances
), reach AS (
    SELECT outlet_id, outlet_id AS here FROM located_outlets
    UNION SELECT outlet_id, there FROM reach JOIN links USING (here)
)
SELECT outlet_id, min(here) AS area_id, count(*) AS area_outlets FROM reach GROUP BY outlet_id
