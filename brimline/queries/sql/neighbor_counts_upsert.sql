WITH fresh AS (
    SELECT row_id FROM outlet_coordinates WHERE received_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
), affected AS (
    SELECT row_id FROM outlet_distances WHERE km <= 2 AND other_row_id IN (SELECT * FROM fresh)
)
SELECT outlet_id,
    CASE WHEN row_id IN (SELECT * FROM fresh) THEN 'inserted'
        WHEN row_id IN (SELECT * FROM affected) THEN 'updated' ELSE 'unchanged' END AS change_kind,
    pop_outlets_500m, pop_outlets_1km, pop_outlets_2km
FROM neighbor_counts JOIN located_outlets USING (outlet_id)
