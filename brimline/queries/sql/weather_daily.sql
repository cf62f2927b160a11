WITH series AS (
    SELECT *, from_json(body, '{"daily": {
        "time": ["VARCHAR"], "temperature_2m_mean": ["DOUBLE"], "precipitation_sum": ["DOUBLE"]
    }}').daily AS daily
    FROM chosen_weather
), listed AS (
    SELECT *, unnest(daily.time) AS written, generate_subscripts(daily.time, 1) AS place FROM series
)
SELECT cell_lat, cell_lon, try_cast(written AS DATE) AS obs_date, response_id,
    daily.temperature_2m_mean[place] AS temperature_2m_mean,
    daily.precipitation_sum[place] AS precipitation_sum
FROM listed
WHERE regexp_full_match(written, '2025-01-\d\d') AND obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon, written ORDER BY place) = 1
