WITH points AS (
    SELECT maximum_monthly_liters AS x FROM rule_based_potential
), shape AS (
    SELECT min(x) AS low, (max(x) - min(x)) / 50 AS width,
        stddev_samp(x) * pow(count(*), -0.2) AS bandwidth, unnest(range(1, 51))::INT AS bin_no
    FROM points
    HAVING min(x) < max(x)
), bins AS (
    SELECT *, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high FROM shape
)
SELECT bin_no, bin_low, bin_high,
    count(*) FILTER (x >= bin_low AND (x < bin_high OR bin_no = 50)) AS outlets,
    avg(exp(-0.5 * pow(((bin_low + bin_high) / 2 - x) / bandwidth, 2)) / bandwidth) / sqrt(2 * pi())
        AS density
FROM bins, points
GROUP BY bin_no, bin_low, bin_high
