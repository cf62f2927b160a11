-- Each line of the five datasets' files, cut at the commas that follow an even number of quotes.
WITH lines AS (
    SELECT DISTINCT file_name, line_no, regexp_extract(file_name, '^([^/]*)/', 1) AS dataset,
        if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS body
    FROM extract_lines
), marked AS (
    SELECT *, [0] || [
        i FOR i IN range(1, length(body) + 1)
        IF body[i] = ',' AND (i - length(replace(body[:i], '"', ''))) % 2 = 0
    ] || [length(body) + 1] AS cuts
    FROM lines
    WHERE dataset IN ('transactions', 'outlet_master', 'outlet_coordinates', 'seasonality', 'holidays')
)
SELECT file_name, line_no, dataset, body, [
    if(piece LIKE '"%"', replace(piece[2:-2], '""', '"'), piece)
    FOR piece IN [body[cuts[n] + 1:cuts[n + 1] - 1] FOR n IN range(1, len(cuts))]
] AS pieces
FROM marked
