WITH readings AS (
    SELECT feature, value FROM ${exam_readings} WHERE feature IN ${measures} AND value IS NOT NULL
),
ranges AS (
    SELECT feature, min(value) AS low, max(value) AS high, avg(value) AS mean FROM readings GROUP BY feature
),
binned AS (
    SELECT feature, value, if(high > low, least(floor(30 * (value - low) / (high - low)), 29), 0)::INT AS bin
    FROM readings JOIN ranges USING (feature)
)
SELECT
    feature, bin, low + bin * (high - low) / 30 AS lower_edge, low + (bin + 1) * (high - low) / 30 AS upper_edge,
    count(value) AS n, mean
FROM (SELECT *, unnest(range(if(high > low, 30, 1)))::INT AS bin FROM ranges) LEFT JOIN binned USING (feature, bin)
GROUP BY ALL
