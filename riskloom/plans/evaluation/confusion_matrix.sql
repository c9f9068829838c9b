WITH outcomes AS ${usable_outcomes},
cells AS (
    SELECT DISTINCT model_name, data_split, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
    FROM outcomes
)
SELECT
    model_name, data_split, actual, predicted, if(actual = 1, 'Disease', 'No Disease') AS actual_label,
    if(predicted = 1, 'Disease', 'No Disease') AS predicted_label, count(score_id) AS records
FROM cells LEFT JOIN outcomes USING (model_name, data_split, actual, predicted)
GROUP BY ALL
