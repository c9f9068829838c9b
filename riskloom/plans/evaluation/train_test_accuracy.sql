SELECT
    model_name,
    count(*) FILTER (data_split = 'train') AS train_rows,
    count(*) FILTER (data_split = 'test') AS test_rows,
    avg(is_right) FILTER (data_split = 'train') AS train_accuracy,
    avg(is_right) FILTER (data_split = 'test') AS test_accuracy,
    train_accuracy - test_accuracy AS gap
FROM ${usable_outcomes}
WHERE data_split IN ('train', 'test')
GROUP BY model_name
