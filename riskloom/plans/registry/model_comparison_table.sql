SELECT
    child.run_id, child.parent_run_id, model_name,
    coalesce(array_to_string([p.param_name || '=' || p.param_value FOR p IN list_sort(child.params)], ', '), '')
        AS params_text,
    accuracy, precision_score, recall, f1, roc_auc, cv_score,
    [p.param_value FOR p IN parent.params IF p.param_name = 'train_size'][1] AS train_size,
    [p.param_value FOR p IN parent.params IF p.param_name = 'test_size'][1] AS test_size,
    (row_number() OVER contest)::INT AS place
FROM ${trained_models} AS child LEFT JOIN training_runs AS parent ON parent.run_id = child.parent_run_id
WINDOW contest AS (PARTITION BY child.parent_run_id ORDER BY roc_auc DESC NULLS LAST, child.started_at, child.run_id)
