SELECT
    parent.experiment_id, parent.run_id AS parent_run_id, parent.started_at::DATE AS training_date,
    [p.param_value FOR p IN parent.params IF p.param_name = 'n_features'][1] AS n_features,
    child.run_id, model_name AS model_type, accuracy, roc_auc
FROM training_runs AS parent JOIN ${trained_models} AS child ON child.parent_run_id = parent.run_id
WHERE parent.parent_run_id IS NULL AND parent.run_status = 'FINISHED' AND roc_auc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY parent.experiment_id
    ORDER BY parent.started_at DESC, parent.run_id DESC, roc_auc DESC, child.started_at, child.run_id
) = 1
