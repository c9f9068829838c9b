SELECT
    run_id, experiment_id, model_name, row_number() OVER history AS version,
    lead(run_id) OVER history IS NULL AS is_latest, roc_auc, lag(roc_auc) OVER history AS previous_roc_auc
FROM ${trained_models}
WINDOW history AS (PARTITION BY experiment_id, model_name ORDER BY ended_at NULLS LAST, run_id)
