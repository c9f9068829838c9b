-- The finished runs that have a parent, with each metric null unless it is finite.
SELECT
    run_id, experiment_id, parent_run_id, run_name AS model_name, started_at, ended_at, params,
    CASE WHEN isfinite(COLUMNS('accuracy|precision_score|recall|f1|roc_auc|cv_score'))
        THEN COLUMNS('accuracy|precision_score|recall|f1|roc_auc|cv_score') END
FROM (SELECT *, metrics.* FROM training_runs)
WHERE parent_run_id IS NOT NULL AND run_status = 'FINISHED'
