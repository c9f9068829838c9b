SELECT parent_run_id, criterion, run_id, model_name, score, count(*) OVER contest AS candidates
FROM ${trained_models} UNPIVOT (score FOR criterion IN (roc_auc, accuracy))
WINDOW contest AS (PARTITION BY parent_run_id, criterion)
QUALIFY row_number() OVER (contest ORDER BY score DESC, started_at, run_id) = 1
