"""Clinical column definitions and input table schemas."""

# The 13 features in the column order of the clinic files. The target (diagnosis) is the last column.
FEATURES = (
    "age",
    "sex",
    "cp",
    "trestbps",
    "chol",
    "fbs",
    "restecg",
    "thalach",
    "exang",
    "oldpeak",
    "slope",
    "ca",
    "thal",
)
TARGET = "target"
FILE_COLUMNS = (*FEATURES, TARGET)

# Numeric features are continuous measurements and categorical features are codes. The models exclude ca and thal.
NUMERIC_FEATURES = ("age", "trestbps", "chol", "thalach", "oldpeak")
CATEGORICAL_FEATURES = ("sex", "cp", "fbs", "restecg", "exang", "slope", "ca", "thal")
MODEL_CATEGORICAL_FEATURES = ("sex", "cp", "fbs", "restecg", "exang", "slope")
MODEL_FEATURES = tuple(
    name for name in FEATURES if name in NUMERIC_FEATURES + MODEL_CATEGORICAL_FEATURES
)


def _build_features_ddl(categorical_type: str, **type_overrides: str) -> str:
    column_types = {
        name: "double" if name in NUMERIC_FEATURES else categorical_type
        for name in FEATURES
    } | type_overrides
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


TABLE_SCHEMAS = {
    "landed_lines": (
        "line_id bigint, source string, file_name string, landed_at timestamp_ntz, line_no int, line_text string"
    ),
    "exams": f"exam_id bigint, {_build_features_ddl('double', ca='string', thal='string')}, target double, source string",
    "cohort": f"record_id bigint, {_build_features_ddl('int')}, target int, source string",
    "score_requests": "request_id bigint, client_id bigint, received_at timestamp_ntz, endpoint string, body string",
    "access_log": (
        "entry_id bigint, client_id bigint, instance_id bigint, started_at timestamp_ntz, logged_at timestamp_ntz, "
        "http_method string, endpoint string, http_status int, latency_s double"
    ),
    "service_log": "log_id bigint, instance_id bigint, line_text string",
    "counter_samples": (
        "sample_id bigint, instance_id bigint, scraped_at timestamp_ntz, metric string, http_method string, "
        "endpoint string, http_status int, le double, prediction int, sample_value double"
    ),
    "scored_outcomes": (
        "score_id bigint, model_name string, data_split string, scored_at timestamp_ntz, source string, sex int, "
        "actual int, probability double"
    ),
    "training_runs": (
        "run_id bigint, experiment_id bigint, parent_run_id bigint, run_name string, run_status string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, "
        "params array<struct<param_name string, param_value string>>, "
        "metrics struct<accuracy double, precision_score double, recall double, f1 double, roc_auc double, "
        "cv_score double>"
    ),
    "feature_catalog": (
        "feature string, ordinal int, feature_kind string, min_value double, max_value double, description string"
    ),
    "model_terms": (
        "term_id bigint, model_version string, term_kind string, feature string, center double, spread double, "
        "weight double"
    ),
    "forest_nodes": (
        "node_id bigint, tree_no int, is_root boolean, feature string, threshold double, left_id bigint, "
        "right_id bigint, positive_share double"
    ),
}
