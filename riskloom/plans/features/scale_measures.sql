SELECT
    exam_id, age, trestbps, chol, thalach, oldpeak,
    (age - avg(age) OVER ()) / coalesce(nullif(stddev_pop(age) OVER (), 0), 1) AS age_scaled,
    (trestbps - avg(trestbps) OVER ()) / coalesce(nullif(stddev_pop(trestbps) OVER (), 0), 1) AS trestbps_scaled,
    (chol - avg(chol) OVER ()) / coalesce(nullif(stddev_pop(chol) OVER (), 0), 1) AS chol_scaled,
    (thalach - avg(thalach) OVER ()) / coalesce(nullif(stddev_pop(thalach) OVER (), 0), 1) AS thalach_scaled,
    (oldpeak - avg(oldpeak) OVER ()) / coalesce(nullif(stddev_pop(oldpeak) OVER (), 0), 1) AS oldpeak_scaled
FROM ${exam_numbers}
