PIVOT (SELECT * FROM ${patient_readings} WHERE endpoint = '/predict/batch')
ON feature IN (age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal)
USING max(value)
GROUP BY request_id, patient_id, batch_size
