-- The readings of the requests that break no rule.
SELECT * FROM ${patient_readings} QUALIFY count(rule) OVER (PARTITION BY request_id) = 0
