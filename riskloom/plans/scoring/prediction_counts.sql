SELECT endpoint, prediction, count(*) AS predictions FROM ${scored_patients} GROUP BY endpoint, prediction
