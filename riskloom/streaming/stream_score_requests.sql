SELECT request_id, patient_id, received_at, probability, prediction, risk_level FROM ${scored_patients}
