-- The scores that have a confirmed diagnosis and a real probability, with the predicted class.
SELECT *, (probability > 0.5)::INT AS predicted, (predicted = actual)::INT AS is_right
FROM scored_outcomes
WHERE actual IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
