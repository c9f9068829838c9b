SELECT
    (row_number() OVER (ORDER BY abs(r) DESC, column_b))::INT AS place,
    column_b AS feature, pairs, r, abs(r) AS strength
FROM ${correlation_matrix}
WHERE column_a = 'target' AND r IS NOT NULL
QUALIFY place <= 5
