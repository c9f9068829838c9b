SELECT
    feature, feature_kind, description,
    count(*) FILTER (verdict = 'missing') AS missing,
    count(*) FILTER (verdict = 'fractional') AS fractional,
    count(*) FILTER (verdict = 'below') AS below,
    count(*) FILTER (verdict = 'above') AS above,
    count(*) FILTER (verdict = 'conforming') AS conforming,
    conforming / nullif(count(verdict), 0) AS conforming_share
FROM feature_catalog LEFT JOIN ${exam_verdicts} USING (feature)
GROUP BY feature, feature_kind, description
