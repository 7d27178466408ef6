-- uses: valid_predictions
WITH steps AS (
    SELECT struct_pack(run_id, n_features, repeat_no, model_name, param_idx) AS curve,
           round(raw_1 - raw_0, 6) AS threshold,
           count(*) FILTER (label = 1) AS ones,
           count(*) FILTER (label = 0) AS zeros
    FROM valid_predictions GROUP BY ALL
), points AS (
    SELECT curve, row_number() OVER falling AS point_no, threshold,
           (sum(ones) OVER falling)::BIGINT AS tp,
           (sum(zeros) OVER falling)::BIGINT AS fp,
           sum(ones) OVER (PARTITION BY curve) AS p,
           sum(zeros) OVER (PARTITION BY curve) AS n
    FROM steps
    WINDOW falling AS (PARTITION BY curve ORDER BY threshold DESC)
)
SELECT unnest(curve), point_no, threshold, tp, fp,
       tp / p AS true_positive_rate,
       fp / n AS false_positive_rate,
       row_number() OVER (PARTITION BY curve ORDER BY tp * n - fp * p DESC, threshold DESC) = 1 AS is_best
FROM points
WHERE p > 0 AND n > 0
