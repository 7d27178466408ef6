-- uses: checked_specimens, specimen_classes, stream_naive_bayes
WITH waiting AS (
    SELECT row_id, features, fault FROM checked_specimens WHERE coalesce(class_name, '') = ''
), scores AS (
    SELECT row_id,
           max(log_prior) FILTER (label = 0) + sum(amount * log_weight) FILTER (label = 0) AS raw_0,
           max(log_prior) FILTER (label = 1) + sum(amount * log_weight) FILTER (label = 1) AS raw_1
    FROM (SELECT row_id, unnest(range(64)) AS feature_idx, unnest(features) AS amount
          FROM waiting WHERE fault IS NULL)
    JOIN stream_naive_bayes USING (feature_idx)
    GROUP BY row_id
)
SELECT row_id, CASE WHEN fault IS NULL THEN 'scored' ELSE 'refused' END AS status,
       raw_0, raw_1, class_name AS predicted_class
FROM waiting LEFT JOIN scores USING (row_id) LEFT JOIN specimen_classes ON label = (raw_1 > raw_0)::INTEGER
