-- uses: checked_specimens, specimen_samples
SELECT row_id,
       class_name,
       coalesce(fault, CASE WHEN class_name <> '' THEN 'extra_class' ELSE 'no_class' END) AS reason,
       (CASE fault
            WHEN 'not_finite'
                THEN list_position(list_transform(features, lambda x: x IS NULL OR NOT isfinite(x)), true)
            WHEN 'negative' THEN list_position(list_transform(features, lambda x: x < 0), true)
        END - 1)::INTEGER AS feature_idx
FROM checked_specimens
WHERE row_id NOT IN (SELECT row_id FROM specimen_samples)
