-- uses: pooled_scores AS scored, scored_metrics
SELECT unnest(fit), tp, fp, fn, tn, accuracy, f1, strftime(latest, '%Y-%m-%d %H:%M:%S') AS last_logged_at
FROM scored_metrics JOIN (SELECT fit, max(logged_at) AS latest FROM scored GROUP BY fit) USING (fit)
