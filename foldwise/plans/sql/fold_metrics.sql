-- uses: logged_scores AS scored, scored_metrics
SELECT unnest(fit), * EXCLUDE (fit) FROM scored_metrics
