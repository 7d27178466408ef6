-- uses: specimen_cells AS cells, repeated_cv_members AS members, all_features AS used, bayes_scores
SELECT row_id, label, fit.fold_no, raw_0, raw_1, prediction FROM bayes_scores WHERE fit.repeat_no = 0
