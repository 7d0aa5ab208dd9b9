WITH predictions AS (SELECT *, 0.5::DOUBLE AS threshold FROM model_scores), metrics AS {{metrics_of_predictions}}
SELECT v.model_name,
       row_number() OVER (ORDER BY v.pr_auc DESC, v.roc_auc DESC, v.model_name)::INTEGER AS model_rank,
       v.accuracy, v.precision, v.recall, v.f1_score, v.roc_auc, v.pr_auc, v.top10_churners, v.recall_at_top10,
       v.lift_at_top10, t.roc_auc - v.roc_auc AS roc_auc_gap, t.pr_auc - v.pr_auc AS pr_auc_gap,
       t.recall - v.recall AS recall_gap
FROM metrics v LEFT JOIN metrics t ON t.model_name = v.model_name AND t.dataset = 'Train'
WHERE v.dataset = 'Validation'
