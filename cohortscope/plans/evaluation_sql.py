"""DuckDB SQL equivalents of the ``evaluation`` queries."""

VALID_PREDICTIONS_CTE = (
    "judged AS (FROM model_scores WHERE label IN (0, 1) AND prediction IN (0, 1))"
)
VALID_SCORES_CTE = (
    "scored AS (FROM model_scores WHERE label IN (0, 1) AND isfinite(score))"
)
ACCURACY_EXPR = "avg((label = prediction)::INT)"
F1_EXPR = (
    "coalesce(2 * sum(label * prediction) / nullif(sum(label + prediction), 0), 0)"
)

MEAN_F1_CTE = """means AS (
    SELECT *, CASE WHEN len(fold_f1) = 5 AND len([f FOR f IN fold_f1 IF f BETWEEN 0 AND 1]) = 5
                   THEN round(list_sum(fold_f1) / 5, 9) END AS mean_f1
    FROM search_trials)"""


def _rank_sum_auc(source: str, group_keys: str) -> str:
    """Build a subquery with accuracy, F1 and ROC AUC (via Mann-Whitney U) per group."""
    return f"""(
    SELECT {group_keys}, count(*) AS n_rows, {ACCURACY_EXPR} AS accuracy, {F1_EXPR} AS f1,
           sum(label)::BIGINT AS pos, sum(1 - label)::BIGINT AS neg,
           (sum(label * middle) - pos * (pos + 1) / 2) / nullif(pos * neg, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS middle
          FROM {source})
    GROUP BY {group_keys})"""


MODEL_SCORECARD = f"""
WITH {VALID_PREDICTIONS_CTE}, scores AS (
    SELECT model_tag, count(*) AS n, {ACCURACY_EXPR} AS accuracy, {F1_EXPR} AS f1 FROM judged GROUP BY 1)
SELECT model_tag, coalesce(n, 0) AS n_rows, logged - n_rows AS n_skipped, accuracy,
       coalesce(f1, 0) AS f1
FROM (SELECT model_tag, count(*) AS logged FROM model_scores GROUP BY 1)
LEFT JOIN scores USING (model_tag)
"""

CLASSIFICATION_REPORT = f"""
WITH {VALID_PREDICTIONS_CTE}, counts AS (
    SELECT model_tag, c, count(*) FILTER (label = c) AS support,
           count(*) FILTER (prediction = c) AS predicted,
           count(*) FILTER (label = c AND prediction = c) AS hits
    FROM (SELECT *, unnest([0, 1]) AS c FROM judged) GROUP BY model_tag, c
), classes AS (
    SELECT *, coalesce(hits / nullif(predicted, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM counts WHERE support + predicted > 0)
SELECT model_tag, c::VARCHAR AS report_row, p AS precision_score, r AS recall_score,
       f AS f1_score, support
FROM classes
UNION ALL
SELECT model_tag, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_tag, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support), sum(support)::BIGINT
FROM classes GROUP BY 1
UNION ALL
SELECT model_tag, 'accuracy', NULL, NULL, {ACCURACY_EXPR}, count(*) FROM judged GROUP BY 1
"""

CONFUSION_MATRIX_WIDE = f"""
WITH {VALID_PREDICTIONS_CTE}
SELECT model_tag, c AS label, count(*) FILTER (j.label = c AND prediction = 0) AS predicted_0,
       count(*) FILTER (j.label = c AND prediction = 1) AS predicted_1
FROM (SELECT *, unnest([0, 1]) AS c FROM judged) j GROUP BY model_tag, c
"""

CONFUSION_MATRIX = f"""
WITH {VALID_PREDICTIONS_CTE}
SELECT model_tag, cell // 2 AS label, cell % 2 AS prediction, count(*) FILTER (own = cell) AS n_rows
FROM (SELECT model_tag, 2 * label + prediction AS own, unnest([0, 1, 2, 3]) AS cell FROM judged)
GROUP BY model_tag, cell
"""

FOLD_F1_SUMMARY = f"""
WITH {VALID_PREDICTIONS_CTE}, folds AS (SELECT model_tag, fold, {F1_EXPR} AS f1 FROM judged GROUP BY model_tag, fold)
SELECT model_tag, count(fold)::INT AS n_folds, avg(f1) FILTER (fold IS NOT NULL) AS cv_f1,
       min(f1) FILTER (fold IS NOT NULL) AS min_f1, max(f1) FILTER (fold IS NOT NULL) AS max_f1,
       max(f1) FILTER (fold IS NULL) AS holdout_f1
FROM folds GROUP BY model_tag
"""

ROC_CURVE = f"""
WITH {VALID_SCORES_CTE}, steps AS (
    SELECT model_tag, score, sum(1 - label) AS neg, sum(label) AS pos FROM scored GROUP BY ALL
), kept AS (
    SELECT model_tag, score AS threshold, (sum(neg) OVER w)::BIGINT AS fp,
           (sum(pos) OVER w)::BIGINT AS tp
    FROM steps
    WINDOW w AS (PARTITION BY model_tag ORDER BY score DESC)
    QUALIFY row_number() OVER w = 1
         OR neg IS DISTINCT FROM lead(neg) OVER w OR pos IS DISTINCT FROM lead(pos) OVER w
    UNION ALL
    SELECT DISTINCT model_tag, 'infinity'::DOUBLE, 0, 0 FROM steps)
SELECT model_tag,
       row_number() OVER (PARTITION BY model_tag ORDER BY threshold DESC) - 1 AS point_no,
       threshold, fp, tp, fp / nullif(max(fp) OVER (PARTITION BY model_tag), 0) AS fpr,
       tp / nullif(max(tp) OVER (PARTITION BY model_tag), 0) AS tpr
FROM kept
"""

ROC_AUC = f"""
WITH {VALID_SCORES_CTE}
SELECT model_tag, coalesce(pos, 0) AS n_positive, coalesce(neg, 0) AS n_negative, auc
FROM (SELECT DISTINCT model_tag FROM model_scores)
LEFT JOIN {_rank_sum_auc("scored", "model_tag")} USING (model_tag)
"""

SITE_MODEL_SCORECARD = f"""
WITH {VALID_PREDICTIONS_CTE}, located AS (
    SELECT j.*, site_id FROM judged j LEFT JOIN exams USING (exam_id) WHERE isfinite(score))
SELECT model_tag, site_id, n_rows, accuracy, f1, auc
FROM {_rank_sum_auc("located", "model_tag, site_id")}
"""

SEARCH_CANDIDATE_RANKING = f"""
WITH {MEAN_F1_CTE}
SELECT trial_id, search_id, mean_f1,
       if(mean_f1 IS NULL, NULL,
          rank() OVER (PARTITION BY search_id ORDER BY mean_f1 DESC NULLS LAST))::INT AS f1_rank,
       mean_f1 IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY search_id ORDER BY mean_f1 DESC NULLS LAST, trial_id) AS is_best
FROM means
"""

JOINT_GRID_CANDIDATES = f"""
WITH winners AS (
    SELECT search_id, n_estimators AS n, max_depth AS d, min_samples_leaf AS l,
           max_features AS f, min_samples_split AS s
    FROM search_trials SEMI JOIN (FROM ({SEARCH_CANDIDATE_RANKING}) WHERE is_best) USING (trial_id)
), a AS (SELECT *, unnest([true, false]) AS bootstrap FROM winners
), b AS (
    SELECT *, unnest(if(d IS NULL, [NULL, 10, 15], [greatest(3, d - 2), d, d + 2])) AS max_depth
    FROM a
), c AS (SELECT *, unnest([f, if(f = 'sqrt', '0.5', 'sqrt')]) AS max_features FROM b
), e AS (SELECT *, unnest([greatest(1, l - 1), l]) AS min_samples_leaf FROM c
), g AS (SELECT *, unnest([s, 2, 5, 10]) AS min_samples_split FROM e
), h AS (SELECT DISTINCT *, unnest([greatest(50, n - 100), n, n + 100]) AS n_estimators FROM g)
SELECT search_id,
       row_number() OVER (
           PARTITION BY search_id
           ORDER BY bootstrap DESC, max_depth NULLS FIRST, max_features <> f, min_samples_leaf,
                    min_samples_split, n_estimators)::INT AS candidate_no,
       n_estimators, max_depth, min_samples_leaf, max_features, min_samples_split, bootstrap
FROM h
"""
