"""DuckDB SQL equivalents of the ``evaluation`` queries."""

from luresift.plans.inputs_sql import FLAG_CATALOGUE, SCORED_ROWS, flagged, safe_divide

_CONFUSION_COUNTS = """
count(*) FILTER (label = 0 AND pred = 0) AS tn, count(*) FILTER (label = 0 AND pred = 1) AS fp,
count(*) FILTER (label = 1 AND pred = 0) AS fn, count(*) FILTER (label = 1 AND pred = 1) AS tp
"""
_ACCURACY = safe_divide("tn + tp", "tn + fp + fn + tp")
_PRECISION = safe_divide("tp", "tp + fp")
_RECALL = safe_divide("tp", "tp + fn")
_F1 = safe_divide("2 * tp", "2 * tp + fp + fn")

TOP_MODEL_FEATURES = """
SELECT side,
       (row_number() OVER (PARTITION BY side ORDER BY if(side = 'scam', -coef, coef), feature_id))::INT
           AS feature_rank,
       block, term, coef, abs(coef) AS strength
FROM (SELECT *, unnest(['scam', 'legitimate']) AS side FROM model_terms WHERE block IN ('word', 'char'))
QUALIFY feature_rank <= 12
"""

CORPUS_MODEL_REPORT = f"""
WITH predicted AS ({SCORED_ROWS}), cells AS (SELECT {_CONFUSION_COUNTS} FROM predicted)
SELECT 'corpus' AS section, unnest(['total', 'scam', 'legitimate']) AS item,
       unnest([tn + fp + fn + tp, fn + tp, tn + fp])::DOUBLE AS figure
FROM cells
UNION ALL SELECT 'language', language, count(*) FROM predicted WHERE language IS NOT NULL GROUP BY language
UNION ALL SELECT 'metrics', unnest(['tn', 'fp', 'fn', 'tp', 'accuracy', 'precision', 'recall']),
                 unnest([tn, fp, fn, tp, {_ACCURACY}, {_PRECISION}, {_RECALL}]) FROM cells
UNION ALL SELECT 'top_' || side, block || ':' || term, if(side = 'scam', coef, strength)
          FROM ({TOP_MODEL_FEATURES})
"""

CLASSIFICATION_REPORT = f"""
WITH cells AS (SELECT {_CONFUSION_COUNTS} FROM ({SCORED_ROWS})),
views AS (SELECT 'Scam' AS item, * FROM cells UNION ALL SELECT 'Legitimate', tp, fn, fp, tn FROM cells),
classes AS (
    SELECT item, {_PRECISION} AS precision_score, {_RECALL} AS recall_score, {_F1} AS f1_score,
           tp + fn AS support
    FROM views)
FROM classes
UNION ALL SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
          FROM classes
UNION ALL SELECT 'weighted avg', {safe_divide("sum(precision_score * support)", "sum(support)")},
                 {safe_divide("sum(recall_score * support)", "sum(support)")},
                 {safe_divide("sum(f1_score * support)", "sum(support)")}, sum(support)::BIGINT
          FROM classes
UNION ALL SELECT 'accuracy', {_ACCURACY}, {_ACCURACY}, {_ACCURACY}, tn + fp + fn + tp FROM cells
"""

METRICS_BY_LANGUAGE = f"""
SELECT *, {_ACCURACY} AS accuracy, {_PRECISION} AS scam_precision, {_RECALL} AS scam_recall, {_F1} AS f1
FROM (SELECT coalesce(language, 'unknown') AS language, {_CONFUSION_COUNTS} FROM ({SCORED_ROWS}) GROUP BY 1)
"""

MISCLASSIFIED_MESSAGES = f"""
SELECT msg_id, if(label = 0, 'false_positive', 'false_negative') AS error_kind, scam_prob, language, text, flags
FROM ({flagged(SCORED_ROWS)}) WHERE pred <> label
"""

THRESHOLD_SWEEP = f"""
WITH called AS (
    SELECT threshold_pct::INT AS threshold_pct, label, (scam_prob > threshold_pct / 100)::INT AS pred
    FROM range(101) AS thresholds(threshold_pct) LEFT JOIN ({SCORED_ROWS}) ON true)
SELECT *, {_PRECISION} AS scam_precision, {_RECALL} AS scam_recall, {_F1} AS f1
FROM (SELECT threshold_pct, {_CONFUSION_COUNTS} FROM called GROUP BY ALL)
"""

RULES_VERSUS_MODEL = f"""
WITH rules AS (
    SELECT flag AS raised, unnest([flag, 'any', if(severity = 'high', 'any_high', 'any')]) AS rule
    {FLAG_CATALOGUE}),
fired AS (
    SELECT DISTINCT rule, msg_id, label, pred
    FROM rules LEFT JOIN ({flagged(SCORED_ROWS)}) ON list_contains(flags, raised))
SELECT rule AS flag, tn + fp + fn + tp AS n_flagged, tp AS n_both, fn AS n_rescued, tn AS n_new_alarms,
       fp AS n_shared_alarms
FROM (SELECT rule, {_CONFUSION_COUNTS} FROM fired GROUP BY ALL)
"""
