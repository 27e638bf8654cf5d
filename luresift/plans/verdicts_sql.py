"""DuckDB SQL equivalents of the exact queries in ``verdicts``."""

from luresift.plans import inputs_sql as shared
from luresift.plans.inputs_sql import (
    DISTINCT_MESSAGES,
    MESSAGES_WITH_VERDICTS,
    NON_BLANK_MESSAGES,
    SCORED_MESSAGES,
)

ANALYZE_INBOX = f"""
SELECT sms_id, language, {shared.PROCESSED_TEXT} AS processed, scam_prob, pred, risk_band, flags, sender_verdict,
       verdict
FROM ({MESSAGES_WITH_VERDICTS})
"""

STRICT_ANALYZE_INBOX = f"SELECT * REPLACE (if(pred = 1, 'SCAM', verdict) AS verdict) FROM ({ANALYZE_INBOX})"

REJECTED_MESSAGES = f"""
SELECT sms_id, sender, arrived_at, if(text IS NULL, 'null_text', 'blank_text') AS reason
FROM ({DISTINCT_MESSAGES}) ANTI JOIN ({NON_BLANK_MESSAGES}) USING (sms_id)
"""

SCORE_CONTENT = f"""
SELECT sms_id, scam_prob, pred, if(pred = 1, 'Scam Content', 'Legit Content') AS content_label,
       if(pred = 1, scam_prob, 1 - scam_prob) AS confidence, risk_band
FROM ({SCORED_MESSAGES})
"""

# Advice per message, excluding the free-text headline, reasons and tips.
ADVICE_CASES = f"""
SELECT sms_id, verdict,
       CASE sender_verdict WHEN 'Unknown' THEN 'no_sender'
            WHEN 'Likely Fake' THEN if(pred = 1, 'fake_sender_scam', 'fake_sender')
            WHEN 'Suspicious' THEN if(pred = 1, 'unverified_sender_scam', 'unverified_sender')
            ELSE if(pred = 1, 'possible_spoofing', 'genuine') END AS advice_case,
       printf('%.1f%%', 100 * scam_prob) AS scam_percent,
       if(verdict = 'LEGITIMATE', [], ['no_call', 'no_link', 'no_secrets', 'report', 'block']) AS tip_topics
FROM ({MESSAGES_WITH_VERDICTS})
"""

TERM_CONTRIBUTIONS = f"""
SELECT sms_id,
       (row_number() OVER (PARTITION BY sms_id ORDER BY round(abs(weight * coef), 9) DESC, feature_id))::INT
           AS term_rank,
       block, term, weight * coef AS contribution, if(weight * coef > 0, 'scam', 'legitimate') AS direction
FROM ({shared.term_weights(NON_BLANK_MESSAGES, "sms_id")}) QUALIFY term_rank <= 12
"""

REVIEW_QUEUE = f"""
SELECT sms_id, row_number() OVER (ORDER BY round(abs(scam_prob - 0.5), 6), sms_id) AS queue_no, scam_prob, text
FROM ({SCORED_MESSAGES})
WHERE scam_prob BETWEEN 0.4 AND 0.6 AND sms_id NOT IN (SELECT sms_id FROM sms_reviews WHERE label IN (0, 1))
"""

VERDICT_MATRIX_COUNTS = f"""
WITH cells AS (
    SELECT pred, unnest(['Legitimate', 'Suspicious', 'Likely Fake', 'Unknown']) AS sender_verdict
    FROM (VALUES (0), (1)) AS classes(pred))
SELECT pred, sender_verdict, {shared.verdict()} AS verdict,
       if(pred = 1, 'SCAM', {shared.verdict()}) AS strict_verdict, count(sms_id) AS n_messages,
       avg(scam_prob) AS mean_scam_prob
FROM cells LEFT JOIN ({MESSAGES_WITH_VERDICTS}) USING (pred, sender_verdict) GROUP BY pred, sender_verdict
"""

DAILY_VERDICT_ROLLUP = f"""
SELECT CASE grouping(arrival_day, language) WHEN 0 THEN 'day_language' WHEN 1 THEN 'day' ELSE 'total' END
           AS grain,
       arrival_day, language, count(*) AS n_messages, count(*) FILTER (verdict = 'SCAM') AS n_scam,
       count(*) FILTER (verdict = 'SUSPICIOUS') AS n_suspicious,
       count(*) FILTER (verdict = 'LEGITIMATE') AS n_legitimate,
       count(*) FILTER (risk_band = 'High') AS n_high_risk,
       count(DISTINCT recipient_id) FILTER (verdict = 'SCAM') AS n_targets
FROM ({MESSAGES_WITH_VERDICTS}) GROUP BY ROLLUP (arrival_day, language)
"""

VERDICTS_AGAINST_REVIEWS = f"""
WITH decided AS (
    SELECT sms_id, label FROM sms_reviews WHERE label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY sms_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
SELECT arrival_day, verdict, count(*) AS n_messages, count(label) AS n_reviewed,
       count(*) FILTER (label = 1) AS n_scam, count(*) FILTER (label = pred) AS n_model_right,
       avg(label) AS scam_share
FROM ({MESSAGES_WITH_VERDICTS}) LEFT JOIN decided USING (sms_id) GROUP BY ALL
"""

# The exact counts that ``approx_daily_reach`` estimates.
DAILY_REACH = f"""
SELECT period, verdict, count(*) AS n_messages, count(DISTINCT sender_key) AS n_senders,
       count(DISTINCT recipient_id) AS n_recipients, count(DISTINCT text) AS n_texts
FROM (SELECT *, unnest([arrival_day::VARCHAR, 'all']) AS period FROM ({MESSAGES_WITH_VERDICTS})) GROUP BY ALL
"""
