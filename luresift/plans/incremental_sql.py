"""DuckDB batch queries that compute the final ``incremental`` tables from the full input."""

from luresift.plans.corpus_sql import BUILD_CORPUS
from luresift.plans.inputs_sql import (
    DISTINCT_MESSAGES,
    MESSAGES_WITH_VERDICTS,
    NON_BLANK_MESSAGES,
    SCORED_MESSAGES,
    verdict,
)
from luresift.plans.senders_sql import SENDER_CHECK_AS_OF

STREAM_ANALYZE_INBOX = f"""
SELECT sms_id, language, scam_prob, pred, risk_band, flags, sender_verdict, verdict FROM ({MESSAGES_WITH_VERDICTS})
"""

STREAM_LIVE_REGISTRY_VERDICTS = f"""
SELECT sms_id, sender_key, score, sender_verdict, scam_prob, pred, {verdict()} AS verdict
FROM ({SCORED_MESSAGES}) JOIN ({SENDER_CHECK_AS_OF}) USING (sms_id)
"""

STREAM_HOURLY_VERDICTS = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, verdict, count(*) AS n_messages,
       count(*) FILTER (len(flags) > 0) AS n_flagged, avg(scam_prob) AS mean_scam_prob
FROM ({MESSAGES_WITH_VERDICTS}) WHERE sent_at IS NOT NULL GROUP BY ALL
"""

STREAM_SCAM_BURSTS = f"""
WITH paused AS (
    SELECT sender_key, recipient_id, sent_at,
           sent_at > lag(sent_at) OVER (PARTITION BY sender_key ORDER BY sent_at) + INTERVAL 30 MINUTE AS is_break
    FROM ({MESSAGES_WITH_VERDICTS}) WHERE verdict = 'SCAM' AND sent_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY sender_key ORDER BY sent_at) AS burst FROM paused)
SELECT sender_key, min(sent_at) AS burst_start, max(sent_at) AS burst_end, count(*) AS n_messages,
       count(DISTINCT recipient_id) AS n_recipients
FROM numbered GROUP BY sender_key, burst HAVING n_messages >= 3
"""

STREAM_DEDUP_TEXTS = f"""
SELECT sms_id, text, sender, arrived_at FROM ({NON_BLANK_MESSAGES})
QUALIFY row_number() OVER (PARTITION BY text ORDER BY arrived_at, sms_id) = 1
"""

STREAM_LATE_ROWS = f"""
WITH messages AS (SELECT *, coalesce(sent_at <= arrived_at, false) AS timed FROM ({DISTINCT_MESSAGES})),
with_cutoff AS (
    SELECT *, (SELECT max(sent_at) - INTERVAL 10 MINUTE FROM messages AS earlier
               WHERE earlier.timed AND earlier.arrival_day < messages.arrival_day) AS cutoff
    FROM messages)
SELECT arrival_day, cutoff, count(*) FILTER (timed AND (cutoff IS NULL OR sent_at > cutoff)) AS n_accepted,
       count(*) FILTER (timed AND sent_at <= cutoff) AS n_late, count(*) FILTER (NOT timed) AS n_untimed
FROM with_cutoff GROUP BY ALL
"""

STREAM_CLOSED_HOURS = f"""
WITH timed AS (SELECT * FROM ({DISTINCT_MESSAGES}) WHERE sent_at <= arrived_at),
hours AS (
    SELECT date_trunc('hour', sent_at) AS hour_start, verdict, count(*) AS n_messages,
           count(DISTINCT recipient_id) AS n_recipients
    FROM ({MESSAGES_WITH_VERDICTS}) JOIN ({STREAM_LATE_ROWS}) USING (arrival_day)
    WHERE sent_at <= arrived_at AND (cutoff IS NULL OR sent_at > cutoff) GROUP BY ALL),
dated AS (
    SELECT *, (SELECT min(arrival_day) FROM timed WHERE sent_at >= hour_start + INTERVAL 70 MINUTE) AS closed_on
    FROM hours)
SELECT * FROM dated WHERE closed_on IS NOT NULL
"""

STREAM_RECENT_REDELIVERIES = (
    f"SELECT * EXCLUDE (arrival_day) FROM ({DISTINCT_MESSAGES})"
)

STREAM_FEED_INGEST = BUILD_CORPUS

DAILY_VERDICT_UPSERT = f"""
SELECT coalesce(sender_key, '') AS sender_key, text, count(*) AS n_messages, min(arrived_at) AS first_seen,
       max(arrived_at) AS last_seen, min(scam_prob) AS scam_prob, min(verdict) AS verdict
FROM ({MESSAGES_WITH_VERDICTS}) GROUP BY 1, 2
"""
