"""DuckDB SQL equivalents of the ``reviewing`` queries that can be compared exactly."""

from luresift.plans.inputs_sql import MESSAGE_LANGUAGE, SCORED_MESSAGES, SCORED_ROWS


def _build_consensus_iteration(number: int) -> str:
    return f"""
reliabilities_{number} AS MATERIALIZED (
    SELECT reviewer_id, (1 + sum(if(label = 1, belief, 1 - belief))) / (2 + count(*)) AS r
    FROM votes JOIN beliefs_{number - 1} USING (sms_id) GROUP BY reviewer_id),
beliefs_{number} AS MATERIALIZED (
    SELECT sms_id, 1 / (1 + exp(-sum(if(label = 1, 1, -1) * ln(r / (1 - r))))) AS belief
    FROM votes JOIN reliabilities_{number} USING (reviewer_id) GROUP BY sms_id)"""


REVIEW_CONSENSUS = f"""
WITH votes AS MATERIALIZED (
    SELECT sms_id, reviewer_id, label FROM sms_reviews SEMI JOIN inbox_sms USING (sms_id) WHERE label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY sms_id, reviewer_id ORDER BY reviewed_at DESC, review_id DESC) = 1),
beliefs_0 AS MATERIALIZED (
    SELECT sms_id, count(*) AS n_votes, count(*) FILTER (label = 1) AS n_scam_votes, avg(label) AS belief
    FROM votes GROUP BY sms_id),
{",".join(map(_build_consensus_iteration, range(1, 21)))}
SELECT sms_id, n_votes, n_scam_votes, beliefs_20.belief AS scam_belief,
       CASE WHEN round(scam_belief, 6) > 0.6 THEN 'scam' WHEN round(scam_belief, 6) < 0.4 THEN 'legitimate'
            ELSE 'unsettled' END AS consensus
FROM beliefs_0 JOIN beliefs_20 USING (sms_id)
"""

# Reject a class if its conformal p-value (the fraction of its rows with a score at least as extreme
# as the message's) does not exceed the target error rate.
TRIAGE_INBOX = f"""
WITH known AS (SELECT {MESSAGE_LANGUAGE} AS tongue, label, round(scam_prob * 1e9) AS known_score FROM ({SCORED_ROWS})),
messages AS (SELECT sms_id, language, scam_prob, round(scam_prob * 1e9) AS score FROM ({SCORED_MESSAGES})),
tested AS (
    SELECT sms_id, language, scam_prob,
           100 * (1 + count(*) FILTER (label = 0 AND known_score >= score)) <= 1 + count(*) FILTER (label = 0) AS not_0,
           20 * (1 + count(*) FILTER (label = 1 AND known_score <= score)) <= 1 + count(*) FILTER (label = 1) AS not_1
    FROM messages LEFT JOIN known ON tongue = language GROUP BY sms_id, language, scam_prob)
SELECT sms_id, language, scam_prob,
       CASE WHEN not_0 = not_1 THEN 'review' WHEN not_0 THEN 'block' ELSE 'pass' END AS action
FROM tested
"""
