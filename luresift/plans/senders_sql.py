"""DuckDB SQL equivalents of the exact queries in ``senders``."""

from luresift.plans import inputs_sql as shared
from luresift.plans.flags_sql import EMBEDDED_LINKS, EMBEDDED_PHONES, LINK_REPUTATION
from luresift.plans.inputs_sql import (
    DISTINCT_MESSAGES,
    MESSAGES_WITH_VERDICTS,
    with_sender_rating,
)

# Sender check results, excluding the free-text reasons.
SENDER_RATINGS = f"""
SELECT sms_id, sender_key, sender_format, score, sender_verdict FROM ({with_sender_rating(DISTINCT_MESSAGES)})
"""

# Sender findings, excluding the free-text details.
POINTS_PER_FINDING = f"""
WITH senders AS ({with_sender_rating(DISTINCT_MESSAGES)}),
findings AS (
    SELECT *, 'prefix' AS finding, sender_key[:2] AS subject, if(usual_prefix, 2, -1) AS points
    FROM senders WHERE sender_format = 'dlt_header'
    UNION ALL SELECT *, 'code', brand_part, if(known, 3, -1) FROM senders WHERE brand_part IS NOT NULL
    UNION ALL SELECT *, 'format', sender_key, score FROM senders WHERE brand_part IS NULL AND score IS NOT NULL)
SELECT sender_key, finding, subject, points, sender_verdict, count(*) AS n_messages FROM findings GROUP BY ALL
"""

SENDER_REGISTRY_MATCHES = f"""
SELECT sender_key, code, brand, code = brand_part AS is_exact, count(*) AS n_messages
FROM ({with_sender_rating(DISTINCT_MESSAGES)}) JOIN sender_registry ON contains(brand_part, code) GROUP BY ALL
"""

_VALID_CHANGES = f"""
FROM (SELECT * REPLACE (upper({shared.strip_whitespace("code")}) AS code, {shared.to_utc("changed_at")} AS changed_at)
      FROM registry_changes)
WHERE regexp_full_match(code, '[A-Z0-9]+') AND change_kind IN ('upsert', 'delete') AND changed_at IS NOT NULL
"""

SYNC_SENDER_REGISTRY = f"""
WITH deciding AS (
    FROM ({_VALID_CHANGES})
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT code, brand, sector, changed_at,
       if(code IN (SELECT code FROM sender_registry), 'updated', 'added') AS outcome
FROM deciding WHERE change_kind = 'upsert'
UNION ALL SELECT code, brand, sector, NULL, 'kept' FROM sender_registry ANTI JOIN deciding USING (code)
"""

_LISTING_PERIODS = f"""
SELECT code, changed_at AS listed_from,
       lead(changed_at, 1, 'infinity') OVER (PARTITION BY code ORDER BY changed_at, change_id) AS listed_until
FROM (SELECT code, change_kind, changed_at, change_id FROM ({_VALID_CHANGES})
      UNION ALL SELECT code, 'upsert', '-infinity'::TIMESTAMP, 0 FROM sender_registry)
QUALIFY change_kind = 'upsert'
"""

_LISTED_AT_ARRIVAL = "FROM periods WHERE listed_from <= message.arrived_at AND message.arrived_at < listed_until"

SENDER_CHECK_AS_OF = f"""
WITH periods AS ({_LISTING_PERIODS})
SELECT sms_id, sender_key, score, sender_verdict FROM ({with_sender_rating(DISTINCT_MESSAGES, _LISTED_AT_ARRIVAL)})
"""

REGISTRY_HISTORY = f"""
WITH moments AS (
    SELECT code, changed_at, if(change_kind = 'upsert', [brand, sector], NULL) AS listing FROM ({_VALID_CHANGES})
    QUALIFY row_number() OVER (PARTITION BY code, changed_at ORDER BY change_id DESC) = 1
    UNION ALL SELECT code, NULL, [brand, sector] FROM sender_registry),
turns AS (
    SELECT *, lag(listing) OVER (PARTITION BY code ORDER BY changed_at NULLS FIRST) AS earlier FROM moments
    QUALIFY listing IS DISTINCT FROM earlier)
SELECT code, count(listing) OVER in_time AS version, listing[1] AS brand, listing[2] AS sector,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to,
       CASE WHEN changed_at IS NULL THEN 'original' WHEN version = 1 THEN 'added'
            WHEN earlier IS NULL THEN 'relisted' ELSE 'updated' END AS opened_as,
       CASE WHEN lead(listing) OVER in_time IS NOT NULL THEN 'updated'
            WHEN valid_to IS NOT NULL THEN 'withdrawn' END AS closed_as
FROM turns WINDOW in_time AS (PARTITION BY code ORDER BY changed_at NULLS FIRST) QUALIFY listing IS NOT NULL
"""


def _wilson_bound(successes: str, trials: str, sign: str) -> str:
    p = f"(({successes}) / nullif({trials}, 0))"
    n = f"nullif({trials}, 0)"
    margin = f"1.96 * sqrt({p} * (1 - {p}) / {n} + 1.96 ** 2 / (4 * {n} ** 2))"
    return f"({p} + 1.96 ** 2 / (2 * {n}) {sign} {margin}) / (1 + 1.96 ** 2 / {n})"


REGISTRY_PROPOSALS = f"""
WITH decisions AS (
    SELECT sms_id, label FROM sms_reviews WHERE label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY sms_id ORDER BY reviewed_at DESC, review_id DESC) = 1),
messages AS (
    SELECT *, pred = 1 OR sms_id IN (SELECT sms_id FROM ({LINK_REPUTATION}) WHERE rating = 'malicious') AS suspected
    FROM ({with_sender_rating(shared.SCORED_MESSAGES)}) LEFT JOIN decisions USING (sms_id)
    WHERE brand_part IS NOT NULL AND NOT known),
traffic AS MATERIALIZED (
    SELECT brand_part AS code, count(*) AS n_messages, count(DISTINCT arrival_day) AS n_days,
           count(DISTINCT recipient_id) AS n_recipients, count(*) FILTER (coalesce(label = 1, suspected)) AS n_scams,
           count(label) AS n_reviewed, count(*) FILTER (label = 1) AS n_reported
    FROM messages GROUP BY ALL),
sheltered AS (
    SELECT own.code, (sum(other.n_messages) - own.n_messages)::BIGINT AS n_sheltered,
           (sum(other.n_scams) - own.n_scams)::BIGINT AS n_sheltered_scams
    FROM traffic AS own JOIN traffic AS other ON contains(other.code, own.code)
    WHERE own.n_days >= 7 AND own.n_recipients >= 20 GROUP BY own.code, own.n_messages, own.n_scams)
SELECT *, {_wilson_bound("n_scams", "n_messages", "+")} AS scam_share_at_most,
       CASE WHEN n_sheltered IS NULL THEN 'too_new'
            WHEN {_wilson_bound("n_reported", "n_reviewed", "-")} > 0.15 THEN 'reported'
            WHEN {_wilson_bound("n_scams", "n_messages", "-")} > 0.15 THEN 'sends_scams'
            WHEN scam_share_at_most > 0.15 THEN 'undecided'
            WHEN {_wilson_bound("n_scams + n_sheltered_scams", "n_messages + n_sheltered", "+")} > 0.15 THEN 'shelters_scams'
            ELSE 'list' END AS decision
FROM traffic LEFT JOIN sheltered USING (code)
"""

REGISTRY_SYNC_IMPACT = f"""
WITH synced AS ({SYNC_SENDER_REGISTRY}),
afterwards AS (SELECT sms_id, sender_verdict AS new_sender_verdict FROM ({with_sender_rating(DISTINCT_MESSAGES, "FROM synced")}))
SELECT sender_key, sender_verdict AS old_sender_verdict, new_sender_verdict, count(*) AS n_messages,
       count(*) FILTER (verdict <> {shared.verdict("new_sender_verdict")}) AS n_revised
FROM ({MESSAGES_WITH_VERDICTS}) JOIN afterwards USING (sms_id) WHERE sender_verdict <> new_sender_verdict GROUP BY ALL
"""

SENDER_RISK_PROFILE = f"""
SELECT sender_key, sender_verdict, count(*) AS n_messages, count(DISTINCT text) AS n_texts,
       count(DISTINCT recipient_id) AS n_recipients, count(*) FILTER (verdict = 'SCAM') AS n_scam,
       count(*) FILTER (len(flags) > 0) AS n_flagged, avg(scam_prob) AS mean_scam_prob,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       first(language ORDER BY n_in_language DESC, language) AS main_language
FROM (SELECT *, count(*) OVER (PARTITION BY sender_key, language) AS n_in_language FROM ({MESSAGES_WITH_VERDICTS}))
WHERE sender_key IS NOT NULL GROUP BY ALL
"""

BRAND_SPOOFING_REPORT = f"""
WITH passing AS (
    SELECT sms_id, recipient_id, pred, brand_part, code
    FROM ({MESSAGES_WITH_VERDICTS}) JOIN sender_registry ON contains(brand_part, code)
    WHERE sender_verdict = 'Legitimate'
    QUALIFY row_number() OVER (PARTITION BY sms_id ORDER BY length(code) DESC, code) = 1)
SELECT code, brand, count(sms_id) AS n_messages, count(*) FILTER (pred = 1) AS n_spoofed,
       count(*) FILTER (pred = 1 AND brand_part <> code) AS n_lookalike,
       count(DISTINCT recipient_id) FILTER (pred = 1) AS n_targets,
       n_spoofed / nullif(n_messages, 0) AS spoofed_share
FROM sender_registry LEFT JOIN passing USING (code) GROUP BY code, brand
"""

_CONTACTS = f"""
SELECT sms_id, 'phone' AS contact_kind, phone AS contact FROM ({EMBEDDED_PHONES})
UNION SELECT sms_id, 'host', host FROM ({EMBEDDED_LINKS}) WHERE host IS NOT NULL
"""

SCAM_CONTACT_REPORT = f"""
SELECT contact_kind, contact, count(*) AS n_messages, count(*) FILTER (verdict = 'SCAM') AS n_scam,
       count(DISTINCT sender_key) FILTER (verdict = 'SCAM') AS n_senders,
       count(DISTINCT recipient_id) FILTER (verdict = 'SCAM') AS n_recipients,
       min(arrived_at) FILTER (verdict = 'SCAM') AS first_seen,
       max(arrived_at) FILTER (verdict = 'SCAM') AS last_seen
FROM ({MESSAGES_WITH_VERDICTS}) JOIN ({_CONTACTS}) USING (sms_id) GROUP BY ALL HAVING n_scam > 0
"""

SCAM_SENDER_RINGS = f"""
WITH RECURSIVE covered AS MATERIALIZED (
    SELECT sms_id, sender_key FROM ({MESSAGES_WITH_VERDICTS})
    WHERE pred = 1 AND sender_verdict IN ('Likely Fake', 'Suspicious')),
uses AS (SELECT DISTINCT sender_key, contact_kind, contact FROM covered JOIN ({_CONTACTS}) USING (sms_id)),
linked AS MATERIALIZED (
    SELECT DISTINCT one.sender_key, other.sender_key AS partner
    FROM uses AS one JOIN uses AS other USING (contact_kind, contact)),
reached(origin, sender_key) AS (
    SELECT sender_key, sender_key FROM covered
    UNION SELECT origin, partner FROM reached JOIN linked USING (sender_key) WHERE origin < partner),
members AS (SELECT sender_key, min(origin) AS ring_key FROM reached GROUP BY ALL)
SELECT sender_key, ring_key, count(*) OVER (PARTITION BY ring_key) AS ring_senders,
       (sum(count(*)) OVER (PARTITION BY ring_key))::BIGINT AS ring_messages
FROM members JOIN covered USING (sender_key) GROUP BY sender_key, ring_key
"""

TRUST_BUILDING_SEQUENCES = f"""
WITH covered AS (
    SELECT sender_key, recipient_id, sms_id, sent_at, pred FROM ({MESSAGES_WITH_VERDICTS})
    WHERE sender_verdict = 'Likely Fake' AND sent_at IS NOT NULL),
strikes AS (
    SELECT sender_key, recipient_id, sms_id AS strike_sms_id, sent_at AS strike_at FROM covered WHERE pred = 1
    QUALIFY row_number() OVER (PARTITION BY sender_key, recipient_id ORDER BY sent_at, sms_id) = 1)
SELECT sender_key, recipient_id, strike_sms_id, strike_at, count(*) AS n_openers,
       max(epoch_us(strike_at) - epoch_us(sent_at)) // 1000000 AS lead_seconds
FROM strikes JOIN covered USING (sender_key, recipient_id) WHERE sent_at < strike_at GROUP BY ALL
"""
