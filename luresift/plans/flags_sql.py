"""DuckDB SQL equivalents of the ``flags`` queries that can be compared exactly."""

from luresift.plans import inputs_sql as shared
from luresift.plans.inputs_sql import (
    VALID_LABELLED_ROWS,
    FLAG_CATALOGUE,
    NON_BLANK_MESSAGES,
    flagged,
)

_FLAGGED_MESSAGES = flagged(NON_BLANK_MESSAGES)

KEYWORD_FLAGS = f"SELECT sms_id, urgency, kyc_block, prize FROM ({_FLAGGED_MESSAGES})"

ACTION_LURE_FLAGS = (
    f"SELECT sms_id, call_action, refund_trick FROM ({_FLAGGED_MESSAGES})"
)

CREDENTIAL_REQUESTS = (
    f"SELECT sms_id, otp_pin FROM ({_FLAGGED_MESSAGES}) WHERE otp_pin IS NOT NULL"
)

EMBEDDED_PHONES = f"""
SELECT sms_id, generate_subscripts(found, 1)::INT AS phone_no, unnest(found) AS phone
FROM (SELECT sms_id, {shared.PHONES} AS found FROM ({NON_BLANK_MESSAGES}))
"""

EMBEDDED_LINKS = rf"""
WITH links AS (
    SELECT sms_id, generate_subscripts(found, 1)::INT AS link_no, unnest(found) AS link
    FROM (SELECT sms_id, {shared.LINKS} AS found FROM ({NON_BLANK_MESSAGES})))
SELECT *, nullif(rtrim(regexp_extract(regexp_replace(lower(link), '^(https?://)?(www\.)?', ''), '^[a-z0-9.-]*'),
                       '.'), '') AS host
FROM links
"""

_RATINGS = f"""
SELECT lower({shared.strip_whitespace("host")}) AS listed_host, rating FROM host_reputation
WHERE listed_host <> '' AND rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listed_host ORDER BY checked_at DESC, check_id DESC) = 1
"""

LINK_REPUTATION = f"""
WITH ratings AS ({_RATINGS})
SELECT sms_id, link_no, host, listed_host, coalesce(rating, 'unknown') AS rating
FROM ({EMBEDDED_LINKS}) LEFT JOIN ratings ON ends_with('.' || host, '.' || listed_host)
QUALIFY row_number() OVER (PARTITION BY sms_id, link_no ORDER BY length(listed_host) DESC) = 1
"""

LINK_REPUTATION_AS_OF = f"""
WITH checks AS (
    SELECT lower({shared.strip_whitespace("host")}) AS domain, rating, {shared.to_utc("checked_at")} AS checked_at, check_id
    FROM host_reputation WHERE domain <> '' AND rating IS NOT NULL),
rated AS (
    SELECT *, coalesce((
        SELECT checks.rating FROM checks WHERE ends_with('.' || host, '.' || domain) AND checked_at <= arrived_at
        ORDER BY length(domain) DESC, checked_at DESC, check_id DESC LIMIT 1), 'unknown') AS rating_then
    FROM ({LINK_REPUTATION}) JOIN ({NON_BLANK_MESSAGES}) USING (sms_id))
SELECT sms_id, link_no, host, recipient_id, arrived_at, rating_then, listed_host, rating AS rating_now,
       (SELECT min(checked_at) FROM checks
        WHERE domain = listed_host AND checks.rating = 'malicious' AND checked_at > arrived_at
          AND rated.rating = 'malicious' AND rating_then <> 'malicious') AS exposed_at
FROM rated
"""

_UNRATED_HOSTS = f"""
SELECT host, count(DISTINCT sms_id) AS n_messages, min(arrived_at) AS first_seen
FROM ({LINK_REPUTATION}) JOIN ({NON_BLANK_MESSAGES}) USING (sms_id)
WHERE listed_host IS NULL AND host IS NOT NULL GROUP BY host
"""

# DuckDB measures edit distance in bytes. Link hosts are ASCII, so a one-byte placeholder
# can safely replace each non-ASCII code point.
LOOKALIKE_HOSTS = f"""
WITH unrated AS ({_UNRATED_HOSTS}),
compared AS (
    SELECT *, levenshtein(host, regexp_replace(listed_host, '[^[:ascii:]]', '?', 'g'))::INT AS distance
    FROM unrated, ({_RATINGS}))
SELECT host, listed_host AS checked_host, distance, rating,
       (row_number() OVER (PARTITION BY host ORDER BY distance, listed_host))::INT AS match_rank, n_messages, first_seen
FROM compared WHERE distance IN (1, 2)
"""


def _labels_before_suffix(host: str) -> str:
    suffix_label_count = rf"if(regexp_matches({host}, '\.(ac|co|com|edu|gov|net|nic|org)\.[a-z][a-z]$'), 2, 1)"
    return f"string_split({host}, '.')[:-1 - {suffix_label_count}]"


def _domain(host: str) -> str:
    return f"string_split({host}, '.')[len({_labels_before_suffix(host)}):]"


def _skeleton(name: str) -> str:
    return f"replace(replace(translate(strip_accents({name}), '01345i-', 'oleasl'), 'rn', 'm'), 'vv', 'w')"


IMPERSONATING_HOSTS = f"""
WITH named AS (SELECT listed_host, ({_labels_before_suffix("listed_host")})[-1] AS name FROM ({_RATINGS}) WHERE rating = 'clean'),
sites AS (
    SELECT {_skeleton("name")} AS look, min(listed_host) AS site, arg_min(name, listed_host) AS site_name,
           count(*) AS n_sites
    FROM named GROUP BY look HAVING length(look) >= 5),
host_labels AS (
    SELECT *, unnest(own) AS part, generate_subscripts(own, 1) = len(own) AS is_registered
    FROM (SELECT *, {_labels_before_suffix("host")} AS own FROM ({_UNRATED_HOSTS}))
    ANTI JOIN named ON {_domain("host")} = {_domain("listed_host")}),
words AS (SELECT *, unnest([part] || string_split(part, '-')) AS worn_as FROM host_labels)
SELECT host, site, n_sites, worn_as, worn_as <> site_name AS is_respelled,
       CASE WHEN NOT is_registered THEN 'subdomain' WHEN worn_as = part THEN 'own_name' ELSE 'added_words' END AS trick,
       n_messages, first_seen
FROM words JOIN sites ON {_skeleton("worn_as")} = look
QUALIFY row_number() OVER (
    PARTITION BY host, site ORDER BY trick = 'subdomain', trick = 'added_words', is_respelled, worn_as) = 1
"""

# The red flag checklist, excluding the free-text explanations.
RAISED_FLAGS = f"""
SELECT sms_id, flag_no, flag, severity, if(flag = 'url', NULL, matches[flag_no]) AS evidence
FROM ({_FLAGGED_MESSAGES}) JOIN ({FLAG_CATALOGUE}) ON list_contains(flags, flag)
"""

RED_FLAG_PREVALENCE = f"""
WITH tested AS (
    SELECT coalesce(language, 'unknown') AS language, label, flags, unnest(flag_names) AS flag
    FROM ({flagged(VALID_LABELLED_ROWS)}))
SELECT language, label, flag, severity, count(*) AS n_messages,
       count(*) FILTER (list_contains(flags, flag)) AS n_flagged, n_flagged / n_messages AS flagged_share
FROM tested JOIN ({FLAG_CATALOGUE}) USING (flag) GROUP BY language, label, flag, severity
"""
