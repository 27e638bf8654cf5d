"""SQL fragments shared by the DuckDB reference queries. All timestamps are timezone-naive UTC.

The reference queries favour simplicity over performance, so that they validate the Spark
queries independently instead of duplicating their implementation.
"""

SPACE = r"\t-\r\x{85}\p{Z}"
WORD = r"\p{L}\p{N}_"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts ``timestamp`` to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, defaulting to 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def count_script_chars(start_hex: str, end_hex: str) -> str:
    """Return SQL that counts the code points of the ``text`` column within an inclusive hexadecimal range."""
    return rf"len(regexp_extract_all(text, '[\x{{{start_hex}}}-\x{{{end_hex}}}]'))"


N_DEVANAGARI = count_script_chars("0900", "097F")
N_TELUGU = count_script_chars("0C00", "0C7F")
N_TAMIL = count_script_chars("0B80", "0BFF")
N_LATIN = "len(regexp_extract_all(text, '[a-zA-Z]'))"

CORPUS_LANGUAGE = f"""
CASE WHEN {N_DEVANAGARI} > 0 THEN if({N_LATIN} > 0, 'Mixed-Hindi', 'Hindi')
     WHEN {N_TELUGU} > 0 THEN if({N_LATIN} > 0, 'Mixed-Telugu', 'Telugu')
     WHEN {N_TAMIL} > 0 THEN if({N_LATIN} > 0, 'Mixed', 'Tamil')
     ELSE 'English' END
"""

MESSAGE_LANGUAGE = f"""
CASE WHEN {N_DEVANAGARI} > 5 THEN if({N_LATIN} > 5, 'Mixed (Hindi + English)', 'Hindi')
     WHEN {N_TELUGU} > 5 THEN if({N_LATIN} > 5, 'Mixed (Telugu + English)', 'Telugu')
     WHEN {N_TAMIL} > 5 THEN if({N_LATIN} > 5, 'Mixed (Tamil + English)', 'Tamil')
     ELSE 'English' END
"""

PROCESSED_TEXT = rf"""
trim(regexp_replace(
    regexp_replace(lower(coalesce(text, 'nan')), '(http|www\.|bit\.ly/)[^{SPACE}]+', ' urltoken ', 'g'),
    '[^{WORD}\x{{0900}}-\x{{0AFF}}\x{{0B80}}-\x{{0D7F}}]+', ' ', 'g'))
"""

DISTINCT_MESSAGES = f"""
SELECT DISTINCT sms_id, recipient_id, sender, text, {to_utc("sent_at")} AS sent_at,
       {to_utc("arrived_at")} AS arrived_at, {to_utc("arrived_at")}::DATE AS arrival_day
FROM inbox_sms
"""

NON_BLANK_MESSAGES = (
    f"SELECT * FROM ({DISTINCT_MESSAGES}) WHERE {strip_whitespace('text')} <> ''"
)

VALID_LABELLED_ROWS = "SELECT * FROM labelled_sms WHERE label IN (0, 1)"


def word_counts(query: str, key: str) -> str:
    """Return SQL that counts word unigrams and bigrams in ``query`` rows as ``(key, term, tf)``."""
    return f"""
    WITH tokenized AS (SELECT {key}, regexp_extract_all({PROCESSED_TEXT}, '[{WORD}]{{2,}}') AS tokens FROM ({query})),
    neighbours AS (SELECT {key}, unnest(tokens) AS token, unnest(tokens[2:]) AS next_token FROM tokenized),
    occurrences AS (SELECT {key}, unnest([token, token || ' ' || next_token]) AS term FROM neighbours)
    SELECT {key}, term, count(*)::INT AS tf FROM occurrences WHERE term IS NOT NULL GROUP BY ALL
    """


def char_counts(query: str, key: str) -> str:
    """Return SQL that counts character n-grams in ``query`` rows as ``(key, term, tf)``."""
    return f"""
    WITH words AS (SELECT {key}, ' ' || unnest(string_split({PROCESSED_TEXT}, ' ')) || ' ' AS word FROM ({query})),
    starts AS (SELECT {key}, word, unnest(range(1, length(word))) AS start FROM words WHERE word <> '  '),
    runs AS (SELECT {key}, word, start, unnest([2, 3, 4]) AS n FROM starts)
    SELECT {key}, substring(word, start, n) AS term, count(*)::INT AS tf
    FROM runs WHERE start + n - 1 <= length(word) GROUP BY ALL
    """


def term_counts(query: str, key: str) -> str:
    """Return SQL that unions word and character n-gram counts as ``(block, key, term, tf)``."""
    return f"""
    SELECT 'word' AS block, * FROM ({word_counts(query, key)})
    UNION ALL SELECT 'char', * FROM ({char_counts(query, key)})
    """


def term_weights(query: str, key: str, vocabulary: str = "FROM model_terms") -> str:
    """Return SQL for the in-vocabulary terms of ``query`` rows, with vocabulary columns and TF-IDF ``weight``."""
    return f"""
    SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY {key}, block)) AS weight
    FROM (SELECT *, (1 + ln(tf)) * idf AS raw
          FROM ({term_counts(query, key)}) JOIN ({vocabulary}) USING (block, term))
    """


def with_scores(query: str, key: str) -> str:
    """Return SQL that adds ``scam_prob`` and ``pred`` to ``query`` using ``model_terms``."""
    return f"""
    WITH sums AS (SELECT {key}, sum(weight * coef) AS dot FROM ({term_weights(query, key)}) GROUP BY ALL),
    margins AS (
        SELECT * EXCLUDE (dot), coalesce(dot, 0) + (SELECT coef FROM model_terms WHERE block = 'intercept') AS z
        FROM ({query}) LEFT JOIN sums USING ({key}))
    SELECT *, 1 / (1 + exp(-z)) AS scam_prob, (scam_prob > 0.5)::INT AS pred FROM margins
    """


def with_sender_rating(query: str, codes_query: str = "FROM sender_registry") -> str:
    """Return SQL that adds the sender rating to ``query``.

    ``codes_query`` may be a correlated subquery that references the outer row as ``message``.
    """
    return rf"""
    WITH formed AS (
        SELECT *, nullif(upper({strip_whitespace("sender")}), '') AS sender_key,
               CASE WHEN regexp_full_match(sender_key, '[6-9]\p{{Nd}}{{9}}') THEN 'mobile'
                    WHEN regexp_full_match(sender_key, '\p{{Nd}}{{4,6}}') THEN 'short_code'
                    WHEN regexp_full_match(sender_key, '[A-Z]{{2}}-[A-Z0-9]+') THEN 'dlt_header'
                    WHEN regexp_full_match(sender_key, '[A-Z0-9]+') THEN 'alphanumeric'
                    WHEN sender_key IS NOT NULL THEN 'other' END AS sender_format,
               CASE sender_format WHEN 'dlt_header' THEN sender_key[4:]
                                  WHEN 'alphanumeric' THEN sender_key END AS brand_part
        FROM ({query})),
    checked AS (
        SELECT *, EXISTS (FROM ({codes_query}) WHERE contains(message.brand_part, code)) AS known,
               sender_key[:2] IN ('VM', 'VD', 'AD', 'DM', 'BK', 'TM', 'IM', 'TA', 'TB', 'JD', 'JK', 'CP', 'BP',
                                  'FP', 'HP') AS usual_prefix
        FROM formed AS message)
    SELECT *,
           CASE sender_format WHEN 'mobile' THEN -4 WHEN 'short_code' THEN 1 WHEN 'other' THEN -2
                              WHEN 'dlt_header' THEN if(usual_prefix, 2, -1) + if(known, 3, -1)
                              WHEN 'alphanumeric' THEN if(known, 3, -1) END AS score,
           CASE WHEN score >= 3 THEN 'Legitimate' WHEN score >= 0 THEN 'Suspicious'
                WHEN score < 0 THEN 'Likely Fake' ELSE 'Unknown' END AS sender_verdict
    FROM checked
    """


# DuckDB regexes do not support lookaround, so these word boundaries consume the adjacent character.
_WORD_START = f"(?i)(?:^|[^{WORD}])"
_WORD_END = f"(?:[^{WORD}]|$)"
_WORD_SEPARATOR = rf"[^{WORD}\n]"


def _extract_phrase(pattern: str) -> str:
    return f"nullif(regexp_extract(text, '{_WORD_START}({pattern}){_WORD_END}', 1), '')"


_URGENCY = _extract_phrase(
    "urgent|immediately|now|asap|hurry|expire[sd]?|last.?chance|today.?only"
)
_KYC_BLOCK = _extract_phrase("kyc|blocked?|suspend|deactivat|frozen?|locked?")
_PRIZE = _extract_phrase("won|winner|prize|lottery|reward|congratul|claim|lucky")
_CALL_ACTION = _extract_phrase(
    f"(call|contact|click|tap|visit|open|download|install){_WORD_SEPARATOR}.{{0,29}}(link|here|now|below|number|app)"
)
_REFUND_TRICK = _extract_phrase(
    f"(refund|cashback|electricity.?bill|gas.?bill){_WORD_SEPARATOR}(.{{0,38}}{_WORD_SEPARATOR})?(upi|pay|send|transfer)"
)
_CREDENTIAL_REQUEST_PATTERN = (
    f"{_WORD_START}(?:("
    "share.{0,20}(?:otp|pin|cvv|password)|(?:send|enter|provide|give).{0,20}(?:otp|pin)|confirm.{0,20}pin"
    "|otp.{0,30}(?:share|send|required|verify|claim|transfer|receive|unlock|activate)"
    "|pin.{0,20}(?:share|send|required|verify|unlock|activate)|upi.{0,10}pin"
    f")|(cvv){_WORD_END})"
)

PHONES = r"list_filter(regexp_extract_all(text, '\p{Nd}+'), lambda run: regexp_full_match(run, '[6-9]\p{Nd}{9}'))"
LINKS = rf"regexp_extract_all(text, '(?i)(https?://|www\.|bit\.ly/|tinyurl\.com)[^{SPACE}]+')"

FLAG_CATALOGUE = """
FROM (VALUES (1, 'urgency', 'high'), (2, 'otp_pin', 'high'), (3, 'kyc_block', 'high'), (4, 'prize', 'high'),
             (5, 'phone', 'medium'), (6, 'url', 'high'), (7, 'call_action', 'medium'),
             (8, 'refund_trick', 'high')) AS catalogue(flag_no, flag, severity)
"""


def flagged(query: str) -> str:
    """Return SQL that adds a match column per flag, a ``matches`` list of all eight, and the raised ``flags``."""
    return f"""
    WITH matched AS (
        SELECT *, {_URGENCY} AS urgency, {_KYC_BLOCK} AS kyc_block, {_PRIZE} AS prize,
               nullif(regexp_extract(text, '{_CREDENTIAL_REQUEST_PATTERN}', 1) || regexp_extract(text, '{_CREDENTIAL_REQUEST_PATTERN}', 2), '') AS otp_pin,
               nullif(list_aggregate({PHONES}, 'string_agg', ', '), '') AS phone, {LINKS}[1] AS url,
               {_CALL_ACTION} AS call_action, {_REFUND_TRICK} AS refund_trick,
               (SELECT list(flag ORDER BY flag_no) {FLAG_CATALOGUE}) AS flag_names
        FROM ({query})),
    listed AS (
        SELECT *, [urgency, otp_pin, kyc_block, prize, phone, url, call_action, refund_trick] AS matches
        FROM matched)
    SELECT *, list_filter(flag_names, lambda name, place: matches[place] IS NOT NULL) AS flags FROM listed
    """


def verdict(sender_verdict: str = "sender_verdict") -> str:
    """Return SQL that derives the final verdict from ``pred`` and a sender rating."""
    return f"""
    CASE WHEN {sender_verdict} = 'Unknown' THEN 'LEGITIMATE' WHEN pred = 1 THEN 'SCAM'
         WHEN {sender_verdict} = 'Legitimate' THEN 'LEGITIMATE' ELSE 'SUSPICIOUS' END
    """


SCORED_MESSAGES = f"""
SELECT *, {MESSAGE_LANGUAGE} AS language,
       CASE WHEN scam_prob > 0.7 THEN 'High' WHEN scam_prob > 0.4 THEN 'Medium' ELSE 'Low' END AS risk_band
FROM ({with_scores(NON_BLANK_MESSAGES, "sms_id")})
"""

MESSAGES_WITH_VERDICTS = f"SELECT *, {verdict()} AS verdict FROM ({flagged(with_sender_rating(SCORED_MESSAGES))})"

SCORED_ROWS = with_scores(VALID_LABELLED_ROWS, "msg_id")
