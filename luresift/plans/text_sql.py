"""DuckDB SQL equivalents of the exact queries in ``text``."""

from luresift.plans import inputs_sql as shared
from luresift.plans.inputs_sql import (
    VALID_LABELLED_ROWS,
    NON_BLANK_MESSAGES,
    count_script_chars,
)

CLEAN_TEXT = f"SELECT msg_id, {shared.PROCESSED_TEXT} AS processed FROM labelled_sms"

LANGUAGE_BY_PRESENCE = (
    f"SELECT sms_id, {shared.CORPUS_LANGUAGE} AS language FROM ({NON_BLANK_MESSAGES})"
)

LANGUAGE_BY_COUNT = f"""
SELECT sms_id, {shared.N_DEVANAGARI}::INT AS n_devanagari, {shared.N_TELUGU}::INT AS n_telugu,
       {shared.N_TAMIL}::INT AS n_tamil, {shared.N_LATIN}::INT AS n_latin, {shared.MESSAGE_LANGUAGE} AS language
FROM ({NON_BLANK_MESSAGES})
"""

EXTENDED_SCRIPT_LANGUAGES = f"""
WITH named AS (
    SELECT CASE WHEN {shared.N_DEVANAGARI} > 5 THEN 'Hindi' WHEN {shared.N_TELUGU} > 5 THEN 'Telugu'
                WHEN {shared.N_TAMIL} > 5 THEN 'Tamil' WHEN {count_script_chars("0C80", "0CFF")} > 5 THEN 'Kannada'
                WHEN {count_script_chars("0A80", "0AFF")} > 5 THEN 'Gujarati'
                WHEN {count_script_chars("0980", "09FF")} > 5 THEN 'Bengali' ELSE 'English' END AS language,
           language <> 'English' AND {shared.N_LATIN} > 5 AS mixed
    FROM ({NON_BLANK_MESSAGES}))
SELECT language, mixed, count(*) AS n_messages FROM named GROUP BY ALL
"""

WORD_TERM_COUNTS = f"""
SELECT msg_id, term, len(string_split(term, ' '))::INT AS n_words, tf
FROM ({shared.word_counts("FROM labelled_sms", "msg_id")})
"""

CHAR_TERM_COUNTS = shared.char_counts("FROM labelled_sms", "msg_id")

FIT_VOCABULARY = f"""
WITH kept AS (
    SELECT block, term, sum(tf)::BIGINT AS corpus_freq, count(*) AS doc_freq
    FROM ({shared.term_counts(VALID_LABELLED_ROWS, "msg_id")}) GROUP BY block, term
    QUALIFY row_number() OVER (PARTITION BY block ORDER BY corpus_freq DESC, term)
            <= if(block = 'word', 15000, 20000))
SELECT block, term, (row_number() OVER (ORDER BY block = 'char', term) - 1)::INT AS term_index, corpus_freq,
       doc_freq, ln((1 + (SELECT count(*) FROM ({VALID_LABELLED_ROWS}))) / (1 + doc_freq)) + 1 AS idf
FROM kept
"""

TFIDF_WEIGHTS = f"""
SELECT msg_id, block, term, weight FROM ({shared.term_weights(VALID_LABELLED_ROWS, "msg_id", FIT_VOCABULARY)})
"""

INBOX_FEATURE_VECTORS = f"""
WITH vectors AS (
    SELECT sms_id, list(feature_id ORDER BY feature_id) AS ids, list(weight ORDER BY feature_id) AS entries
    FROM ({shared.term_weights(NON_BLANK_MESSAGES, "sms_id")}) GROUP BY ALL)
SELECT sms_id, coalesce(ids, []) AS feature_ids, coalesce(entries, []) AS weights
FROM ({NON_BLANK_MESSAGES}) LEFT JOIN vectors USING (sms_id)
"""

VOCABULARY_COVERAGE = f"""
WITH counted AS (
    SELECT sms_id, block, sum(tf) AS occurring, sum(tf) FILTER (feature_id IS NOT NULL) AS known
    FROM ({shared.term_counts(NON_BLANK_MESSAGES, "sms_id")}) LEFT JOIN model_terms USING (block, term)
    GROUP BY ALL),
messages AS (
    SELECT sms_id, arrival_day, {shared.MESSAGE_LANGUAGE} AS language, unnest(['word', 'char']) AS block
    FROM ({NON_BLANK_MESSAGES}))
SELECT arrival_day, language, block, count(*) AS n_messages, coalesce(sum(occurring), 0)::BIGINT AS n_terms,
       coalesce(sum(known), 0)::BIGINT AS n_known, n_known / nullif(n_terms, 0) AS coverage,
       count(*) FILTER (known IS NULL) AS n_blind
FROM messages LEFT JOIN counted USING (sms_id, block) GROUP BY arrival_day, language, block
"""

UNSEEN_SCAM_TERMS = f"""
WITH candidates AS (
    SELECT term, count(DISTINCT sender_key) FILTER (sender_verdict = 'Likely Fake') AS n_fake_senders,
           count(*) FILTER (sender_verdict = 'Likely Fake') AS n_fake_messages, count(*) AS n_messages,
           min(arrived_at) AS first_seen
    FROM ({shared.word_counts(NON_BLANK_MESSAGES, "sms_id")})
    JOIN ({shared.with_sender_rating(NON_BLANK_MESSAGES)}) USING (sms_id)
    WHERE term NOT IN (SELECT term FROM model_terms WHERE block = 'word') GROUP BY ALL)
SELECT term, (row_number() OVER (ORDER BY n_fake_senders DESC, term))::INT AS term_rank, * EXCLUDE (term)
FROM candidates WHERE n_fake_messages > 0 QUALIFY term_rank <= 100
"""

# The exact counts that ``approx_frequent_terms`` estimates.
INBOX_TERM_TOTALS = f"""
SELECT term, sum(tf)::BIGINT AS n FROM ({shared.word_counts(NON_BLANK_MESSAGES, "sms_id")}) GROUP BY ALL
"""
