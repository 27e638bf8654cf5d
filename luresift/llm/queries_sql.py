"""DuckDB versions of the ``queries`` reports that can be expressed in SQL, written for clarity over speed."""

_SPACE = r"\x20\x09-\x0D"
_TEXT = "coalesce(text, '')"


def _lowercase_ascii_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{_SPACE}]+')"


DEDUPLICATED_LINES = f"""
WITH split AS (SELECT doc_id, string_split({_TEXT}, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line FROM split),
keyed AS (SELECT *, regexp_replace({_lowercase_ascii_sql("line")}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g') AS key FROM lines),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
resolved AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM resolved
"""

# Bitwise CRC-32 of doc_id cast to a string.
_ID_CHECKSUM = f"""
xor(list_reduce(
        flatten([[ascii(digit) >> place & 1 FOR place IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * {0xEDB88320}), {0xFFFFFFFF}),
    {0xFFFFFFFF})
"""

# Use a space as the start token and a tab as the end token, since neither can be a word.
LANGUAGE_MODEL_SCORES = f"""
WITH texts AS (
    SELECT doc_id, {_ID_CHECKSUM} % 10 = 0 AS held_out, {_words(_lowercase_ascii_sql(_TEXT))} AS words FROM documents),
tokens AS MATERIALIZED (
    SELECT doc_id, held_out, unnest(list_prepend(' ', words)) AS previous, unnest(list_append(words, chr(9))) AS token
    FROM texts),
counted AS (
    SELECT *, count(*) FILTER (NOT held_out) OVER (PARTITION BY token) AS n_token,
           count(*) FILTER (NOT held_out) OVER (PARTITION BY previous) AS n_previous,
           count(*) FILTER (NOT held_out) OVER (PARTITION BY previous, token) AS n_pair,
           (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
           (SELECT count(DISTINCT token) FROM tokens WHERE NOT held_out) AS n_distinct
    FROM tokens),
smoothed AS (
    SELECT *, (n_token + 0.1e0) / (train_tokens + 0.1e0 * (n_distinct + 1)) AS unigram,
           4 * pow(greatest(n_previous, 1), 2 / 3) AS mass
    FROM counted)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (n_token > 0) AS n_known, train_tokens,
       sum(log10(unigram)) AS base_score, sum(log10((n_pair + mass * unigram) / (n_previous + mass))) AS score
FROM smoothed GROUP BY ALL
"""

QUALITY_VERDICTS = f"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, {_TEXT} AS body, {_words(_TEXT)} AS words,
           list_filter(string_split({_TEXT}, chr(10)), lambda line: regexp_matches(line, '[^{_SPACE}]')) AS lines
    FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT *, list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS ahead,
           word = lag(word) OVER in_order AS stutters
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)),
marked AS (SELECT *, len(ahead) = 8 AND count(*) OVER (PARTITION BY doc_id, ahead) > 1 AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS inside FROM marked),
per_text AS (
    SELECT doc_id, count(*) FILTER (inside) AS n_inside, count(*) FILTER (stutters) AS n_stutters
    FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[{_SPACE}]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_inside, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 100 * n_stutters <= 30 * n_words
           AND 4 * n_symbols <= n_words AND 2 * len(regexp_extract_all(body, '[A-Z]')) <= word_chars
           AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM texts LEFT JOIN per_text USING (doc_id)
"""

DEDUPLICATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_words(_TEXT)} AS words FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS wording FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT *, count(wording) OVER (PARTITION BY wording) > 1 AS recurs FROM windows),
judged AS (SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

FILTER_INTERACTIONS = f"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
beginnings(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM beginnings, letters WHERE NOT contains(filter_order, letter)),
steps AS (SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM beginnings WHERE length(filter_order) = 5),
texts AS (SELECT doc_id, coalesce(source, '') AS part, {_TEXT} AS body, {_words(_TEXT)} AS words FROM documents),
tested AS (
    SELECT doc_id, part,
           concat(if(len(words) < 50, 'A', ''), if(100 * list_unique(words) < 65 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts),
followed AS (
    SELECT part, filter_order, step, failed, quality, toxic,
           coalesce(list_filter([1, 2, 3, 4, 5], lambda n: contains(failed, filter_order[n]))[1], 6) AS leaves_at
    FROM tested LEFT JOIN (SELECT doc_id, quality, toxic FROM labels) USING (doc_id), steps),
counted AS (
    SELECT part, filter_order, step, count(*) FILTER (leaves_at > step) AS kept,
           count(*) FILTER (leaves_at = step) AS removed,
           count(*) FILTER (leaves_at < step AND contains(failed, filter_order[step])) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (leaves_at = step AND quality = 1) AS good_lost,
           count(*) FILTER (leaves_at = step AND toxic = 1) AS toxic_lost
    FROM followed GROUP BY part, filter_order, step)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""
