"""DuckDB SQL equivalents of the deterministic mail jobs."""


def _build_header_sql(header_name: str) -> str:
    value_sql = rf"regexp_extract(piece, '(?m)^{header_name}:(.*(?:\n[ \t].*)*)', 1)"
    return rf"trim(regexp_replace({value_sql}, '[ \t\r\n]+', ' ', 'g'), ' ')"


def _build_addresses_sql(
    top_level_header: str, quoted_header: str | None = None
) -> str:
    value_sql = f"if(position = 0, {_build_header_sql(top_level_header)}, {_build_header_sql(quoted_header) if quoted_header else repr('')})"
    delimited_sql = f"replace(replace(replace({value_sql}, '''', ''), '.com,', '.com;'), '>,', '>;')"
    stripped_sql = rf"regexp_replace(regexp_replace({delimited_sql}, '<.*?>', '', 'g'), '\[.*?\]', '', 'g')"
    return f"[trim(entry, ' ') FOR entry IN string_split({stripped_sql}, ';') IF trim(entry, ' ') <> '']"


MESSAGE_RECORDS = rf"""
WITH threads AS (
    SELECT file_path, string_split(
        replace(regexp_replace(replace(raw_text, E'\r\n', E'\n'), '=[0-9]+', ' ', 'g'), E'=\n', ''),
        '-----Original Message-----') AS pieces
    FROM mail_files WHERE string_split(file_path, '/')[-2] IN ('inbox', '_sent_mail')
), pieces AS (
    SELECT file_path, (generate_subscripts(pieces, 1) - 1)::INT AS position, unnest(pieces) AS piece FROM threads
), sound AS (
    SELECT *, if(position = 0, {_build_header_sql("Date")}, {_build_header_sql("Sent")}) AS date_text,
           if(regexp_matches(piece, '\.pst|\.nsf'), regexp_extract(piece, '(?s)\.(?:pst|nsf)(.*)', 1),
              regexp_extract(piece, '(?m)^Subject:.*((?s).*)', 1)) AS rest
    FROM pieces QUALIFY bool_and(regexp_matches(piece, '\.pst|\.nsf|(?m)^Subject:')) OVER (PARTITION BY file_path)
)
SELECT file_path, position, string_split(file_path, '/')[2] AS owner,
       if(position = 0, {_build_header_sql("Message-ID")}, '') AS message_id,
       try_strptime(regexp_replace(date_text, ' [+-]\d{{4}}( \(\w+\))?$', ' zone'),
                    ['%a, %d %b %Y %H:%M:%S zone', '%A, %B %d, %Y %I:%M %p', '%Y-%m-%d %H:%M:%S']) AS sent_at,
       {_build_addresses_sql("From")} AS from_emails, {_build_addresses_sql("To")} AS to_emails,
       {_build_addresses_sql("X-From", "From")} AS senders, {_build_addresses_sql("X-To", "To")} AS recipients,
       {_build_addresses_sql("X-cc")} AS cc, {_build_addresses_sql("X-bcc")} AS bcc, {_build_header_sql("Subject")} AS subject,
       trim(string_split(rest, '---')[1], E' \t\r\n') AS body
FROM sound"""

THREAD_MESSAGES = f"SELECT file_path, position, owner, message_id, subject, body FROM ({MESSAGE_RECORDS})"

CLEAN_TABLE = f"""
SELECT file_path, position, row_number() OVER (ORDER BY file_path, position) - 1 AS message_no, sent_at,
       epoch_ms(sent_at) AS sent_ms, senders, recipients, cc, bcc, subject, body
FROM ({MESSAGE_RECORDS}) WHERE len(senders) > 0 AND len(recipients) > 0 AND sent_at IS NOT NULL"""

TEXT_SEARCH = f"""
SELECT file_path, position, senders[1] AS sender, sent_at,
       len(regexp_extract_all(body, 'resign'))::INT AS n_matches, body
FROM ({CLEAN_TABLE}) WHERE n_matches > 0"""

_TOKENS_CTE = rf"""
WITH messages AS MATERIALIZED ({CLEAN_TABLE}), marks AS (
    SELECT file_path, position, generate_subscripts(found, 1) AS mark_no, lower(unnest(found)) AS term
    FROM (SELECT *, regexp_extract_all(body, '[\p{{L}}\p{{Nd}}_]+|[.!?]') AS found FROM messages)
), tokens AS MATERIALIZED (
    SELECT *, (mark_no - 1 - sentence_no)::INT AS token_no
    FROM (SELECT *, count(*) FILTER (term IN ('.', '!', '?'))
                    OVER (PARTITION BY file_path, position ORDER BY mark_no) AS sentence_no FROM marks)
    WHERE term NOT IN ('.', '!', '?')
)"""

TFIDF_MATRIX = f"""{_TOKENS_CTE}, counts AS (
    SELECT file_path, position, term, count(*) AS n FROM tokens
    WHERE length(term) > 1 AND term NOT IN (SELECT term FROM lexicon WHERE is_stop) GROUP BY ALL
), vocabulary AS (
    SELECT term, count(*) AS doc_freq, (SELECT count(*) FROM messages) AS n_messages FROM counts GROUP BY term
    HAVING doc_freq >= 2 AND 100 * doc_freq <= 95 * (SELECT count(*) FROM messages)
    ORDER BY sum(n) DESC, term LIMIT 1000
), weighted AS (
    SELECT *, n * (ln((1 + n_messages) / (1 + doc_freq)) + 1) AS weight FROM counts JOIN vocabulary USING (term)
)
SELECT file_path, position, term, n, doc_freq,
       weight / sqrt(sum(weight * weight) OVER (PARTITION BY file_path, position)) AS tfidf
FROM weighted"""

_MENTIONS_CTE = f"""{_TOKENS_CTE}, phrases AS (
    SELECT file_path, position, sentence_no, token_no AS first_token, token_no + unnest([0, 1, 2]) AS last_token,
           unnest([term, term || ' ' || second, term || ' ' || second || ' ' || third]) AS phrase
    FROM (SELECT *, lead(term) OVER sentence AS second, lead(term, 2) OVER sentence AS third FROM tokens
          WINDOW sentence AS (PARTITION BY file_path, position, sentence_no ORDER BY token_no))
), matches AS (
    SELECT phrases.*, replace(phrase, ' ', '_') AS entity, entity_type
    FROM phrases JOIN lexicon ON phrase = term WHERE entity_type IS NOT NULL
), mentions AS (
    FROM matches m WHERE NOT EXISTS (
        FROM matches o WHERE (o.file_path, o.position) = (m.file_path, m.position) AND o.phrase <> m.phrase
        AND o.first_token <= m.first_token AND o.last_token >= m.last_token)
)"""

ENTITY_ADJECTIVES = f"""{_MENTIONS_CTE}
SELECT m.file_path, m.position, first_token, last_token, entity, m.entity_type,
       coalesce(list(term ORDER BY token_no) FILTER (term IS NOT NULL), []) AS adjectives
FROM mentions m LEFT JOIN (FROM tokens JOIN lexicon USING (term) WHERE word_class = 'ADJ') t
ON t.file_path = m.file_path AND t.position = m.position AND token_no BETWEEN first_token - 2 AND last_token + 2
GROUP BY ALL"""

ENTITY_SENTIMENT = f"""{_MENTIONS_CTE}, sentences AS (
    SELECT file_path, position, sentence_no, count(*) FILTER (valence > 0) / count(*) AS up,
           count(*) FILTER (valence < 0) / count(*) AS down
    FROM tokens LEFT JOIN lexicon USING (term) GROUP BY ALL
)
SELECT file_path, position, entity, senders[1] AS sender, sent_at, count(*) AS n_sentences,
       avg(up) AS positive, avg(down) AS negative, avg(1 - up - down) AS neutral
FROM (SELECT DISTINCT file_path, position, sentence_no, entity FROM mentions)
JOIN sentences USING (file_path, position, sentence_no) JOIN messages USING (file_path, position) GROUP BY ALL"""

SENTIMENT_TIMELINE = f"""
SELECT entity, sent_at::DATE AS sent_date, count(*) AS n_messages, avg(positive) AS positive,
       avg(negative) AS negative, avg(neutral) AS neutral
FROM ({ENTITY_SENTIMENT}) GROUP BY ALL"""

SIMILAR_PAIRS = f"""{_TOKENS_CTE}, coordinates AS (
    SELECT file_path, position, generate_subscripts(word_vector, 1) AS i, n * unnest(word_vector)::DOUBLE AS x
    FROM (SELECT file_path, position, term, count(*) AS n FROM tokens GROUP BY ALL) JOIN lexicon USING (term)
    WHERE len(word_vector) = 300 AND list_count(word_vector) = 300
), vectors AS MATERIALIZED (
    SELECT file_path, position, list(total ORDER BY i) AS vector
    FROM (SELECT file_path, position, i, sum(x) AS total FROM coordinates GROUP BY ALL)
    GROUP BY ALL HAVING bool_or(total <> 0)
)
SELECT a.file_path AS file_path_a, a.position AS position_a, b.file_path AS file_path_b, b.position AS position_b,
       list_cosine_similarity(a.vector, b.vector) AS similarity
FROM vectors a JOIN vectors b ON (a.file_path, a.position) < (b.file_path, b.position) WHERE similarity > 0.9"""
