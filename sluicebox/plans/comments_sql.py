"""DuckDB SQL equivalents of the forum comment jobs."""

_COMMENTS_CTE = r"""
WITH comments AS (
    SELECT DISTINCT comment_id, make_timestamp(created_utc * 1000000) AS created_at, created_at::DATE AS created_date,
           channel, author, score, regexp_replace(body, '[^\p{L}\p{Nd} ]', '', 'g') AS clean,
           string_split(lower(coalesce(clean, '')), ' ') AS words
    FROM forum_comments
), in_may AS (
    FROM comments WHERE created_date BETWEEN '2015-05-01' AND '2015-05-31'
), terms AS (
    FROM (SELECT channel, comment_id, unnest(words) AS term FROM in_may)
    WHERE length(term) >= 3 AND term NOT IN (SELECT term FROM lexicon WHERE is_stop)
)"""

COMMENT_RANGE = f"""{_COMMENTS_CTE}
SELECT comment_id, row_number() OVER (ORDER BY created_at, author NULLS LAST, comment_id) AS row_no,
       created_at, created_date, channel, author, score, clean AS body
FROM in_may WHERE channel = 'draft_talk'"""

TOP_TERMS = f"""{_COMMENTS_CTE}
SELECT *, (row_number() OVER (PARTITION BY channel ORDER BY occurrences DESC, term))::INT AS term_rank
FROM (SELECT channel, term, count(*) AS occurrences FROM terms GROUP BY ALL)
WHERE occurrences >= 100 QUALIFY term_rank <= 1000"""

TERM_ASSOCIATIONS = f"""{_COMMENTS_CTE}, counts AS (
    SELECT channel, comment_id, term, count(*) AS y FROM terms GROUP BY ALL
), given AS (
    SELECT channel, comment_id, len([word FOR word IN words IF word = 'cheating']) AS x FROM in_may
), met AS (
    SELECT DISTINCT channel, term FROM counts JOIN given USING (channel, comment_id) WHERE x > 0 AND term <> 'cheating'
), correlations AS (
    SELECT channel, term, round(corr(x, coalesce(y, 0)) + 1e-9, 2) AS correlation
    FROM met JOIN given USING (channel) LEFT JOIN counts USING (channel, comment_id, term) GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY channel ORDER BY correlation DESC, term))::INT AS term_rank
FROM correlations WHERE correlation BETWEEN 0.3 AND 1 QUALIFY term_rank <= 20"""

WORD_BY_DAY = f"""{_COMMENTS_CTE}
SELECT channel, created_date, count(*) AS n_comments, count(*) FILTER (list_contains(words, 'best')) AS n_with_word,
       sum(len([word FOR word IN words IF word = 'best']))::BIGINT AS occurrences
FROM comments GROUP BY ALL"""
