"""DuckDB SQL equivalents of the message jobs that can be expressed in SQL."""

_MESSAGES_CTE = """
WITH messages AS (
    SELECT sent_at, from_id, to_id FROM message_log
    WHERE from_id <> to_id AND sent_at >= '1998-01-01' AND sent_at < '2002-06-21 19:40:19'
), names AS (
    SELECT person_id, min(name) AS name
    FROM (SELECT from_id AS person_id, from_name AS name FROM message_log UNION SELECT to_id, to_name FROM message_log)
    GROUP BY ALL
), roles AS (
    SELECT sent_at, from_id AS person_id, to_id AS other_id, 0 AS receives FROM messages
    UNION ALL SELECT sent_at, to_id, from_id, 1 FROM messages
)"""

PREPARED_EDGES = f"""{_MESSAGES_CTE}, people AS (
    SELECT person_id, name, row_number() OVER (ORDER BY min((receives, sent_at)), person_id) AS node
    FROM roles JOIN names USING (person_id) GROUP BY person_id, name
)
SELECT messages.*, a.node AS from_node, b.node AS to_node, a.name AS from_name, b.name AS to_name
FROM messages JOIN people a ON a.person_id = from_id JOIN people b ON b.person_id = to_id"""

WEIGHTED_EDGES = f"""{_MESSAGES_CTE}, pairs AS (
    SELECT from_id, to_id, count(*) AS n_messages, 300 * (n_messages - min(n_messages) OVER ()) AS scaled,
           greatest(max(n_messages) OVER () - min(n_messages) OVER (), 1) AS span
    FROM messages GROUP BY from_id, to_id
)
SELECT from_id, to_id, n_messages,
       n_messages / (SELECT greatest(floor(epoch(max(sent_at) - min(sent_at)) / 2629746), 1)
                     FROM messages) AS per_month,
       1 + (scaled // span + (2 * (scaled % span) + scaled // span % 2 > span)::INT) / 100 AS weight
FROM pairs"""

PERSON_SUMMARIES = f"""{_MESSAGES_CTE}
SELECT person_id, name AS person_name, row_number() OVER (ORDER BY name NULLS LAST, person_id) - 1 AS node_no,
       count(*) FILTER (receives = 0) AS n_sent, count(*) FILTER (receives = 1) AS n_received,
       count(DISTINCT other_id) AS n_contacts, max(sent_at) AS last_at,
       count(*) FILTER (sent_at < '2001-07-25') AS n_before, count(*) FILTER (sent_at >= '2001-07-26') AS n_after
FROM roles JOIN names USING (person_id) GROUP BY person_id, name"""

EGO_NETWORKS = f"""{_MESSAGES_CTE}
SELECT person_id, other_id AS contact_id, count(*) FILTER (sent_at < '2001-07-25') AS n_before,
       count(*) FILTER (sent_at >= '2001-07-26') AS n_after, max(sent_at) AS last_at,
       ['lost', 'new', 'kept'][sign(n_before) + 2 * sign(n_after)] AS fate
FROM roles GROUP BY person_id, other_id"""

WEEKLY_COUNTS = f"""{_MESSAGES_CTE}
SELECT date_trunc('week', sent_at)::DATE + 6 AS week_end, from_id, to_id, count(*) AS n_messages
FROM messages GROUP BY ALL"""
