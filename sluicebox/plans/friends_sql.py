"""DuckDB SQL equivalents of the deterministic friend graph jobs."""

FRIEND_ARCS = """
    SELECT user_id AS src, friend_id AS dst FROM friendships WHERE user_id <> friend_id
    UNION SELECT friend_id, user_id FROM friendships WHERE user_id <> friend_id"""

_GRAPH_CTE = f"""
WITH RECURSIVE arcs AS ({FRIEND_ARCS}
), degrees AS (
    SELECT src AS node, count(*) AS degree FROM arcs GROUP BY ALL
)"""

COMPONENTS = f"""{_GRAPH_CTE}, reach AS (
    SELECT node AS user_id, node FROM (SELECT unnest([user_id, friend_id]) AS node FROM friendships)
    WHERE node IS NOT NULL
    UNION SELECT user_id, dst FROM reach JOIN arcs ON src = node
), placed AS (
    SELECT user_id, min(node) AS component_id, count(*) AS component_size FROM reach GROUP BY ALL
)
SELECT user_id, coalesce(degree, 0) AS degree, component_id, component_size,
       component_size = count(*) OVER () AS is_connected
FROM placed LEFT JOIN degrees ON node = user_id"""

OVERLAP_LISTS = f"""{_GRAPH_CTE}, paths AS (
    SELECT a.src AS node, b.dst AS other, count(*) AS n
    FROM arcs a JOIN arcs b ON a.dst = b.src AND a.src <> b.dst GROUP BY ALL
)
SELECT node AS user_id, coalesce(list(other ORDER BY other) FILTER (n > 0), []) AS other_ids,
       coalesce(list(n ORDER BY other) FILTER (n > 0), []) AS n_paths
FROM degrees LEFT JOIN paths USING (node) GROUP BY ALL"""

LOCAL_LINK_SCORES = f"""{_GRAPH_CTE}, common AS (
    SELECT a.dst AS src, b.dst AS dst, count(*) AS n, sum(1 / ln(degree)) AS by_log, sum(1 / degree) AS by_degree
    FROM degrees JOIN arcs a ON a.src = node JOIN arcs b ON b.src = node WHERE a.dst < b.dst GROUP BY ALL
), walks AS (
    SELECT a.src, c.dst, count(*) AS n_walks
    FROM arcs a JOIN arcs b ON a.dst = b.src JOIN arcs c ON b.dst = c.src GROUP BY ALL
)
SELECT src AS node1, dst AS node2, coalesce(linked, 0) AS link, a.degree AS degree1, b.degree AS degree2,
       coalesce(n, 0) AS n_common, n_common / (degree1 + degree2 - n_common) AS jaccard,
       2 * n_common / (degree1 + degree2) AS dice, coalesce(by_log, 0) AS adamic_adar,
       coalesce(by_degree, 0) AS resource_allocation, degree1 * degree2 AS preferential_attachment,
       if(link = 1, 1, 0.5)::DOUBLE AS inverse_distance, n_common + coalesce(n_walks, 0) / 100 AS local_paths
FROM common FULL JOIN (SELECT *, 1 AS linked FROM arcs WHERE src < dst) USING (src, dst)
LEFT JOIN walks USING (src, dst) JOIN degrees a ON a.node = src JOIN degrees b ON b.node = dst"""

NON_FRIEND_RANGES = f"""{_GRAPH_CTE}, line AS (
    SELECT node, row_number() OVER (ORDER BY node) AS place
    FROM (SELECT node FROM degrees UNION SELECT user_id FROM listens WHERE weight IS NOT NULL)
), strangers AS (
    SELECT a.node AS user_id, b.node, b.place - row_number() OVER (PARTITION BY a.node ORDER BY b.node) AS run,
           count(*) OVER (PARTITION BY a.node) AS n_non_friends
    FROM line a, line b WHERE a.node <> b.node AND NOT EXISTS (FROM arcs WHERE src = a.node AND dst = b.node)
)
SELECT user_id, min(node) AS first_id, max(node) AS last_id, count(*) AS n_users, n_non_friends
FROM strangers GROUP BY user_id, run, n_non_friends"""
