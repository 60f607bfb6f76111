"""DuckDB reference queries for the music listening jobs, using brute-force all-pairs self-joins."""

from sluicebox.plans.friends_sql import FRIEND_ARCS

_MUSIC_CTE = f"""
WITH edges AS (
    SELECT DISTINCT user_id, artist_id, weight FROM listens WHERE weight IS NOT NULL
), heard AS (
    SELECT user_id, artist_id, sum(weight)::BIGINT AS plays FROM edges GROUP BY ALL
), arcs AS ({FRIEND_ARCS}
), tastes AS (
    SELECT a.user_id AS src, b.user_id AS dst, count(*) AS n_shared
    FROM heard a JOIN heard b ON a.artist_id = b.artist_id AND a.user_id <> b.user_id GROUP BY ALL
)"""

STORED_GRAPH = f"""{_MUSIC_CTE}
SELECT 'friend' AS kind, src AS user_id, dst AS friend_id FROM arcs WHERE src < dst
UNION ALL BY NAME SELECT 'listen' AS kind, * FROM edges
UNION ALL BY NAME SELECT 'user' AS kind, * FROM (SELECT user_id FROM edges UNION SELECT src FROM arcs)
UNION ALL BY NAME SELECT DISTINCT 'artist' AS kind, artist_id, artist_name
FROM edges LEFT JOIN artists USING (artist_id)"""

MERGED_LISTENS = f"""{_MUSIC_CTE}
SELECT user_id, artist_id, list(weight ORDER BY weight) AS weights, sum(weight)::BIGINT AS plays, artist_name
FROM edges LEFT JOIN artists USING (artist_id) GROUP BY ALL"""

AUDIENCE_STATS = f"""{_MUSIC_CTE}
SELECT artist_id, artist_name, count(*) AS n_listeners, count(*) FILTER (plays > 10) AS n_over_10,
       count(*) FILTER (plays >= 50) AS n_at_least_50,
       count(*) FILTER (EXISTS (FROM arcs JOIN heard other ON other.user_id = dst
                                WHERE src = own.user_id AND other.artist_id = own.artist_id)) AS n_connected
FROM heard own LEFT JOIN artists USING (artist_id) GROUP BY artist_id, artist_name"""

POPULARITY = f"""{_MUSIC_CTE}
SELECT artist_name, count(DISTINCT artist_id) AS n_artists, count(DISTINCT user_id) AS n_listeners,
       sum(plays)::BIGINT AS plays, row_number() OVER (ORDER BY sum(plays) DESC, artist_name) AS popularity_rank
FROM heard JOIN artists USING (artist_id) WHERE artist_name IS NOT NULL GROUP BY artist_name"""

LISTENING_PROFILES = f"""{_MUSIC_CTE}, lists AS (
    SELECT user_id, list(artist_id ORDER BY plays DESC, artist_id) AS ids,
           list(artist_name ORDER BY plays DESC, artist_id) AS names, list(plays ORDER BY plays DESC) AS counts
    FROM heard LEFT JOIN artists USING (artist_id) GROUP BY ALL
)
SELECT user_id, coalesce(ids, []) AS artist_ids, coalesce(names, []) AS artist_names,
       coalesce(counts, []) AS artist_plays,
       coalesce(n, 0) AS n_friends, ids IS NULL AS no_listens, n IS NULL AS no_friends
FROM lists FULL JOIN (SELECT src AS user_id, count(*) AS n FROM arcs GROUP BY ALL) USING (user_id)"""

SHARED_AUDIENCE_RATINGS = f"""{_MUSIC_CTE}, listed AS (
    SELECT artist_id FROM heard GROUP BY artist_id ORDER BY count(*) DESC, artist_id LIMIT 2
), audience AS (
    SELECT user_id FROM heard JOIN listed USING (artist_id) GROUP BY user_id
    HAVING count(*) = (SELECT count(*) FROM listed)
)
SELECT user_id, artist_id, weight AS score, artist_id IN (FROM listed) AS is_listed,
       (SELECT count(*) FROM audience) AS audience_size
FROM edges JOIN audience USING (user_id)"""

TOP_TASTE_PAIRS = f"""{_MUSIC_CTE}, best AS (
    SELECT src AS user_a, dst AS user_b,
           (row_number() OVER (ORDER BY n_shared DESC, src, dst))::INT AS pair_rank, n_shared
    FROM tastes WHERE src < dst QUALIFY pair_rank <= 10
), circles AS (
    SELECT *, (SELECT list(artist_id ORDER BY artist_id) FROM heard a JOIN heard b USING (artist_id)
               WHERE a.user_id = user_a AND b.user_id = user_b) AS shared_artists,
           coalesce((SELECT list(dst ORDER BY dst) FROM arcs WHERE src = user_a), []) AS friends_a,
           coalesce((SELECT list(dst ORDER BY dst) FROM arcs WHERE src = user_b), []) AS friends_b
    FROM best
)
SELECT *, (SELECT count(*) FROM arcs WHERE list_contains(friends_a, src) AND list_contains(friends_b, dst)) AS n_bridges
FROM circles"""

FRIEND_SUGGESTIONS = f"""{_MUSIC_CTE}
SELECT src AS user_id, (row_number() OVER (PARTITION BY src ORDER BY n_shared DESC, dst))::INT AS suggestion_rank,
       dst AS suggested_id, n_shared
FROM tastes ANTI JOIN arcs USING (src, dst) QUALIFY suggestion_rank <= 5"""

ARTIST_RECOMMENDATIONS = f"""{_MUSIC_CTE}, offers AS (
    SELECT src AS user_id, artist_id, list(dst ORDER BY dst) AS neighbour_ids, count(*)::INT AS n_neighbours,
           sum(plays)::BIGINT AS plays
    FROM (FROM tastes QUALIFY row_number() OVER (PARTITION BY src ORDER BY n_shared DESC, dst) <= 5)
    JOIN heard ON heard.user_id = dst GROUP BY src, artist_id
)
SELECT user_id, artist_id, artist_name, neighbour_ids, n_neighbours, plays,
       (row_number() OVER (PARTITION BY user_id ORDER BY n_neighbours DESC, artist_id))::INT AS rank_by_count,
       (row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id))::INT AS rank_by_plays
FROM offers ANTI JOIN heard USING (user_id, artist_id) LEFT JOIN artists USING (artist_id)"""

RELATED_ARTISTS = f"""{_MUSIC_CTE}, candidates AS (
    SELECT a.artist_id, b.artist_id AS related_id, count(*) AS n_shared, sum(b.plays)::BIGINT AS audience_plays
    FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id GROUP BY ALL
), ranked AS (
    SELECT candidates.*,
           100 * audience_plays / nullif(sum(audience_plays) OVER (PARTITION BY artist_id), 0) AS share_percent,
           total_plays, row_number() OVER (PARTITION BY artist_id ORDER BY n_shared DESC, related_id) AS by_count,
           row_number() OVER (PARTITION BY artist_id ORDER BY audience_plays DESC, related_id) AS by_share,
           row_number() OVER (PARTITION BY artist_id ORDER BY total_plays DESC, related_id) AS by_total
    FROM candidates
    JOIN (SELECT artist_id AS related_id, sum(plays)::BIGINT AS total_plays FROM heard GROUP BY ALL) USING (related_id)
)
SELECT * EXCLUDE (by_count, by_share, by_total), if(by_count <= 20, by_count, NULL)::INT AS count_rank,
       if(by_share <= 20, by_share, NULL)::INT AS share_rank, if(by_total <= 10, by_total, NULL)::INT AS popularity_rank
FROM ranked WHERE by_count <= 20 OR by_share <= 20 OR by_total <= 10"""

_TOP_CORRELATIONS_TEMPLATE = f"""{_MUSIC_CTE}, scored AS (
    SELECT a.{{0}}, b.{{0}} AS similar_id, count(*) AS n_common, round(corr(a.plays, b.plays), 6) AS correlation
    FROM heard a JOIN heard b ON a.{{1}} = b.{{1}} AND a.{{0}} <> b.{{0}} GROUP BY 1, 2
    HAVING n_common >= 3 AND min(a.plays) < max(a.plays) AND min(b.plays) < max(b.plays)
)
SELECT {{0}}, (row_number() OVER (PARTITION BY {{0}} ORDER BY correlation DESC, similar_id))::INT AS similarity_rank,
       similar_id, n_common, correlation
FROM scored QUALIFY similarity_rank <= 5"""

SIMILAR_ARTISTS = _TOP_CORRELATIONS_TEMPLATE.format("artist_id", "user_id")

SIMILAR_USERS = _TOP_CORRELATIONS_TEMPLATE.format("user_id", "artist_id")

MIXED_NEIGHBOURS = f"""{_MUSIC_CTE}, mutual AS (
    SELECT a.src, b.dst, count(*) AS n_mutual FROM arcs a JOIN arcs b ON a.dst = b.src AND a.src <> b.dst GROUP BY ALL
), common AS (
    SELECT src, dst, coalesce(n_shared, 0) AS n_artists, coalesce(n_mutual, 0) AS n_friends,
           n_artists + n_friends AS n_common
    FROM tastes FULL JOIN mutual USING (src, dst)
)
SELECT src AS user_id, (row_number() OVER (PARTITION BY src ORDER BY n_common DESC, dst))::INT AS neighbour_rank,
       dst AS other_id, n_artists, n_friends, n_common, coalesce(linked, false) AS are_friends
FROM common LEFT JOIN (SELECT *, true AS linked FROM arcs) USING (src, dst) QUALIFY neighbour_rank <= 10"""
