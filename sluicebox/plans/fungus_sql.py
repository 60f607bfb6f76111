"""DuckDB SQL equivalents of the fungus jobs."""

from sluicebox.sources.tables import FUNGUS_TRAITS

_UNPIVOTED_TRAITS = f"""
    SELECT trait, trait_value, poisonous_or_edible AS label
    FROM fungus_cases UNPIVOT INCLUDE NULLS (trait_value FOR trait IN ({", ".join(FUNGUS_TRAITS)}))
    WHERE poisonous_or_edible IS NOT NULL"""

TRAIT_FREQUENCIES = """
SELECT column_name, value, count(*) AS n, n / sum(n) OVER (PARTITION BY column_name) AS share
FROM (UNPIVOT fungus_cases ON COLUMNS(* EXCLUDE specimen_id) INTO NAME column_name VALUE value)
GROUP BY column_name, value"""

TRAIT_CROSSTABS = f"""
WITH long AS (
    FROM ({_UNPIVOTED_TRAITS}) WHERE trait_value IS NOT NULL
), counts AS (
    SELECT trait, trait_value, label, count(*) AS n FROM long GROUP BY ALL
), by_value AS (
    SELECT trait, trait_value, count(*) AS value_total FROM long GROUP BY ALL
), by_label AS (
    SELECT trait, label, count(*) AS label_total FROM long GROUP BY ALL
), by_trait AS (
    SELECT trait, count(*) AS total FROM long GROUP BY ALL HAVING count(DISTINCT trait_value) > 1
)
SELECT trait, trait_value, label, coalesce(counts.n, 0) AS n, value_total, label_total,
       coalesce(counts.n, 0) / value_total AS share_of_value, coalesce(counts.n, 0) / label_total AS share_of_label,
       coalesce(counts.n, 0) / total AS share_of_all
FROM by_trait JOIN by_value USING (trait) JOIN by_label USING (trait)
LEFT JOIN counts USING (trait, trait_value, label)"""

BEST_SINGLE_TRAIT = f"""
WITH counts AS (
    SELECT trait, coalesce(trait_value, '?') AS trait_value, label, count(*) AS n FROM ({_UNPIVOTED_TRAITS}) GROUP BY ALL
), rules AS (
    SELECT trait, trait_value, first(label ORDER BY n DESC, label) AS predicted,
           sum(n)::BIGINT AS n_specimens, (sum(n) - max(n))::BIGINT AS n_errors
    FROM counts GROUP BY ALL
), scored AS (
    SELECT *, (sum(n_errors) OVER w)::BIGINT AS trait_errors,
           1 - sum(n_errors) OVER w / sum(n_specimens) OVER w AS trait_accuracy
    FROM rules WINDOW w AS (PARTITION BY trait) QUALIFY count(*) OVER w > 1
)
SELECT *, trait = first(trait) OVER (ORDER BY trait_errors, list_position({list(FUNGUS_TRAITS)}, trait)) AS is_chosen
FROM scored"""
