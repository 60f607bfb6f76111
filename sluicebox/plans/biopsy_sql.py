"""DuckDB SQL equivalents of the deterministic biopsy jobs."""

from sluicebox.sources.tables import BIOPSY_SCORES

_SCORE_COLUMNS = ", ".join(BIOPSY_SCORES)

_CASES_QUERY = f"""
    SELECT case_id, (diagnosis = 'malignant')::INT AS label, {_SCORE_COLUMNS}
    FROM biopsy_cases WHERE COLUMNS(*) IS NOT NULL"""

COMPLETE_CASES = f"""
SELECT case_id, group_no, sample_id, label, {_SCORE_COLUMNS}
FROM (SELECT *, (dense_rank() OVER (ORDER BY diagnosis NULLS LAST) - 1)::INT AS label FROM biopsy_cases)
WHERE COLUMNS(*) IS NOT NULL"""

SCORE_CORRELATIONS = f"""
WITH long AS (FROM biopsy_cases UNPIVOT INCLUDE NULLS (x FOR feature IN ({_SCORE_COLUMNS})))
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_pairs,
       if(isnan(corr(a.x, b.x)), NULL, corr(a.x, b.x)) AS correlation
FROM long a JOIN long b USING (case_id) GROUP BY ALL"""

LOCAL_OUTLIER_FACTORS = f"""
WITH points AS (
    SELECT case_id, [{_SCORE_COLUMNS}]::DOUBLE[] AS vector FROM ({_CASES_QUERY})
), links AS (
    SELECT a.case_id, b.case_id AS neighbour_id, list_distance(a.vector, b.vector) AS distance
    FROM points a JOIN points b ON a.case_id <> b.case_id
    QUALIFY row_number() OVER (PARTITION BY a.case_id ORDER BY distance, b.case_id) <= 5
), radii AS (
    SELECT case_id, max(distance) AS k_distance FROM links GROUP BY ALL
), densities AS (
    SELECT links.case_id, max(distance) AS k_distance,
           1 / (avg(greatest(distance, radii.k_distance)) + 1e-10) AS density
    FROM links JOIN radii ON radii.case_id = neighbour_id GROUP BY ALL
)
SELECT own.case_id, own.k_distance, own.density, avg(other.density) / own.density AS factor,
       factor > 1 + 1e-9 AS is_outlier
FROM densities own JOIN links USING (case_id) JOIN densities other ON other.case_id = neighbour_id
GROUP BY own.case_id, own.k_distance, own.density"""

_BAYES_CTE = f"""
WITH long AS (
    UNPIVOT ({_CASES_QUERY}) ON {_SCORE_COLUMNS} INTO NAME scorer VALUE x
), densities AS (
    SELECT 2 * label - 1 AS side, scorer, count(*) AS n, avg(x) AS mean, greatest(stddev_samp(x), 0.001) AS sd
    FROM long GROUP BY ALL
), posteriors AS (
    SELECT case_id, label, if(min(side) < max(side),
               sum(side * (ln(n) / {len(BIOPSY_SCORES)} - ln(sd) - pow((x - mean) / sd, 2) / 2)), NULL) AS log_odds
    FROM long JOIN densities USING (scorer) GROUP BY ALL
)"""

BAYES_POSTERIORS = f"""{_BAYES_CTE}
SELECT *, 1 / (1 + exp(least(-log_odds, 700))) AS probability, (log_odds > 0)::INT AS predicted FROM posteriors"""

_CURVES_CTE = f"""{_BAYES_CTE}, scored AS (
    SELECT scorer, label, x::DOUBLE AS cutoff, x / 10 AS p FROM long
    UNION ALL
    SELECT 'bayes', label, round(log_odds, 4), 1 / (1 + exp(least(-round(log_odds, 4), 700))) FROM posteriors
), levels AS (
    SELECT scorer, cutoff, sum(label) AS ones, sum(1 - label) AS zeros FROM scored GROUP BY ALL
), curves AS (
    SELECT *, row_number() OVER falling AS cutoff_rank,
           (sum(ones) OVER falling)::BIGINT AS tp, (sum(zeros) OVER falling)::BIGINT AS fp,
           (sum(ones) OVER whole)::BIGINT - tp AS fn, (sum(zeros) OVER whole)::BIGINT - fp AS tn
    FROM levels WINDOW whole AS (PARTITION BY scorer), falling AS (PARTITION BY scorer ORDER BY cutoff DESC)
)"""

SCORER_CURVES = f"""{_CURVES_CTE}
SELECT scorer, cutoff_rank, cutoff, tp, fp, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr,
       tp / (tp + fp) AS ppv, (tp + fn) / (tp + fp + tn + fn) AS base_rate
FROM curves"""

SCORER_METRICS = f"""{_CURVES_CTE}, areas AS (
    SELECT scorer, sum(ones * (tn + zeros / 2)) / (sum(ones) * sum(zeros)) AS auc FROM curves GROUP BY ALL
), losses AS (
    SELECT scorer, avg(-ln(greatest(1e-15, if(label = 1, p, 1 - p)))) AS log_loss FROM scored GROUP BY ALL
), best AS (
    SELECT *, tp + fp + tn + fn AS n, ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) AS chance
    FROM curves
    QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY tp * (fp + tn) - fp * (tp + fn) DESC, cutoff DESC) = 1
)
SELECT scorer, auc, log_loss, cutoff, tp, fp, tn, fn, (tp + tn) / n AS accuracy, tp / (tp + fn) AS sensitivity,
       tn / (tn + fp) AS specificity, 2 * tp / (2 * tp + fp + fn) AS f1, (accuracy - chance) / (1 - chance) AS kappa
FROM best JOIN areas USING (scorer) JOIN losses USING (scorer)"""
