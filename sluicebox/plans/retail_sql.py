"""DuckDB reference queries for the retail and customer feature jobs."""

_IS_SALE = """
    invoice_no NOT LIKE 'C%' AND invoice_no NOT LIKE 'A%' AND quantity > 0 AND unit_price > 0
    AND stock_code NOT IN ('AMAZONFEE', 'M', 'POST', 'DOT', 'B') AND description IS NOT NULL"""

_LINES_WITH_TOTALS = """
    SELECT *, quantity * unit_price AS amount, count(*) OVER invoice AS invoice_items,
           (sum(quantity) OVER invoice)::BIGINT AS invoice_quantity,
           round(sum(quantity * unit_price) OVER invoice, 2) AS invoice_total
    FROM retail_lines WINDOW invoice AS (PARTITION BY invoice_no)"""

CLEAN_LINES = f"""
SELECT invoice_no, stock_code, trim(description, E' \\t\\r\\n') AS description
FROM ({_LINES_WITH_TOTALS}) WHERE invoice_items >= 2 AND {_IS_SALE}"""

_TEXT_PROFILE_TEMPLATE = """
SELECT '{0}' AS column_name, count(*) AS n_rows, count(*) - count({0}) AS n_null,
       count(*) FILTER (coalesce({0}, '') = '') AS n_blank,
       count(*) FILTER (coalesce({0}, '') IN ('', 'NA', 'NaN', 'Inf')) AS n_missing,
       count(DISTINCT {0}) AS n_distinct, min({0}) AS min_text, max({0}) AS max_text,
       NULL::DOUBLE AS min_number, NULL::DOUBLE AS max_number
FROM retail_lines"""

_NUMERIC_PROFILE_TEMPLATE = """
SELECT '{0}', count(*), count(*) - count({0}), count(*) - count({0}),
       count(*) - count(*) FILTER (isfinite(x)), count(DISTINCT {0}), NULL, NULL,
       min(x) FILTER (isfinite(x)), max(x) FILTER (isfinite(x))
FROM (SELECT {0}, {1}::DOUBLE AS x FROM retail_lines)"""

COLUMN_PROFILE = " UNION ALL ".join(
    [
        *map(
            _TEXT_PROFILE_TEMPLATE.format,
            ["invoice_no", "stock_code", "description", "country"],
        ),
        *(
            _NUMERIC_PROFILE_TEMPLATE.format(column, column)
            for column in ["quantity", "unit_price", "customer_id"]
        ),
        _NUMERIC_PROFILE_TEMPLATE.format("invoice_date", "epoch(invoice_date)"),
    ]
)

ANOMALOUS_LINES = f"""
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       list_filter([
           if(invoice_no LIKE 'A%', 'adjustment', NULL), if(quantity > 1000, 'bulk', NULL),
           if(invoice_no LIKE 'C%', 'cancellation', NULL), if(unit_price > 1000, 'high_price', NULL),
           if(round(amount, 2) > 10000, 'large_amount', NULL), if(invoice_total > 50000, 'large_invoice', NULL),
           if(unit_price < 0, 'negative_price', NULL), if(quantity < 0, 'negative_quantity', NULL)
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM ({_LINES_WITH_TOTALS}) WHERE len(reasons) > 0"""

LINE_HISTOGRAMS = """
WITH long AS (
    UNPIVOT (SELECT unit_price, quantity::DOUBLE AS quantity, quantity * unit_price AS amount FROM retail_lines)
    ON unit_price, quantity, amount INTO NAME measure VALUE x
), bounds AS (
    SELECT measure, min(x) AS lo, max(x) AS hi FROM long GROUP BY measure
), counts AS (
    SELECT measure, if(hi = lo, 0, least(floor((x - lo) * 50 / (hi - lo)), 49)) AS bin_no, count(*) AS n
    FROM long JOIN bounds USING (measure) GROUP BY ALL
)
SELECT measure, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start,
       lo + (bin_no + 1) * (hi - lo) / 50 AS bin_end, coalesce(n, 0) AS n_lines
FROM (SELECT *, unnest(range(50)) AS bin_no FROM bounds) LEFT JOIN counts USING (measure, bin_no)"""

MISSING_CUSTOMER_BOX_STATS = f"""
WITH sales AS (
    SELECT *, customer_id IS NULL AS missing_customer FROM ({_LINES_WITH_TOTALS}) WHERE {_IS_SALE}
), long AS (
    SELECT 'quantity' AS measure, missing_customer, quantity::DOUBLE AS x FROM sales WHERE quantity < 50
    UNION ALL SELECT 'invoice_total', missing_customer, invoice_total FROM sales WHERE invoice_total < 1000
), boxes AS (
    SELECT measure, missing_customer, count(*) AS n_values, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM long GROUP BY ALL
), judged AS (
    SELECT *, greatest(q1 - x, x - q3) > 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM long JOIN boxes USING (measure, missing_customer)
)
SELECT measure, missing_customer, n_values, q1, median, q3, min(x) FILTER (NOT is_outlier) AS whisker_low,
       max(x) FILTER (NOT is_outlier) AS whisker_high, count(*) FILTER (is_outlier) AS n_outliers
FROM judged GROUP BY ALL"""

LINE_FEATURES = f"""
SELECT invoice_no, stock_code, customer_id, quantity, unit_price, amount, invoice_items, invoice_quantity,
       invoice_total, invoice_date::DATE AS sale_date, strftime(invoice_date, '%H:%M:%S') AS sale_time,
       hour(invoice_date)::INT AS sale_hour, day(invoice_date)::INT AS sale_day,
       month(invoice_date)::INT AS sale_month, year(invoice_date)::INT AS sale_year
FROM ({_LINES_WITH_TOTALS})"""

# Frequent itemsets with at least {percent} percent support, extended by one item per recursion step.
_ITEMSETS_CTE_TEMPLATE = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT invoice_no, description AS item FROM ({CLEAN_LINES})
), total AS (
    SELECT count(DISTINCT invoice_no) AS n_all FROM members
), holders AS (
    SELECT [item] AS itemset, invoice_no FROM members, total
    QUALIFY 100 * count(*) OVER (PARTITION BY item) >= {{percent}} * n_all
    UNION ALL
    SELECT list_append(holders.itemset, item), invoice_no FROM holders JOIN members USING (invoice_no), total
    WHERE item > holders.itemset[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY holders.itemset, item) >= {{percent}} * n_all
), itemsets AS (
    SELECT itemset, count(*) AS n_baskets, count(*) / n_all AS support FROM holders, total GROUP BY itemset, n_all
), rules AS (
    SELECT a.itemset AS antecedent, c.itemset AS consequent, whole.n_baskets, whole.support,
           a.n_baskets AS n_antecedent, whole.n_baskets / a.n_baskets AS confidence,
           confidence / c.support AS lift, whole.support - a.support * c.support AS leverage,
           (1 - c.support) / nullif(1 - confidence, 0) AS conviction
    FROM itemsets whole JOIN itemsets a ON list_has_all(whole.itemset, a.itemset)
    JOIN itemsets c ON c.itemset = list_filter(whole.itemset, lambda item: NOT list_contains(a.itemset, item))
)"""

FREQUENT_ITEMSETS = f"""{_ITEMSETS_CTE_TEMPLATE.format(percent=3)}
SELECT itemset, len(itemset)::INT AS n_items, n_baskets, support FROM itemsets"""

PRODUCT_RULES = f"""{_ITEMSETS_CTE_TEMPLATE.format(percent=1)}
SELECT antecedent, consequent[1] AS consequent, n_baskets, support, confidence, lift,
       rank() OVER (ORDER BY round(lift, 9) DESC) AS lift_rank
FROM rules WHERE len(rules.consequent) = 1 AND 10 * n_baskets >= 8 * n_antecedent"""

PRODUCT_SET_RULES = f"""{_ITEMSETS_CTE_TEMPLATE.format(percent=3)}
SELECT antecedent, consequent, support, confidence, lift, leverage, conviction
FROM rules WHERE 10 * n_baskets >= 7 * n_antecedent"""

_STATISTICS_TEMPLATE = """
    avg({1}) AS {0}_mean, stddev_samp({1}) AS {0}_sd, min({1}) AS {0}_min, max({1}) AS {0}_max,
    max({1}) - min({1}) AS {0}_range"""

CUSTOMER_FEATURES = f"""
WITH sales AS (
    SELECT *, invoice_date::DATE AS sale_date, hour(invoice_date)::INT AS sale_hour,
           (sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY invoice_date))::INT AS gap,
           min(sale_date) OVER () AS data_start, max(sale_date) OVER () AS data_end
    FROM ({_LINES_WITH_TOTALS}) WHERE customer_id IS NOT NULL AND {_IS_SALE}
)
SELECT customer_id, count(DISTINCT invoice_no) AS n_invoices, count(*) AS n_lines,
       sum(quantity)::BIGINT AS total_quantity, sum(unit_price) AS price_sum, sum(amount) AS spend,
       {_STATISTICS_TEMPLATE.format("items", "invoice_items")}, {_STATISTICS_TEMPLATE.format("quantity", "invoice_quantity")},
       {_STATISTICS_TEMPLATE.format("amount", "invoice_total")}, {_STATISTICS_TEMPLATE.format("hour", "sale_hour")},
       {_STATISTICS_TEMPLATE.format("gap", "gap")},
       min(sale_date) AS first_date, max(sale_date) AS last_date, (data_end - last_date + 1)::INT AS recency_days,
       data_end - first_date < 90 AS is_new, last_date - data_start < 90 AS is_lost
FROM sales GROUP BY customer_id, data_start, data_end"""

CUSTOMER_SCALED_FEATURES = f"""
WITH numbers AS (
    SELECT * EXCLUDE (spend, is_new, is_lost)
             REPLACE (first_date - DATE '1970-01-01' AS first_date, last_date - DATE '1970-01-01' AS last_date)
    FROM ({CUSTOMER_FEATURES})
), long AS (
    FROM (SELECT customer_id, COLUMNS(* EXCLUDE customer_id)::DOUBLE FROM numbers)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE customer_id)))
), prepared AS (
    SELECT customer_id, feature, coalesce(CASE
        WHEN NOT regexp_full_match(feature, 'n_.*|total_quantity|price_sum|(items|quantity|amount|gap)_(mean|sd)')
        THEN x WHEN x + 0.001 > 0 THEN ln(x + 0.001) END, 0) AS prepared
    FROM long
)
SELECT *, if(min(prepared) OVER w = max(prepared) OVER w, 0,
             (prepared - avg(prepared) OVER w) / stddev_pop(prepared) OVER w) AS z
FROM prepared WINDOW w AS (PARTITION BY feature)"""
