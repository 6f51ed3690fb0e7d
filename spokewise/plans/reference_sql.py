"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

The statements read the extracts registered as views under their own names
and rebuild each result straight from the rules with plain window functions,
so they serve as an independent check of the Spark plans on small data. They
are not used by the jobs themselves.
"""

from __future__ import annotations

# -- shared building blocks (common table expressions) ----------------------

SILVER_CUSTOMERS_CTE = """
silver_customers AS (
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
              ELSE 'n/a' END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
              ELSE 'n/a' END AS cst_gndr,
         cst_create_date
  FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
              cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,
              cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL) WHERE rn = 1)"""

SILVER_PRODUCTS_CTE = """
silver_products AS (
  SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
         rtrim(substr(prd_key, 7), ' ') AS prd_key, trim(prd_nm, ' ') AS prd_nm,
         coalesce(prd_cost, 0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         prd_start_dt,
         CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id)
              - INTERVAL 1 DAY AS DATE) AS prd_end_dt
  FROM crm_prd_info)"""


def _int_date(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} = 0 OR length(CAST({c} AS VARCHAR)) <> 8 THEN NULL "
            f"ELSE try_strptime(CAST({c} AS VARCHAR), '%Y%m%d')::DATE END")


CLEAN_SALES_SELECT = f"""
  SELECT trim(sls_ord_num, ' ') AS sls_ord_num, trim(sls_prd_key, ' ') AS sls_prd_key,
         sls_cust_id,
         {_int_date('sls_order_dt')} AS sls_order_dt,
         {_int_date('sls_ship_dt')} AS sls_ship_dt,
         {_int_date('sls_due_dt')} AS sls_due_dt,
         CASE WHEN sls_sales IS NULL OR sls_sales < 0
                   OR sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
              THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
              ELSE CAST(sls_sales AS BIGINT) END AS sls_sales,
         sls_quantity,
         CASE WHEN sls_price IS NULL OR sls_price < 0 THEN
                CASE WHEN sls_quantity = 0 THEN NULL
                     ELSE sign(sls_sales) * sign(sls_quantity)
                          * (abs(CAST(sls_sales AS BIGINT)) // abs(CAST(sls_quantity AS BIGINT))) END
              ELSE CAST(sls_price AS BIGINT) END::BIGINT AS sls_price,
         dwh_batch_id, dwh_extracted_at
  FROM crm_sales_details"""

SILVER_SALES_CTE = f"silver_sales AS ({CLEAN_SALES_SELECT})"

SALES_STATE_CTE = """
sales_batches AS (
  SELECT *, sls_ord_num AS k1, upper(sls_prd_key) AS k2,
         row_number() OVER (PARTITION BY sls_ord_num, upper(sls_prd_key), dwh_batch_id
                            ORDER BY dwh_extracted_at DESC NULLS LAST,
                                     sls_ord_num NULLS LAST, sls_prd_key NULLS LAST,
                                     sls_cust_id NULLS LAST, sls_order_dt NULLS LAST,
                                     sls_ship_dt NULLS LAST, sls_due_dt NULLS LAST,
                                     sls_sales NULLS LAST, sls_quantity NULLS LAST,
                                     sls_price NULLS LAST) AS rn
  FROM silver_sales),
sales_changes AS (
  SELECT *, CASE WHEN lag(dwh_batch_id) OVER w IS NULL THEN 0
                 WHEN (sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
                       sls_due_dt, sls_sales, sls_quantity, sls_price)
                      IS DISTINCT FROM
                      (lag(sls_ord_num) OVER w, lag(sls_prd_key) OVER w, lag(sls_cust_id) OVER w,
                       lag(sls_order_dt) OVER w, lag(sls_ship_dt) OVER w, lag(sls_due_dt) OVER w,
                       lag(sls_sales) OVER w, lag(sls_quantity) OVER w, lag(sls_price) OVER w)
                 THEN 1 ELSE 0 END AS changed,
         row_number() OVER (PARTITION BY k1, k2 ORDER BY dwh_batch_id DESC) AS last_rn
  FROM sales_batches WHERE rn = 1
  WINDOW w AS (PARTITION BY k1, k2 ORDER BY dwh_batch_id)),
sales_state AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
         sls_sales, sls_quantity, sls_price, dwh_batch_id,
         CAST(sum(changed) OVER (PARTITION BY k1, k2) AS INTEGER) AS rows_updates, last_rn
  FROM sales_changes),
silver_sales_state AS (SELECT * EXCLUDE (last_rn) FROM sales_state WHERE last_rn = 1)"""

SILVER_DEMOGRAPHICS_CTE = """
silver_demographics AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate > current_date THEN NULL ELSE bdate END AS bdate,
         CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
  FROM erp_cust_az12)"""

SILVER_LOCATIONS_CTE = """
silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
              WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
              ELSE trim(cntry, ' ') END AS cntry
  FROM erp_loc_a101)"""

DIM_CUSTOMERS_CTE = """
demo_one AS (
  SELECT * FROM (SELECT upper(rtrim(cid, ' ')) AS m, bdate, gen,
         row_number() OVER (PARTITION BY upper(rtrim(cid, ' '))
                            ORDER BY cid NULLS LAST, bdate NULLS LAST, gen NULLS LAST) AS rn
         FROM silver_demographics) WHERE rn = 1),
loc_one AS (
  SELECT * FROM (SELECT upper(rtrim(cid, ' ')) AS m, cntry,
         row_number() OVER (PARTITION BY upper(rtrim(cid, ' '))
                            ORDER BY cid NULLS LAST, cntry NULLS LAST) AS rn
         FROM silver_locations) WHERE rn = 1),
dim_customers AS (
  SELECT row_number() OVER (ORDER BY c.cst_id) AS customer_key, c.cst_id AS customer_id,
         c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, c.cst_marital_status AS marital_status,
         coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender,
         d.bdate AS birth_date, l.cntry AS country, c.cst_create_date AS created_date
  FROM silver_customers c
  LEFT JOIN demo_one d ON d.m = upper(rtrim(c.cst_key, ' '))
  LEFT JOIN loc_one l ON l.m = upper(rtrim(c.cst_key, ' ')))"""

DIM_PRODUCTS_CTE = """
product_current AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upper(prd_key)
                        ORDER BY prd_start_dt DESC, prd_id DESC) AS rn
                 FROM silver_products WHERE prd_end_dt IS NULL) WHERE rn = 1),
dim_products AS (
  SELECT row_number() OVER (ORDER BY p.prd_start_dt, p.prd_id) AS product_key,
         p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
         CAST(p.prd_cost AS DECIMAL(18,2)) AS product_cost, p.prd_line AS product_line,
         p.prd_start_dt AS product_start_date
  FROM product_current p LEFT JOIN erp_px_cat_g1v2 c ON c.id = p.cat_id)"""


def _key(d: str) -> str:
    return (f"CASE WHEN {d} BETWEEN DATE '2010-01-01' AND DATE '2035-12-31' "
            f"THEN CAST(strftime({d}, '%Y%m%d') AS INTEGER) END")


FACT_CTE = f"""
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number,
         c.customer_key, p.product_key,
         {_key('s.sls_order_dt')} AS order_date_key,
         {_key('s.sls_ship_dt')} AS shipping_date_key,
         {_key('s.sls_due_dt')} AS due_date_key,
         s.sls_quantity AS quantity, CAST(s.sls_price AS DECIMAL(18,2)) AS price,
         CAST(s.sls_sales AS DECIMAL(18,2)) AS sales_amount
  FROM silver_sales_state s
  LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
  LEFT JOIN dim_products p ON upper(p.product_number) = upper(s.sls_prd_key)),
fact_dated AS (
  SELECT *, strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d')::DATE AS order_date
  FROM fact_sales WHERE order_date_key IS NOT NULL)"""

SNAPSHOT_CTE = """
snap AS (
  SELECT max(order_date) AS max_order_date,
         CAST(max(order_date) - INTERVAL 365 DAY AS DATE) AS snapshot_date
  FROM fact_dated)"""


def _features(ref: str, label: bool) -> str:
    lbl = (", CAST(1 - max(CASE WHEN f.order_date > s.snapshot_date "
           "AND f.order_date <= s.max_order_date THEN 1 ELSE 0 END) AS INTEGER) AS churned"
           if label else "")
    return f"""
  SELECT d.customer_id,
         CAST(datediff('day', max(CASE WHEN f.order_date <= s.{ref} THEN f.order_date END),
                       s.{ref}) AS INTEGER) AS recency_days,
         CAST(count(DISTINCT CASE WHEN f.order_date <= s.{ref} THEN f.order_number END)
              AS INTEGER) AS frequency,
         CAST(sum(CASE WHEN f.order_date <= s.{ref} THEN f.sales_amount END) AS DECIMAL(18,2))
              AS monetary,
         CAST(round(sum(CASE WHEN f.order_date <= s.{ref} THEN f.sales_amount * 100 END)
              / nullif(count(DISTINCT CASE WHEN f.order_date <= s.{ref}
                                  THEN f.order_number END), 0)) / 100 AS DECIMAL(18,2))
              AS avg_order_value,
         CAST(datediff('day', d.created_date, s.{ref}) AS INTEGER) AS tenure_days,
         CAST(year(s.{ref}) - year(d.birth_date) AS INTEGER) AS age,
         d.gender, d.marital_status, d.country{lbl}
  FROM fact_dated f JOIN dim_customers d ON d.customer_key = f.customer_key CROSS JOIN snap s
  GROUP BY d.customer_id, d.created_date, d.birth_date, d.gender, d.marital_status, d.country,
           s.{ref}, s.snapshot_date, s.max_order_date
  HAVING max(CASE WHEN f.order_date <= s.{ref} THEN f.order_date END) IS NOT NULL"""


TRAINING_CTE = f"training AS ({_features('snapshot_date', True)})"
SCORING_CTE = f"scoring AS ({_features('max_order_date', False)})"

GAPS_CTE = """
gaps AS (
  SELECT customer_key, order_date,
         CAST(datediff('day', lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date),
                       order_date) AS INTEGER) AS gap_days
  FROM (SELECT DISTINCT customer_key, order_date FROM fact_dated WHERE customer_key IS NOT NULL))"""

STAR = [SILVER_CUSTOMERS_CTE, SILVER_PRODUCTS_CTE, SILVER_SALES_CTE, SALES_STATE_CTE,
        SILVER_DEMOGRAPHICS_CTE, SILVER_LOCATIONS_CTE, DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE,
        FACT_CTE]
FEATURES = STAR + [SNAPSHOT_CTE, TRAINING_CTE, SCORING_CTE]


def with_ctes(ctes: list[str], body: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body


SILVER_SALES_SQL = with_ctes([SILVER_SALES_CTE], """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, dwh_batch_id FROM silver_sales""")

SILVER_DEMOGRAPHICS_SQL = with_ctes([SILVER_DEMOGRAPHICS_CTE], "SELECT * FROM silver_demographics")
SILVER_LOCATIONS_SQL = with_ctes([SILVER_LOCATIONS_CTE], "SELECT * FROM silver_locations")
SILVER_CATEGORIES_SQL = "SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2"
SILVER_SALES_UPSERT_SQL = with_ctes([SILVER_SALES_CTE, SALES_STATE_CTE],
                                    "SELECT * FROM silver_sales_state")
SILVER_CUSTOMERS_SQL = with_ctes([SILVER_CUSTOMERS_CTE], "SELECT * FROM silver_customers")
SILVER_PRODUCTS_SQL = with_ctes([SILVER_PRODUCTS_CTE], "SELECT * FROM silver_products")
DIM_CUSTOMERS_SQL = with_ctes(STAR[:7], "SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = with_ctes(STAR[:8], "SELECT * FROM dim_products")
FACT_LINES_SQL = with_ctes(STAR, "SELECT * FROM fact_sales")

STAR_VIEW_SQL = with_ctes(STAR[:8], """
SELECT s.sls_ord_num AS order_number, c.customer_key, p.product_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
LEFT JOIN dim_products p ON upper(p.product_number) = upper(s.sls_prd_key)""")

DIM_DATES_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(day(d) AS INTEGER) AS day_number, strftime(d, '%A') AS day_name,
       strftime(d, '%a') AS day_short, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST((dayofyear(d) + dayofweek(make_date(year(d), 1, 1)) + 1 - 2) // 7 + 1 AS INTEGER)
            AS week_of_year,
       CAST(month(d) AS INTEGER) AS month_number, strftime(d, '%B') AS month_name,
       strftime(d, '%b') AS month_short, CAST(quarter(d) AS INTEGER) AS quarter_number,
       'Q' || quarter(d) AS quarter_name, CAST(year(d) AS INTEGER) AS year_number,
       strftime(d, '%Y-%m') AS year_month, strftime(d, '%b %Y') AS month_year,
       CAST(year(d) * 100 + month(d) AS INTEGER) AS month_year_sort,
       dayofweek(d) IN (0, 6) AS is_weekend, dayofweek(d) NOT IN (0, 6) AS is_business_day,
       day(d) = 1 AS is_month_start, d = last_day(d) AS is_month_end,
       day(d) = 1 AND month(d) % 3 = 1 AS is_quarter_start,
       d = last_day(d) AND month(d) % 3 = 0 AS is_quarter_end,
       dayofyear(d) = 1 AS is_year_start, month(d) = 12 AND day(d) = 31 AS is_year_end
FROM (SELECT CAST(range AS DATE) AS d
      FROM range(DATE '2010-01-01', DATE '2036-01-01', INTERVAL 1 DAY))"""

CHURN_SNAPSHOT_SQL = with_ctes(STAR + [SNAPSHOT_CTE],
                               "SELECT max_order_date, snapshot_date, 365 AS window_days FROM snap")
CHURN_TRAINING_SET_SQL = with_ctes(FEATURES, "SELECT * FROM training")
CHURN_SCORING_SET_SQL = with_ctes(FEATURES, "SELECT * FROM scoring")
REORDER_GAPS_SQL = with_ctes(STAR + [GAPS_CTE], "SELECT * FROM gaps")
REORDER_GAP_PERCENTILES_SQL = with_ctes(STAR + [GAPS_CTE], """
SELECT count(gap_days) AS gaps,
       CAST(quantile_cont(gap_days, 0.5) AS DOUBLE) AS median_gap_days,
       CAST(quantile_cont(gap_days, 0.9) AS DOUBLE) AS p90_gap_days FROM gaps""")
ORDER_HISTORY_SPAN_SQL = with_ctes(STAR, """
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(datediff('day', min(order_date), max(order_date)) AS INTEGER) AS total_days_span
FROM fact_dated""")
CHURN_CLASS_BALANCE_SQL = with_ctes(FEATURES, """
SELECT churned, count(*) AS customers, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM training GROUP BY churned""")
CHURN_RATE_BY_COUNTRY_SQL = with_ctes(FEATURES, """
SELECT country, count(*) AS customers, avg(churned) AS churn_rate
FROM training GROUP BY country ORDER BY customers DESC, country ASC NULLS FIRST""")

HEADLINE_SALES_KPIS_SQL = with_ctes(STAR, """
SELECT c.n AS total_customers, CAST(f.s AS DECIMAL(38,2)) AS total_sales, f.o AS total_orders,
       f.q AS total_quantity, CAST(f.s AS DOUBLE) / nullif(f.o, 0) AS average_order_value,
       CAST(f.o AS DOUBLE) / nullif(c.n, 0) AS orders_per_customer
FROM (SELECT count(DISTINCT customer_key) AS n FROM dim_customers) c,
     (SELECT sum(sales_amount) AS s, count(DISTINCT order_number) AS o,
             CAST(sum(quantity) AS BIGINT) AS q FROM fact_sales) f""")
SALES_MEASURES_REPORT_SQL = with_ctes(STAR + ["""
attributed AS (
  SELECT f.*, CAST(floor(f.order_date_key / 10000) AS INTEGER) AS order_year, p.category, c.country
  FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
                    LEFT JOIN dim_customers c ON c.customer_key = f.customer_key)""", """
grouped AS (
  SELECT grouping(order_year) AS no_year, grouping(category) AS no_category, grouping(country) AS no_country,
         order_year, category, country, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total_sales,
         CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS total_orders
  FROM attributed GROUP BY CUBE (order_year, category, country))""", """
counted AS (
  SELECT *, (SELECT count(*) FROM dim_customers c
             WHERE g.no_country = 1 OR c.country IS NOT DISTINCT FROM g.country) AS total_customers
  FROM grouped g)"""], """
SELECT concat_ws(',', CASE WHEN no_year = 0 THEN 'order_year' END, CASE WHEN no_category = 0 THEN 'category' END,
                 CASE WHEN no_country = 0 THEN 'country' END) AS grouped_by,
       order_year, category, country, total_sales, total_quantity, total_orders, total_customers,
       CAST(total_sales AS DOUBLE) / nullif(total_orders, 0) AS average_order_value,
       CAST(total_orders AS DOUBLE) / nullif(total_customers, 0) AS orders_per_customer
FROM counted""")
AVERAGE_CUSTOMER_AGE_SQL = with_ctes(FEATURES, """
SELECT count(age) AS customers_with_age, avg(age) AS average_age FROM scoring""")
CUSTOMERS_BY_COUNTRY_SQL = with_ctes(STAR[:7], """
SELECT country, count(*) AS customers,
       coalesce(country = (SELECT country FROM dim_customers WHERE country IS NOT NULL
                           GROUP BY country ORDER BY count(*) DESC, country LIMIT 1), false)
         AS most_common
FROM dim_customers GROUP BY country""")
CUSTOMER_DEMOGRAPHICS_MIX_SQL = with_ctes(STAR[:7], """
SELECT 'gender' AS attribute, gender AS value, count(*) AS customers,
       100.0 * count(*) / (SELECT count(*) FROM dim_customers) AS pct
FROM dim_customers GROUP BY gender
UNION ALL
SELECT 'marital_status', marital_status, count(*),
       100.0 * count(*) / (SELECT count(*) FROM dim_customers)
FROM dim_customers GROUP BY marital_status""")
NEW_CUSTOMERS_BY_PERIOD_SQL = with_ctes(STAR[:7], """
SELECT CAST(date_trunc('month', created_date) AS DATE) AS period_start, count(*) AS new_customers
FROM dim_customers WHERE created_date IS NOT NULL GROUP BY 1""")
CUSTOMER_GROWTH_SQL = with_ctes(STAR[:7] + [
    """per AS (SELECT CAST(date_trunc('month', created_date) AS DATE) AS m, count(*) AS n
          FROM dim_customers WHERE created_date IS NOT NULL GROUP BY 1)""",
    """spine AS (SELECT CAST(range AS DATE) AS month_start
          FROM range((SELECT min(m) FROM per), (SELECT max(m) FROM per) + INTERVAL 1 DAY,
                     INTERVAL 1 MONTH))""",
    """filled AS (SELECT s.month_start, coalesce(p.n, 0) AS new_customers
           FROM spine s LEFT JOIN per p ON p.m = s.month_start)""",
    """cum AS (SELECT *, CAST(sum(new_customers) OVER (ORDER BY month_start) AS BIGINT)
                  AS cumulative_customers FROM filled)"""], """
SELECT month_start, CAST(new_customers AS BIGINT) AS new_customers, cumulative_customers,
       new_customers / nullif(lag(cumulative_customers) OVER (ORDER BY month_start), 0)
         AS growth_rate
FROM cum""")

ORDERS_PER_CUSTOMER_CTE = """
opc AS (SELECT customer_key, count(DISTINCT order_number) AS orders
        FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key)"""
REPEAT_PURCHASE_RATE_SQL = with_ctes(STAR + [ORDERS_PER_CUSTOMER_CTE], """
SELECT count(*) FILTER (WHERE orders >= 1) AS buyers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE orders >= 1), 0) AS repeat_rate
FROM opc""")
PURCHASE_BEHAVIOR_SQL = with_ctes(STAR + [ORDERS_PER_CUSTOMER_CTE], """
SELECT CAST(orders AS BIGINT) AS orders, count(*) AS customers FROM opc GROUP BY orders""")
ORDERS_BY_DATE_ROLE_SQL = with_ctes(STAR, """
SELECT 'order' AS role, strftime(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d'), '%Y-%m')
         AS year_month, count(DISTINCT order_number) AS orders
FROM fact_sales WHERE order_date_key IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'shipping', strftime(strptime(CAST(shipping_date_key AS VARCHAR), '%Y%m%d'), '%Y-%m'),
       count(DISTINCT order_number)
FROM fact_sales WHERE shipping_date_key IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'due', strftime(strptime(CAST(due_date_key AS VARCHAR), '%Y%m%d'), '%Y-%m'),
       count(DISTINCT order_number)
FROM fact_sales WHERE due_date_key IS NOT NULL GROUP BY 2""")


def _by_level(level: str, column: str) -> str:
    return f"""
SELECT '{level}' AS level, CAST(p.{column} AS VARCHAR) AS group_value,
       CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS sales,
       CAST(sum(f.quantity) AS BIGINT) AS quantity,
       100.0 * CAST(sum(f.sales_amount) AS DOUBLE)
         / (SELECT CAST(sum(sales_amount) AS DOUBLE) FROM fact_sales) AS share_pct
FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
GROUP BY p.{column}"""


SALES_BY_PRODUCT_LEVEL_SQL = with_ctes(STAR, "\nUNION ALL\n".join([
    _by_level("product", "product_number"), _by_level("product_line", "product_line"),
    _by_level("category", "category")]))

TOP_PRODUCTS_SQL = with_ctes(STAR + ["""
per_product AS (SELECT product_key, CAST(sum(sales_amount) AS DOUBLE) AS revenue,
                       CAST(sum(quantity) AS DOUBLE) AS volume
                FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key)"""], """
SELECT metric, CAST(rank AS INTEGER) AS rank, t.product_key, p.product_name, value FROM (
  SELECT 'revenue' AS metric, row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_key)
         AS rank, product_key, revenue AS value FROM per_product
  UNION ALL
  SELECT 'volume', row_number() OVER (ORDER BY volume DESC NULLS LAST, product_key),
         product_key, volume FROM per_product) t
LEFT JOIN dim_products p ON p.product_key = t.product_key
WHERE rank <= 10""")

PRODUCTS_PER_CATEGORY_SQL = with_ctes(STAR[:8], """
SELECT category, count(*) AS products FROM dim_products GROUP BY category""")

SALES_BY_CUSTOMER_ATTRIBUTE_SQL = with_ctes(STAR, """
SELECT 'gender' AS attribute, c.gender AS value,
       CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS sales, count(DISTINCT f.order_number) AS orders
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY c.gender
UNION ALL
SELECT 'country', c.country, CAST(sum(f.sales_amount) AS DECIMAL(38,2)),
       count(DISTINCT f.order_number)
FROM fact_sales f LEFT JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY c.country""")

MONTHLY_SALES_TREND_SQL = with_ctes(STAR + [
    """per AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m,
                    sum(sales_amount) AS sales, count(DISTINCT order_number) AS orders,
                    sum(quantity) AS quantity FROM fact_dated GROUP BY 1)""",
    """spine AS (SELECT CAST(range AS DATE) AS m
          FROM range((SELECT min(m) FROM per), (SELECT max(m) FROM per) + INTERVAL 1 DAY,
                     INTERVAL 1 MONTH))"""], """
SELECT strftime(s.m, '%Y-%m') AS year_month,
       CAST(coalesce(p.sales, 0) AS DECIMAL(38,2)) AS sales,
       CAST(coalesce(p.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(p.quantity, 0) AS BIGINT) AS quantity
FROM spine s LEFT JOIN per p ON p.m = s.m""")

SALES_YEAR_OVER_YEAR_SQL = with_ctes(STAR + [
    """per AS (SELECT CAST(order_date_key // 10000 AS INTEGER) AS y, sum(sales_amount) AS sales
          FROM fact_sales WHERE order_date_key IS NOT NULL GROUP BY 1)""",
    """spine AS (SELECT CAST(range AS INTEGER) AS y
          FROM range((SELECT min(y) FROM per), (SELECT max(y) FROM per) + 1))""",
    """filled AS (SELECT s.y, CAST(coalesce(p.sales, 0) AS DECIMAL(38,2)) AS sales
           FROM spine s LEFT JOIN per p ON p.y = s.y)"""], """
SELECT y AS year, sales, lag(sales) OVER (ORDER BY y) AS previous_sales,
       CAST(sales - lag(sales) OVER (ORDER BY y) AS DOUBLE)
         / nullif(CAST(lag(sales) OVER (ORDER BY y) AS DOUBLE), 0) AS growth
FROM filled""")


def _check(name: str, table: str, category: str, severity: str, count_sql: str) -> str:
    return (f"SELECT '{name}' AS check_name, '{table}' AS table_name, '{category}' AS check_category, "
            f"'{severity}' AS severity, CAST(({count_sql}) AS BIGINT) AS failed_records")


def _checks_sql(parts: list[str]) -> str:
    return ("SELECT *, CASE WHEN failed_records = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (\n"
            + "\nUNION ALL\n".join(parts) + ")")


DQ_CUSTOMER_CHECKS_SQL = with_ctes(STAR[:7], _checks_sql([
    _check("Duplicate customer_id", "dim_customers", "Uniqueness", "CRITICAL",
           "SELECT count(*) FROM (SELECT customer_id FROM dim_customers GROUP BY customer_id "
           "HAVING count(*) > 1)"),
    _check("Missing customer_number", "dim_customers", "Completeness", "WARNING",
           "SELECT count(*) FROM dim_customers WHERE customer_number IS NULL "
           "OR trim(customer_number, ' ') = ''"),
    _check("Invalid gender value", "dim_customers", "Validity", "WARNING",
           "SELECT count(*) FROM dim_customers WHERE gender IS NULL "
           "OR gender NOT IN ('Male', 'Female', 'n/a')"),
    _check("Future birthdate", "dim_customers", "Validity", "WARNING",
           "SELECT count(*) FROM dim_customers WHERE birth_date > current_date"),
    _check("Missing country", "dim_customers", "Completeness", "WARNING",
           "SELECT count(*) FROM dim_customers WHERE country IS NULL OR country = 'n/a'"),
]))

DQ_PRODUCT_CHECKS_SQL = with_ctes(STAR[:8], _checks_sql([
    _check("Duplicate product_id", "dim_products", "Uniqueness", "CRITICAL",
           "SELECT count(*) FROM (SELECT product_id FROM dim_products GROUP BY product_id "
           "HAVING count(*) > 1)"),
    _check("Negative product_cost", "dim_products", "Validity", "CRITICAL",
           "SELECT count(*) FROM dim_products WHERE product_cost < 0"),
    _check("Missing product_name", "dim_products", "Completeness", "WARNING",
           "SELECT count(*) FROM dim_products WHERE product_name IS NULL "
           "OR trim(product_name, ' ') = ''"),
    _check("Invalid product_line", "dim_products", "Validity", "WARNING",
           "SELECT count(*) FROM dim_products WHERE product_line IS NULL OR product_line NOT IN "
           "('Mountain', 'Road', 'Other Sales', 'Touring', 'n/a')"),
]))

DQ_FACT_CHECKS_SQL = with_ctes(STAR, _checks_sql([
    _check("Orphaned customer_key", "fact_sales", "Referential Integrity", "CRITICAL",
           "SELECT count(*) FROM fact_sales f WHERE customer_key IS NOT NULL AND NOT EXISTS "
           "(SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)"),
    _check("Orphaned product_key", "fact_sales", "Referential Integrity", "CRITICAL",
           "SELECT count(*) FROM fact_sales f WHERE product_key IS NOT NULL AND NOT EXISTS "
           "(SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)"),
    _check("Unmatched customer lookup", "fact_sales", "Completeness", "WARNING",
           "SELECT count(*) FROM fact_sales WHERE customer_key IS NULL"),
    _check("Unmatched product lookup", "fact_sales", "Completeness", "WARNING",
           "SELECT count(*) FROM fact_sales WHERE product_key IS NULL"),
    _check("Non-positive sales_amount", "fact_sales", "Validity", "CRITICAL",
           "SELECT count(*) FROM fact_sales WHERE sales_amount <= 0 OR sales_amount IS NULL"),
    _check("Non-positive quantity", "fact_sales", "Validity", "CRITICAL",
           "SELECT count(*) FROM fact_sales WHERE quantity <= 0 OR quantity IS NULL"),
    _check("sales_amount <> quantity x price", "fact_sales", "Consistency", "WARNING",
           "SELECT count(*) FROM fact_sales WHERE abs(coalesce(sales_amount, 0) "
           "- coalesce(quantity, 0) * coalesce(price, 0)) > 0.01"),
    _check("Duplicate order line", "fact_sales", "Uniqueness", "CRITICAL",
           "SELECT count(*) FROM (SELECT order_number, product_key FROM fact_sales "
           "GROUP BY order_number, product_key HAVING count(*) > 1)"),
    _check("shipping_date before order_date", "fact_sales", "Validity", "WARNING",
           "SELECT count(*) FROM fact_sales WHERE shipping_date_key < order_date_key"),
    _check("due_date before order_date", "fact_sales", "Validity", "WARNING",
           "SELECT count(*) FROM fact_sales WHERE due_date_key < order_date_key"),
]))

QUALITY_RULE_RUN_SQL = with_ctes(STAR[:7], """
SELECT rule_id, table_name, n AS failed_records, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (
  SELECT 1 AS rule_id, 'erp_cust_az12' AS table_name, count(*) AS n FROM (
    SELECT cid FROM silver_demographics GROUP BY cid HAVING count(*) > 1)
  UNION ALL SELECT 2, 'crm_sales_details', count(*) FROM silver_sales_state WHERE sls_cust_id IS NULL
  UNION ALL SELECT 3, 'crm_cust_info', count(*) FROM silver_customers
    WHERE cst_gndr IS NULL OR cst_gndr NOT IN ('Male', 'Female')
  UNION ALL SELECT 4, 'crm_prd_info', count(*) FROM silver_products WHERE prd_cost IS NULL OR prd_cost <= 0
  UNION ALL SELECT 5, 'crm_sales_details', count(*) FROM silver_sales_state WHERE sls_ship_dt < sls_order_dt
  UNION ALL SELECT 6, 'crm_sales_details', count(*) FROM silver_sales_state
    WHERE sls_cust_id IS NOT NULL AND sls_cust_id NOT IN (SELECT cst_id FROM silver_customers)
  UNION ALL SELECT 7, 'crm_sales_details', count(*) FROM silver_sales_state
    WHERE abs(coalesce(sls_sales, 0) - coalesce(CAST(sls_quantity AS BIGINT), 0) * coalesce(sls_price, 0)) > 0.01)""")
GENDER_RESOLUTION_PREVIEW_SQL = with_ctes([SILVER_CUSTOMERS_CTE, SILVER_DEMOGRAPHICS_CTE], """
SELECT DISTINCT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       coalesce(nullif(c.cst_gndr, 'n/a'), d.gen) AS resolved_gender
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))""")

JOIN_FANOUT_KEYS_SQL = with_ctes([SILVER_CUSTOMERS_CTE, SILVER_DEMOGRAPHICS_CTE,
                                  SILVER_LOCATIONS_CTE], """
SELECT c.cst_id AS customer_id, 'demographics' AS source, count(*) AS matches
FROM silver_customers c JOIN silver_demographics d
  ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
GROUP BY c.cst_id HAVING count(*) > 1
UNION ALL
SELECT c.cst_id, 'locations', count(*)
FROM silver_customers c JOIN silver_locations l
  ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
GROUP BY c.cst_id HAVING count(*) > 1""")

UNMATCHED_FACT_ROWS_SQL = with_ctes(STAR, """
SELECT order_number, product_number, 'customers' AS dimension, customer_key AS key_value
FROM fact_sales f WHERE customer_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
UNION ALL
SELECT order_number, product_number, 'products', product_key
FROM fact_sales f WHERE product_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)""")

ORDERS_WITH_MANY_CUSTOMERS_SQL = with_ctes(STAR, """
SELECT order_number, count(DISTINCT customer_key) AS customers FROM fact_sales
GROUP BY order_number HAVING count(DISTINCT customer_key) > 1""")

ORDERS_WITH_MANY_PRODUCTS_SQL = with_ctes(STAR, """
SELECT order_number, count(DISTINCT product_key) AS products FROM fact_sales
GROUP BY order_number HAVING count(DISTINCT product_key) > 1""")


def _dup_keys(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, "
            f"count(*) AS occurrences FROM {table} WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING count(*) > 1")


SOURCE_DUPLICATE_KEYS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join([
    _dup_keys("crm_cust_info", "cst_id"), _dup_keys("crm_prd_info", "prd_id"),
    _dup_keys("erp_cust_az12", "cid"), _dup_keys("erp_loc_a101", "cid"),
    _dup_keys("erp_px_cat_g1v2", "id")]) + ") ORDER BY occurrences DESC, table_name, key_value"

CUSTOMER_EXTRACT_COLUMNS = ("cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, "
                            "cst_gndr, cst_create_date")
DUPLICATE_KEY_ROWS_SQL = f"""
SELECT {CUSTOMER_EXTRACT_COLUMNS} FROM crm_cust_info
WHERE cst_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL
                 GROUP BY cst_id HAVING count(*) > 1)"""
NULL_KEY_ROWS_SQL = f"SELECT {CUSTOMER_EXTRACT_COLUMNS} FROM crm_cust_info WHERE cst_id IS NULL"

_STRING_COLUMNS = {
    "crm_cust_info": ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_key", "prd_nm", "prd_line"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key"],
    "erp_cust_az12": ["cid", "gen"],
    "erp_loc_a101": ["cid", "cntry"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenance"],
}
WHITESPACE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} <> trim({c}, ' ')) AS affected_rows FROM {t}"
    for t, cols in _STRING_COLUMNS.items() for c in cols)

_KEYS = {"crm_cust_info": "cst_id", "crm_prd_info": "prd_id", "erp_cust_az12": "cid",
         "erp_loc_a101": "cid", "erp_px_cat_g1v2": "id"}


def _surplus(table: str) -> str:
    if table == "crm_sales_details":
        keyed = ("SELECT count(*) - count(DISTINCT (sls_ord_num, sls_prd_key)) FROM "
                 "crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL")
    else:
        k = _KEYS[table]
        keyed = f"SELECT count({k}) - count(DISTINCT {k}) FROM {table}"
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) "
            f"AS surplus_rows, ({keyed}) AS surplus_keys")


SOURCE_DUPLICATE_COUNTS_SQL = "\nUNION ALL\n".join(_surplus(t) for t in _STRING_COLUMNS)

SALES_EXTRACT_ARRIVALS_SQL = f"""
WITH l AS (
  SELECT dwh_batch_id, {_int_date('sls_order_dt')} AS od,
         min(dwh_batch_id) OVER (PARTITION BY trim(sls_ord_num, ' '),
                                 upper(trim(sls_prd_key, ' '))) AS first_batch
  FROM crm_sales_details)
SELECT dwh_batch_id, count(*) AS lines,
       count(*) FILTER (WHERE datediff('day', od, strptime(CAST(dwh_batch_id AS VARCHAR),
                                                         '%Y%m%d')::DATE) > 7) AS late_lines,
       count(*) FILTER (WHERE first_batch < dwh_batch_id) AS resent_lines,
       count(*) FILTER (WHERE od IS NULL) AS unknown_date_lines
FROM l GROUP BY dwh_batch_id"""

_NUMERIC = ["recency_days", "frequency", "monetary", "avg_order_value", "tenure_days", "age"]

FEATURE_NUMERIC_SUMMARY_SQL = with_ctes(FEATURES, "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM training"
    for c in _NUMERIC + ["churned"]))

FEATURE_CATEGORICAL_SUMMARY_SQL = with_ctes(FEATURES, "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, sum(n) AS count, count(*) AS distinct_values, "
    f"arg_min(v, (-n, v)) AS top, max(n) AS top_freq FROM "
    f"(SELECT {c} AS v, count(*) AS n FROM training WHERE {c} IS NOT NULL GROUP BY {c})"
    for c in ["gender", "marital_status", "country"]))

FEATURE_MEANS_BY_LABEL_SQL = with_ctes(FEATURES, "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg({c}::DOUBLE) FILTER (WHERE churned = 0) AS mean_retained, "
    f"avg({c}::DOUBLE) FILTER (WHERE churned = 1) AS mean_churned, "
    f"avg({c}::DOUBLE) FILTER (WHERE churned = 1) - avg({c}::DOUBLE) FILTER (WHERE churned = 0) "
    f"AS difference FROM training" for c in _NUMERIC))

CHURN_CROSSTAB_SQL = with_ctes(FEATURES, "\nUNION ALL\n".join(
    f"SELECT '{c}' AS attribute, {c} AS value, count(*) AS customers, "
    f"100.0 * count(*) FILTER (WHERE churned = 0) / count(*) AS pct_retained, "
    f"100.0 * count(*) FILTER (WHERE churned = 1) / count(*) AS pct_churned "
    f"FROM training GROUP BY {c}" for c in ["gender", "marital_status"]))

FEATURE_RANGE_CHECKS_SQL = with_ctes(FEATURES, """
SELECT count(*) FILTER (WHERE recency_days < 0) AS negative_recency,
       count(*) FILTER (WHERE frequency < 0) AS negative_frequency,
       count(*) FILTER (WHERE monetary < 0) AS negative_monetary,
       count(*) FILTER (WHERE avg_order_value < 0) AS negative_avg_order_value,
       count(*) FILTER (WHERE tenure_days < 0) AS negative_tenure,
       count(*) FILTER (WHERE age < 0 OR age > 120) AS age_out_of_range
FROM training""")

TRAINING_SET_SUMMARY_SQL = with_ctes(FEATURES, """
SELECT count(*) AS rows, 10 AS feature_columns,
       count(*) FILTER (WHERE churned = 1) AS churned,
       count(*) FILTER (WHERE churned = 0) AS retained,
       count(*) FILTER (WHERE churned = 1) / count(*) AS churn_rate,
       sum((customer_id IS NULL)::INT + (recency_days IS NULL)::INT + (frequency IS NULL)::INT
           + (monetary IS NULL)::INT + (avg_order_value IS NULL)::INT
           + (tenure_days IS NULL)::INT + (age IS NULL)::INT + (gender IS NULL)::INT
           + (marital_status IS NULL)::INT + (country IS NULL)::INT
           + (churned IS NULL)::INT) AS missing_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM training)) AS duplicate_rows
FROM training""")

COUNTRY_VALUE_COUNTS_SQL = with_ctes(FEATURES, """
SELECT country, count(*) AS customers,
       country IS NOT NULL AND row_number() OVER (ORDER BY country IS NULL, count(*) DESC,
                                                  country) <= 10 AS top10
FROM training GROUP BY country""")

MISSING_VALUE_PROFILE_SQL = with_ctes(FEATURES, "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM training"
    for c in ["customer_id"] + _NUMERIC + ["gender", "marital_status", "country", "churned"])
    + ") ORDER BY null_count DESC, column_name")


WEEKLY_SALES_TOTALS_SQL = with_ctes([SILVER_SALES_CTE, SALES_STATE_CTE], """
SELECT CAST(date_trunc('week', sls_order_dt) AS DATE) AS week_start, count(*) AS lines,
       CAST(sum(sls_sales) AS BIGINT) AS sales, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
       count(DISTINCT sls_ord_num) AS orders
FROM silver_sales_state WHERE sls_order_dt IS NOT NULL GROUP BY 1""")

_LONG_NUMERIC = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, churned, CAST({c} AS DOUBLE) AS value FROM training "
    f"WHERE {c} IS NOT NULL" for c in _NUMERIC)

FEATURE_HISTOGRAMS_SQL = with_ctes(FEATURES + [
    f"long AS ({_LONG_NUMERIC})",
    "bounds AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM long GROUP BY feature)",
    """binned AS (
  SELECT l.feature, CASE WHEN b.hi = b.lo THEN 1
         ELSE least(CAST(floor((l.value - b.lo) / ((b.hi - b.lo) / 30)) AS INTEGER) + 1, 30) END
         AS bin
  FROM long l JOIN bounds b USING (feature))"""], """
SELECT b.feature, CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 30) AS lower,
       CASE WHEN g.bin = 30 THEN b.hi ELSE b.lo + g.bin * ((b.hi - b.lo) / 30) END AS upper,
       (SELECT count(*) FROM binned x WHERE x.feature = b.feature AND x.bin = g.bin) AS count
FROM bounds b, range(1, 31) g(bin)""")

FEATURE_BOX_STATS_SQL = with_ctes(FEATURES + [
    f"long AS ({_LONG_NUMERIC})",
    """q AS (SELECT feature, churned, quantile_cont(value, 0.25) AS q1,
                  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
           FROM long GROUP BY feature, churned)"""], """
SELECT q.feature, q.churned, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE l.value < q.q1 - 1.5 * (q.q3 - q.q1)
                          OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN long l USING (feature, churned)
GROUP BY q.feature, q.churned, q.q1, q.median, q.q3""")

_CORR = _NUMERIC + ["churned"]
FEATURE_CORRELATIONS_SQL = with_ctes(FEATURES, "\nUNION ALL\n".join(
    f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN count({a}::DOUBLE * {b}::DOUBLE) >= 2 "
    f"AND stddev_samp(CASE WHEN {b} IS NOT NULL THEN {a}::DOUBLE END) > 0 "
    f"AND stddev_samp(CASE WHEN {a} IS NOT NULL THEN {b}::DOUBLE END) > 0 "
    f"THEN corr({a}::DOUBLE, {b}::DOUBLE) END AS r FROM training"
    for a in _CORR for b in _CORR))

LABEL_CORRELATIONS_SQL = with_ctes(FEATURES, "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature, corr({a}::DOUBLE, churned::DOUBLE) AS r FROM training"
    for a in _NUMERIC) + ") ORDER BY abs(r) DESC NULLS LAST, feature")

_WHATIF = ["recency_days", "frequency", "monetary", "avg_order_value", "tenure_days", "age",
           "gender", "marital_status", "country"]
_REASONS = ([f"CASE WHEN {c} IS NULL THEN 'missing:{c}' END" for c in _WHATIF]
            + [f"CASE WHEN {c} < 0 THEN 'negative:{c}' END" for c in _WHATIF[:5]]
            + ["CASE WHEN age < 0 OR age > 120 THEN 'age_out_of_range' END"])
WHATIF_VALIDATION_SQL = f"""
SELECT request_id, len(r) = 0 AS valid, r AS reasons FROM (
  SELECT request_id, list_filter([{', '.join(_REASONS)}], lambda x: x IS NOT NULL) AS r
  FROM churn_whatif_requests)"""

MONTHLY_GROSS_MARGIN_SQL = with_ctes(STAR + [
    "lines AS MATERIALIZED (SELECT row_number() OVER () AS line, * FROM fact_dated)",
    """line_costs AS (SELECT l.line, CAST(p.prd_cost AS DECIMAL(18,2)) AS unit_cost,
                row_number() OVER (PARTITION BY l.line ORDER BY p.prd_start_dt DESC, p.prd_id DESC) AS rn
         FROM lines l JOIN silver_products p
           ON upper(p.prd_key) = upper(l.product_number) AND p.prd_start_dt <= l.order_date)""",
    """costed AS (SELECT l.*, d.category, c.unit_cost,
                c.line IS NOT NULL AND l.sales_amount IS NOT NULL AND l.quantity IS NOT NULL AS has_cost
         FROM lines l LEFT JOIN line_costs c ON c.line = l.line AND c.rn = 1
         LEFT JOIN dim_products d ON d.product_key = l.product_key)""",
    """totals AS (SELECT strftime(order_date, '%Y-%m') AS year_month, category,
                coalesce(sum(sales_amount), 0) AS sales,
                coalesce(sum(sales_amount) FILTER (has_cost), 0) AS costed_sales,
                coalesce(sum(quantity * unit_cost) FILTER (has_cost), 0) AS cost
         FROM costed GROUP BY ALL)"""], """
SELECT *, costed_sales - cost AS margin FROM totals""")

SALES_RECONCILIATION_SQL = with_ctes(STAR + [
    f"""delivered AS (SELECT CAST({_key(_int_date('sls_order_dt'))} AS VARCHAR) AS k, count(*) AS n,
                coalesce(sum(sls_sales), 0) AS sales FROM crm_sales_details GROUP BY ALL)""",
    f"""cleansed AS (SELECT CAST({_key('sls_order_dt')} AS VARCHAR) AS k,
                coalesce(sum(sls_sales), 0) AS sales FROM silver_sales GROUP BY ALL)""",
    """gold AS (SELECT CAST(order_date_key AS VARCHAR) AS k, count(*) AS n,
                coalesce(sum(sales_amount), 0) AS sales FROM fact_sales GROUP BY ALL)""",
    """stacked AS (SELECT k, n AS delivered_rows, sales AS delivered_sales, 0 AS cleansed_sales,
                0 AS gold_lines, 0 AS gold_sales FROM delivered
         UNION ALL SELECT k, 0, 0, sales, 0, 0 FROM cleansed
         UNION ALL SELECT k, 0, 0, 0, n, sales FROM gold)"""], """
SELECT substr(k, 1, 4) || '-' || substr(k, 5, 2) AS year_month,
       sum(delivered_rows) AS delivered_rows, sum(delivered_sales) AS delivered_sales,
       sum(cleansed_sales) AS cleansed_sales, sum(gold_lines) AS gold_lines, sum(gold_sales) AS gold_sales,
       sum(cleansed_sales) - sum(delivered_sales) AS repair_effect,
       sum(gold_sales) - sum(cleansed_sales) AS resend_effect
FROM stacked GROUP BY 1""")

CUSTOMER_COHORT_RETENTION_SQL = with_ctes(STAR + [
    """months AS (SELECT DISTINCT customer_key, date_trunc('month', order_date) AS m
         FROM fact_dated WHERE customer_key IS NOT NULL)""",
    "firsts AS (SELECT customer_key, min(m) AS cohort FROM months GROUP BY 1)",
    "cohorts AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY 1)",
    """spine AS (SELECT cohort, customers, unnest(range(0, datediff('month', cohort,
                (SELECT max(m) FROM months)) + 1)) AS months_since FROM cohorts)""",
    """active AS (SELECT cohort, datediff('month', cohort, m) AS months_since, count(*) AS active
         FROM months JOIN firsts USING (customer_key) GROUP BY ALL)"""], """
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(months_since AS INTEGER) AS months_since, customers,
       coalesce(active, 0) AS active_customers, coalesce(active, 0) / customers AS retention
FROM spine LEFT JOIN active USING (cohort, months_since)""")

CUSTOMER_RFM_SEGMENTS_SQL = with_ctes(FEATURES, "SELECT customer_id, " + ", ".join(
    f"""CASE WHEN {c} IS NOT NULL THEN CAST(1 + 5 * (rank() OVER (ORDER BY {c} {order} NULLS LAST) - 1)
        // count({c}) OVER () AS INTEGER) END AS {name}_score"""
    for name, c, order in (("recency", "recency_days", "DESC"), ("frequency", "frequency", "ASC"),
                           ("monetary", "monetary", "ASC"))) + " FROM scoring")

CHURN_WINDOW_COMPARISON_SQL = with_ctes(STAR + [
    "span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM fact_dated)",
    """snapshots AS (SELECT w AS window_days, lo, hi, CAST(hi - to_days(w) AS DATE) AS snapshot_date
         FROM span, (SELECT unnest([180, 365, 540]) AS w))""",
    """members AS (SELECT s.window_days, f.customer_key,
                max(CASE WHEN f.order_date > s.snapshot_date THEN 0 ELSE 1 END)
                  FILTER (f.order_date <= s.snapshot_date) AS member,
                bool_or(f.order_date > s.snapshot_date) AS returned
         FROM fact_dated f, snapshots s WHERE f.customer_key IS NOT NULL GROUP BY ALL)"""], """
SELECT window_days, snapshot_date, count(member) AS customers,
       count(member) FILTER (NOT returned) AS churned,
       count(member) FILTER (NOT returned) / nullif(count(member), 0) AS churn_rate,
       datediff('day', lo, snapshot_date) AS feature_days, datediff('day', lo, hi) >= 2 * window_days AS supported
FROM snapshots LEFT JOIN members USING (window_days) GROUP BY window_days, snapshot_date, lo, hi""")
