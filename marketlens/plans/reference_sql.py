"""Reference SQL for the jobs, in DuckDB's dialect, used by the test suite.

Each constant is one SELECT over the raw export tables registered as views
under their export names (``shop_orders``, ``order_items``, ...).  They state
what a job returns in the most direct SQL, with no attention to scale, so the
Spark jobs can be checked against an independent engine.

Rounded means use integer arithmetic on cents: DuckDB divides decimals in
double precision, which can round a half-way mean the wrong way.
"""

from __future__ import annotations


def _half_up_mean(total: str, count: str, scale: int, total_scale: int = 2) -> str:
    """SQL for total/count rounded half up to ``scale`` decimals (non-negative totals)."""
    units = f"CAST(({total}) * {10 ** total_scale} AS HUGEINT)"
    factor = 10 ** scale
    den = f"(2 * {10 ** total_scale} * NULLIF({count}, 0))"
    num = f"(2 * {factor} * {units} + {10 ** total_scale} * NULLIF({count}, 0))"
    return f"CAST(({num} // {den}) / {factor} AS DECIMAL(20, {scale}))"


TYPED_REVIEWS = """typed_reviews AS (
    SELECT review_id, order_id, TRY_CAST(trim(review_score) AS DOUBLE) AS review_score,
           review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
    FROM order_reviews)"""

IMPUTED_PRODUCTS = """imputed_products AS (
    SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
           product_photos_qty,
           coalesce(product_weight_g, (SELECT product_weight_g FROM shop_products WHERE product_weight_g IS NOT NULL
                                       GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS product_weight_g,
           coalesce(product_length_cm, (SELECT product_length_cm FROM shop_products WHERE product_length_cm IS NOT NULL
                                        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS product_length_cm,
           coalesce(product_height_cm, (SELECT product_height_cm FROM shop_products WHERE product_height_cm IS NOT NULL
                                        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS product_height_cm,
           coalesce(product_width_cm, (SELECT product_width_cm FROM shop_products WHERE product_width_cm IS NOT NULL
                                       GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS product_width_cm
    FROM shop_products)"""


def _lines(products: str) -> str:
    return f"""lines AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
           o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
           c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
           i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
           s.seller_zip_code_prefix, s.seller_city, s.seller_state,
           p.product_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
           p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
    FROM shop_orders o
    JOIN shop_customers c ON c.customer_id = o.customer_id
    JOIN order_items i ON i.order_id = o.order_id
    JOIN shop_sellers s ON s.seller_id = i.seller_id
    JOIN {products} p ON p.product_id = i.product_id)"""


ZIP_CENTROIDS = """zip_centroids AS (
    SELECT z.zip, z.lat, z.lng, cm.city, sm.state
    FROM (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
          FROM geo_points GROUP BY 1) z
    LEFT JOIN (SELECT zip, city FROM (
                 SELECT geolocation_zip_code_prefix AS zip, geolocation_city AS city,
                        row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                                           ORDER BY count(*) DESC, geolocation_city) AS rn
                 FROM geo_points WHERE geolocation_city IS NOT NULL GROUP BY 1, 2) WHERE rn = 1) cm
           ON cm.zip IS NOT DISTINCT FROM z.zip
    LEFT JOIN (SELECT zip, state FROM (
                 SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state,
                        row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                                           ORDER BY count(*) DESC, geolocation_state) AS rn
                 FROM geo_points WHERE geolocation_state IS NOT NULL GROUP BY 1, 2) WHERE rn = 1) sm
           ON sm.zip IS NOT DISTINCT FROM z.zip)"""

ZIP_STATE_CENTROIDS = """zip_state AS (
    SELECT z.zip, st.state, cm.city, z.lat, z.lng
    FROM (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
          FROM geo_points WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) z
    JOIN (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_state AS state
          FROM geo_points WHERE geolocation_zip_code_prefix IS NOT NULL) st ON st.zip = z.zip
    LEFT JOIN (SELECT zip, city FROM (
                 SELECT geolocation_zip_code_prefix AS zip, geolocation_city AS city,
                        row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                                           ORDER BY count(*) DESC, geolocation_city) AS rn
                 FROM geo_points WHERE geolocation_city IS NOT NULL AND geolocation_zip_code_prefix IS NOT NULL
                 GROUP BY 1, 2) WHERE rn = 1) cm ON cm.zip = z.zip)"""

WIDE_COLUMNS = sorted("""customer_city customer_geo_lat_mean customer_geo_lng_mean customer_id customer_state
customer_unique_id customer_zip_code_prefix freight_value order_approved_at order_delivered_carrier_date
order_delivered_customer_date order_estimated_delivery_date order_id order_item_id order_purchase_timestamp
order_status payment_installments payment_sequential payment_type payment_value price product_category_name
product_description_lenght product_height_cm product_id product_length_cm product_name_lenght product_photos_qty
product_weight_g product_width_cm review_answer_timestamp review_comment_message review_comment_title
review_creation_date review_id review_score seller_city seller_geo_lat_mean seller_geo_lng_mean seller_id
seller_state seller_zip_code_prefix shipping_limit_date""".split())

ANALYSIS_COLUMNS = sorted(WIDE_COLUMNS + ["customer_geolocation_state"])

ANALYSIS_FACT_CTES = f"""WITH {TYPED_REVIEWS},
{ZIP_STATE_CENTROIDS},
{_lines("shop_products")},
af AS (
    SELECT l.*, cz.lat AS customer_geo_lat_mean, cz.lng AS customer_geo_lng_mean,
           cz.state AS customer_geolocation_state,
           sz.lat AS seller_geo_lat_mean, sz.lng AS seller_geo_lng_mean,
           r.review_id, r.review_score, r.review_comment_title, r.review_comment_message,
           r.review_creation_date, r.review_answer_timestamp,
           pay.payment_sequential, pay.payment_type, pay.payment_installments, pay.payment_value
    FROM lines l
    LEFT JOIN zip_state cz ON cz.zip = l.customer_zip_code_prefix
    LEFT JOIN zip_state sz ON sz.zip = l.seller_zip_code_prefix
    LEFT JOIN typed_reviews r ON r.order_id = l.order_id
    LEFT JOIN order_payments pay ON pay.order_id = l.order_id)
"""

ANALYSIS_FACT_SQL = ANALYSIS_FACT_CTES + f"SELECT {', '.join(ANALYSIS_COLUMNS)} FROM af"

WEEKDAY = "CASE WHEN dayofweek(order_purchase_timestamp) IN (0, 6) THEN 'weekend' ELSE 'weekday' END"

ORDER_FACT_SQL = f"""WITH {TYPED_REVIEWS},
{IMPUTED_PRODUCTS},
{ZIP_CENTROIDS},
{_lines("imputed_products")},
clean_reviews AS (
    SELECT DISTINCT review_id, review_score, review_comment_title, review_comment_message,
           review_creation_date, review_answer_timestamp, order_id
    FROM typed_reviews
    WHERE order_id IS NOT NULL AND length(order_id) = 32 AND NOT contains(order_id, ' ')),
f AS (
    SELECT l.*, cz.lat AS customer_geo_lat_mean, cz.lng AS customer_geo_lng_mean,
           sz.lat AS seller_geo_lat_mean, sz.lng AS seller_geo_lng_mean,
           r.review_id, r.review_score, r.review_comment_title, r.review_comment_message,
           r.review_creation_date, r.review_answer_timestamp,
           pay.payment_sequential, pay.payment_type, pay.payment_installments, pay.payment_value
    FROM lines l
    LEFT JOIN zip_centroids cz ON cz.zip = l.customer_zip_code_prefix
    LEFT JOIN zip_centroids sz ON sz.zip = l.seller_zip_code_prefix
    LEFT JOIN clean_reviews r ON r.order_id = l.order_id
    LEFT JOIN order_payments pay ON pay.order_id = l.order_id)
SELECT {', '.join(WIDE_COLUMNS)}, {WEEKDAY} AS weekday FROM f"""

ORDER_LINES_SQL = f"""WITH {_lines("shop_products")}
SELECT {', '.join(sorted(c for c in WIDE_COLUMNS if c not in (
    'customer_geo_lat_mean', 'customer_geo_lng_mean', 'seller_geo_lat_mean', 'seller_geo_lng_mean',
    'payment_installments', 'payment_sequential', 'payment_type', 'payment_value', 'review_answer_timestamp',
    'review_comment_message', 'review_comment_title', 'review_creation_date', 'review_id', 'review_score')))}
FROM lines"""

DETAIL_COLUMNS = """order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    payment_sequential, payment_type, payment_installments, payment_value,
    customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
    order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value"""


def _detail(orders: str, customers: str) -> str:
    return f"""detail AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
           o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
           pay.payment_sequential, pay.payment_type, pay.payment_installments, pay.payment_value,
           c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
           i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value
    FROM {orders} o
    LEFT JOIN order_payments pay ON pay.order_id = o.order_id
    LEFT JOIN {customers} c ON c.customer_id = o.customer_id
    LEFT JOIN order_items i ON i.order_id = o.order_id)"""


KEYED_ORDERS = """keyed_orders AS (
    SELECT * FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL)"""

ORDER_DETAIL_SQL = f"WITH {_detail('shop_orders', 'shop_customers')} SELECT {DETAIL_COLUMNS} FROM detail"

KEYED_TOTALS = f"""{KEYED_ORDERS},
{_detail('keyed_orders', 'shop_customers')},
totals AS (SELECT order_id, sum(payment_value) AS total_order_value FROM detail GROUP BY order_id),
ranked AS (SELECT total_order_value AS v, row_number() OVER (ORDER BY total_order_value) AS rn
           FROM totals WHERE total_order_value IS NOT NULL),
nn AS (SELECT count(*) AS n FROM ranked)"""


def _disc(p: str) -> str:
    return f"(SELECT v FROM ranked WHERE rn = (SELECT greatest(1, ceil({p} * n)) FROM nn))"


OUTLIER_ORDERS_SQL = f"""WITH {KEYED_TOTALS}
SELECT order_id, CAST(total_order_value AS DECIMAL(28, 2)) AS total_order_value FROM totals
WHERE total_order_value <= {_disc('0.01')} OR total_order_value >= {_disc('0.99')}"""

EXACT_QUANTILES_SQL = f"""WITH {KEYED_TOTALS}
SELECT 0.01::DOUBLE AS probability, CAST({_disc('0.01')} AS DECIMAL(28, 2)) AS value WHERE (SELECT n FROM nn) > 0
UNION ALL
SELECT 0.99::DOUBLE, CAST({_disc('0.99')} AS DECIMAL(28, 2)) WHERE (SELECT n FROM nn) > 0"""

ORDER_TOTAL_SUMMARY_SQL = f"""WITH {KEYED_TOTALS}
SELECT count(total_order_value) AS n, CAST(sum(total_order_value) AS DOUBLE) / count(total_order_value) AS mean,
       stddev_samp(CAST(total_order_value AS DOUBLE)) AS stddev, CAST(min(total_order_value) AS DOUBLE) AS min,
       CAST({_disc('0.25')} AS DOUBLE) AS q25, CAST({_disc('0.5')} AS DOUBLE) AS q50,
       CAST({_disc('0.75')} AS DOUBLE) AS q75, CAST(max(total_order_value) AS DOUBLE) AS max
FROM totals"""

CLEAN_ORDER_DETAIL_SQL = f"""WITH keyed_orders AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           coalesce(order_delivered_carrier_date, TIMESTAMP '9999-12-31 00:00:00') AS order_delivered_carrier_date,
           coalesce(order_delivered_customer_date, TIMESTAMP '9999-12-31 00:00:00') AS order_delivered_customer_date,
           order_estimated_delivery_date
    FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL),
padded_customers AS (
    SELECT customer_id, customer_unique_id,
           CASE WHEN length(customer_zip_code_prefix) < 5 THEN lpad(customer_zip_code_prefix, 5, '0')
                ELSE customer_zip_code_prefix END AS customer_zip_code_prefix,
           customer_city, customer_state
    FROM shop_customers),
{_detail('keyed_orders', 'padded_customers')},
totals AS (SELECT order_id, sum(payment_value) AS total_order_value FROM detail GROUP BY order_id),
ranked AS (SELECT total_order_value AS v, row_number() OVER (ORDER BY total_order_value) AS rn
           FROM totals WHERE total_order_value IS NOT NULL),
nn AS (SELECT count(*) AS n FROM ranked),
outliers AS (SELECT order_id FROM totals
             WHERE total_order_value <= {_disc('0.01')} OR total_order_value >= {_disc('0.99')})
SELECT {DETAIL_COLUMNS} FROM detail d
WHERE NOT EXISTS (SELECT 1 FROM outliers x WHERE x.order_id = d.order_id)"""

CLEAN_REVIEWS_SQL = f"""WITH {TYPED_REVIEWS}
SELECT DISTINCT review_id, review_score, review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp, order_id
FROM typed_reviews WHERE order_id IS NOT NULL AND length(order_id) = 32 AND NOT contains(order_id, ' ')"""

REVIEW_KEY_REJECTS_SQL = """SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp,
       CASE WHEN order_id IS NULL THEN 'null_order_id' WHEN length(order_id) <> 32 THEN 'bad_length'
            ELSE 'contains_space' END AS reason
FROM order_reviews
WHERE order_id IS NULL OR length(order_id) <> 32 OR contains(order_id, ' ')"""

DEDUPE_CUSTOMERS_SQL = """WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id NULLS FIRST,
           customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST, customer_state NULLS FIRST) AS rn
    FROM shop_customers)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       (SELECT count(*) FROM shop_customers) AS rows_before,
       (SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)
        FROM shop_customers) AS rows_after
FROM ranked WHERE rn = 1"""

PARSE_REVIEW_SCORES_SQL = """SELECT * FROM (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
           review_answer_timestamp, TRY_CAST(trunc(TRY_CAST(trim(review_score) AS DOUBLE)) AS INTEGER) AS review_score_int
    FROM order_reviews) WHERE review_score_int IS NOT NULL"""

FILL_SENTINEL_DATES_SQL = """SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       coalesce(order_delivered_carrier_date, TIMESTAMP '9999-12-31 00:00:00') AS order_delivered_carrier_date,
       coalesce(order_delivered_customer_date, TIMESTAMP '9999-12-31 00:00:00') AS order_delivered_customer_date,
       order_estimated_delivery_date
FROM shop_orders"""

IMPUTE_PRODUCTS_MODE_SQL = f"WITH {IMPUTED_PRODUCTS} SELECT * FROM imputed_products"

IMPUTE_PRODUCTS_MEAN_SQL = """SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
       product_photos_qty,
       coalesce(product_weight_g, (SELECT CAST(trunc(avg(product_weight_g)) AS INTEGER) FROM shop_products)) AS product_weight_g,
       coalesce(product_length_cm, (SELECT CAST(trunc(avg(product_length_cm)) AS INTEGER) FROM shop_products)) AS product_length_cm,
       coalesce(product_height_cm, (SELECT CAST(trunc(avg(product_height_cm)) AS INTEGER) FROM shop_products)) AS product_height_cm,
       coalesce(product_width_cm, (SELECT CAST(trunc(avg(product_width_cm)) AS INTEGER) FROM shop_products)) AS product_width_cm
FROM shop_products"""

# The twelve-character city folding, as two translate() arguments.
_FOLD = "translate({c}, 'ãáâéêíõóúçô£', 'aaaeeioousi')"

FOLD_CITY_ACCENTS_SQL = f"""SELECT 'shop_customers' AS source_table, customer_city AS city,
       {_FOLD.format(c='customer_city')} AS city_folded FROM shop_customers
UNION ALL SELECT 'shop_sellers', seller_city, {_FOLD.format(c='seller_city')} FROM shop_sellers
UNION ALL SELECT 'geo_points', geolocation_city, {_FOLD.format(c='geolocation_city')} FROM geo_points"""


def _distinct_with_null(expr: str) -> str:
    return f"(count(DISTINCT {expr}) + max(CASE WHEN {expr} IS NULL THEN 1 ELSE 0 END))"


CITY_DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, coalesce({_distinct_with_null(c)}, 0) AS n_before, "
    f"coalesce({_distinct_with_null(_FOLD.format(c=c))}, 0) AS n_after FROM {t}"
    for t, c in (("shop_customers", "customer_city"), ("shop_sellers", "seller_city"),
                 ("geo_points", "geolocation_city")))

ZIP_CENTROIDS_SQL = f"""WITH {ZIP_CENTROIDS}
SELECT zip AS geolocation_zip_code_prefix, lat AS geo_lat_mean, lng AS geo_lng_mean,
       city AS geolocation_city, state AS geolocation_state FROM zip_centroids"""

ZIP_STATE_CENTROIDS_SQL = f"""WITH {ZIP_STATE_CENTROIDS}
SELECT zip AS geolocation_zip_code_prefix, state AS geolocation_state, city AS geolocation_city,
       lat AS geo_lat_mean, lng AS geo_lng_mean FROM zip_state"""

RAW_TABLES = ("shop_orders", "shop_customers", "order_items", "shop_sellers", "shop_products", "geo_points",
              "order_reviews", "order_payments", "category_names")

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS n_rows FROM {t} "
    f"GROUP BY {k} HAVING count(*) > 1"
    for t, k in (("shop_customers", "customer_id"), ("shop_orders", "order_id"), ("shop_sellers", "seller_id"),
                 ("shop_products", "product_id"), ("order_reviews", "review_id")))

VALUE_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n_rows FROM {t} GROUP BY {c}"
    for t, c in (("shop_customers", "customer_state"), ("shop_orders", "order_status"),
                 ("order_payments", "payment_type")))


def _describe(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS n, "
            f"CAST(sum({column}) AS DOUBLE) / count({column}) AS mean, "
            f"stddev_samp(CAST({column} AS DOUBLE)) AS stddev, CAST(min({column}) AS DOUBLE) AS min, "
            f"CAST(max({column}) AS DOUBLE) AS max FROM {table}")


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    [_describe("order_items", c) for c in ("price", "freight_value")]
    + [_describe("order_payments", c) for c in ("payment_sequential", "payment_installments", "payment_value")]
    + [_describe("shop_products", c) for c in (
        "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm")])

JOIN_COVERAGE_SQL = """
SELECT 'orders_without_customer' AS check_name, count(*) AS n FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'orders_without_lines', count(*) FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
UNION ALL SELECT 'lines_without_order', count(*) FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'lines_without_product', count(*) FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'lines_without_seller', count(*) FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_sellers s WHERE s.seller_id = i.seller_id)"""

ROWS_WITH_NULL_SQL = f"""WITH {_detail('shop_orders', 'shop_customers')}
SELECT 'unapproved_order' AS check_name, order_id, CAST(NULL AS VARCHAR) AS review_id FROM shop_orders
  WHERE order_approved_at IS NULL
UNION ALL SELECT 'unparseable_score', order_id, review_id FROM order_reviews
  WHERE TRY_CAST(trim(review_score) AS DOUBLE) IS NULL
UNION ALL SELECT 'no_price', order_id, NULL FROM detail WHERE price IS NULL"""

UNMATCHED_ZIPS_SQL = ANALYSIS_FACT_CTES + """,
z AS (SELECT customer_zip_code_prefix AS zip_code_prefix FROM af WHERE customer_geo_lat_mean IS NULL
      UNION SELECT seller_zip_code_prefix FROM af WHERE seller_geo_lat_mean IS NULL)
SELECT zip_code_prefix, (SELECT count(*) FROM z) AS n_unmatched FROM z"""

DELIVERED = """delivered AS (
    SELECT order_id, order_purchase_timestamp, order_delivered_customer_date,
           CAST(datediff('day', CAST(order_purchase_timestamp AS DATE),
                         CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS day_to_deliver
    FROM shop_orders WHERE order_status = 'delivered')"""

DELIVERED_ORDER_DAYS_SQL = f"WITH {DELIVERED} SELECT * FROM delivered"

DELIVERY_STATS_SQL = f"""WITH {DELIVERED}
SELECT CAST(sum(day_to_deliver) AS DOUBLE) / count(day_to_deliver) AS mean_days,
       stddev_samp(CAST(day_to_deliver AS DOUBLE)) AS stddev_days, min(day_to_deliver) AS min_days,
       max(day_to_deliver) AS max_days, count(*) FILTER (WHERE day_to_deliver > 30) AS n_late
FROM delivered WHERE day_to_deliver IS NOT NULL"""

SLOWEST_DELIVERIES_SQL = f"""WITH {DELIVERED}
SELECT day_to_deliver FROM delivered WHERE day_to_deliver IS NOT NULL ORDER BY day_to_deliver DESC LIMIT 10"""

SELLER_DELIVERY_PERFORMANCE_SQL = f"""WITH {_lines("shop_products")},
o AS (SELECT DISTINCT seller_id, order_id,
             CAST(datediff('day', CAST(order_estimated_delivery_date AS DATE),
                           CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS days_late
      FROM lines WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
g AS (SELECT seller_id, count(*) AS delivered_orders, count(*) FILTER (WHERE days_late > 0) AS late_orders,
             CAST(sum(days_late) FILTER (WHERE days_late > 0) AS DOUBLE)
               / NULLIF(count(*) FILTER (WHERE days_late > 0), 0) AS mean_days_late
      FROM o GROUP BY seller_id)
SELECT seller_id, delivered_orders, late_orders, late_orders / delivered_orders AS late_share, mean_days_late
FROM g ORDER BY late_share DESC, seller_id"""

WEEKEND_ORDERS_SQL = f"SELECT order_id, {WEEKDAY} AS weekday FROM shop_orders"

SHIPPING_DISTANCE_SQL = f"""WITH {ZIP_CENTROIDS}, {_lines("shop_products")},
located AS (
    SELECT l.order_id, l.order_item_id, l.seller_id, l.customer_id,
           radians(cz.lat) AS phi_c, radians(cz.lng) AS lam_c, radians(sz.lat) AS phi_s, radians(sz.lng) AS lam_s
    FROM lines l
    LEFT JOIN zip_centroids cz ON cz.zip = l.customer_zip_code_prefix
    LEFT JOIN zip_centroids sz ON sz.zip = l.seller_zip_code_prefix),
a AS (
    SELECT *, pow(sin((phi_c - phi_s) / 2), 2) + cos(phi_s) * cos(phi_c) * pow(sin((lam_c - lam_s) / 2), 2) AS a
    FROM located),
clamped AS (SELECT *, CASE WHEN a > 1 THEN 1.0 WHEN a < 0 THEN 0.0 ELSE a END AS h FROM a)
SELECT order_id, order_item_id, seller_id, customer_id,
       CASE WHEN h IS NULL THEN NULL ELSE 6371.0 * 2 * atan2(sqrt(h), sqrt(1 - h)) END AS distance_km,
       CASE WHEN h IS NULL THEN NULL ELSE 3958.8 * 2 * atan2(sqrt(h), sqrt(1 - h)) END AS distance_mi
FROM clamped"""

PRODUCT_DETAILS_CTE = """details AS (
    SELECT o.customer_id, i.price, i.freight_value, p.product_category_name
    FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
    JOIN shop_products p ON p.product_id = i.product_id)"""

PRODUCT_DETAILS_SQL = f"WITH {PRODUCT_DETAILS_CTE} SELECT * FROM details"

CATEGORY_UNITS_SQL = f"""WITH {PRODUCT_DETAILS_CTE}
SELECT product_category_name, count(product_category_name) AS total_sales FROM details GROUP BY 1
ORDER BY total_sales DESC, product_category_name NULLS FIRST"""

CATEGORY_REVENUE_SQL = f"""WITH {PRODUCT_DETAILS_CTE}
SELECT product_category_name, CAST(sum(price) AS DECIMAL(28, 2)) AS total_sales FROM details GROUP BY 1
ORDER BY total_sales DESC NULLS LAST, product_category_name NULLS FIRST"""

CATEGORY_REVENUE_ENGLISH_SQL = f"""WITH {PRODUCT_DETAILS_CTE},
r AS (SELECT product_category_name, CAST(sum(price) AS DECIMAL(28, 2)) AS total_sales FROM details GROUP BY 1)
SELECT r.product_category_name, t.product_category_name_english, r.total_sales
FROM r LEFT JOIN category_names t ON t.product_category_name = r.product_category_name
ORDER BY r.total_sales DESC NULLS LAST, r.product_category_name NULLS FIRST"""

ORDER_TOTALS_SQL = f"""WITH {_detail('shop_orders', 'shop_customers')}
SELECT order_id, CAST(sum(payment_value) AS DECIMAL(28, 2)) AS total_order_value FROM detail GROUP BY order_id
ORDER BY total_order_value DESC NULLS LAST, order_id NULLS FIRST"""

ORDER_TOTALS_FROM_PAYMENTS_SQL = """SELECT order_id, CAST(sum(payment_value) AS DECIMAL(28, 2)) AS total_paid,
       count(*) AS n_payments FROM order_payments GROUP BY order_id"""

SELLER_REVENUE_SQL = ANALYSIS_FACT_CTES + """
SELECT seller_id, CAST(sum(price) AS DECIMAL(28, 2)) AS total_revenue FROM af GROUP BY seller_id
ORDER BY total_revenue DESC, seller_id"""

SELLER_REVENUE_BY_LINE_SQL = f"""WITH {_lines("shop_products")}
SELECT seller_id, CAST(sum(price) AS DECIMAL(28, 2)) AS total_revenue, count(*) AS n_lines FROM lines
GROUP BY seller_id ORDER BY total_revenue DESC, seller_id"""

SELLER_REVIEW_SCORES_SQL = ANALYSIS_FACT_CTES + """
SELECT seller_id, avg(review_score) AS score FROM af GROUP BY seller_id ORDER BY score DESC NULLS LAST, seller_id"""

SELLER_PERFORMANCE_SQL = ANALYSIS_FACT_CTES + f"""
SELECT seller_id, CAST(round(sum(price), 4) AS DECIMAL(28, 2)) AS total_revenue,
       CAST({_half_up_mean('sum(review_score)', 'count(review_score)', 1, total_scale=6)} AS DOUBLE)
         AS avg_review_score,
       count(order_id) AS orders_count
FROM af GROUP BY seller_id ORDER BY total_revenue DESC, avg_review_score DESC NULLS LAST, seller_id"""

CUSTOMER_ORDER_COUNTS_SQL = ANALYSIS_FACT_CTES + """
SELECT customer_id, count(*) AS count FROM af GROUP BY customer_id ORDER BY count DESC, customer_id"""

CUSTOMER_SPENDING_CTE = f"""spending AS (
    SELECT customer_id, count(order_id) AS total_orders,
           CAST(round(sum(price), 0) AS DECIMAL(28, 0)) AS total_spent,
           {_half_up_mean('sum(price)', 'count(price)', 2)} AS AOV
    FROM af GROUP BY customer_id)"""

CUSTOMER_SPENDING_SQL = ANALYSIS_FACT_CTES + f""", {CUSTOMER_SPENDING_CTE}
SELECT * FROM spending ORDER BY total_spent DESC NULLS LAST, customer_id"""

TOP_PRODUCTS_SQL = ANALYSIS_FACT_CTES + """
SELECT product_id, count(order_id) AS total_units_sold FROM af GROUP BY product_id
ORDER BY total_units_sold DESC, product_id LIMIT 10"""

TOP_CUSTOMERS_SQL = ANALYSIS_FACT_CTES + """
SELECT customer_id, CAST(sum(price) AS DECIMAL(28, 2)) AS total_spend FROM af GROUP BY customer_id
ORDER BY total_spend DESC NULLS LAST, customer_id LIMIT 10"""

PRODUCT_METRICS_SQL = ANALYSIS_FACT_CTES + f"""
SELECT product_id, count(order_id) AS total_sales, CAST(round(sum(price), 2) AS DECIMAL(28, 2)) AS total_revenue,
       {_half_up_mean('sum(price)', 'count(price)', 0)} AS avg_price,
       list_sort(list_distinct(list(seller_id))) AS sellers_list
FROM af GROUP BY product_id ORDER BY total_sales DESC, product_id"""

CUSTOMER_RETENTION_SQL = ANALYSIS_FACT_CTES + f"""
SELECT customer_id, order_id, min(order_purchase_timestamp) AS first_purchase_date,
       max(order_purchase_timestamp) AS last_purchase_date, count(*) AS total_orders,
       {_half_up_mean('sum(price)', 'count(price)', 0)} AS aov,
       CAST(datediff('day', CAST(min(order_purchase_timestamp) AS DATE),
                     CAST(max(order_purchase_timestamp) AS DATE)) AS INTEGER) AS days_diff
FROM af GROUP BY customer_id, order_id ORDER BY total_orders, customer_id, order_id"""

REPEAT_CUSTOMERS_SQL = ANALYSIS_FACT_CTES + f"""
SELECT * FROM (
  SELECT customer_unique_id, min(order_purchase_timestamp) AS first_purchase_date,
         max(order_purchase_timestamp) AS last_purchase_date, count(DISTINCT order_id) AS total_orders,
         {_half_up_mean('sum(price)', 'count(price)', 0)} AS aov,
         CAST(datediff('day', CAST(min(order_purchase_timestamp) AS DATE),
                       CAST(max(order_purchase_timestamp) AS DATE)) AS INTEGER) AS days_diff
  FROM af GROUP BY customer_unique_id) WHERE total_orders > 1
ORDER BY total_orders DESC, customer_unique_id"""

SPEND_LEVELS_CTES = ANALYSIS_FACT_CTES + f""", {CUSTOMER_SPENDING_CTE},
cuts AS (SELECT quantile_cont(CAST(total_spent AS DOUBLE), 0.3) AS p30,
                quantile_cont(CAST(total_spent AS DOUBLE), 0.9) AS p90 FROM spending),
levels AS (
    SELECT customer_id, total_spent,
           CASE WHEN total_spent < p30 THEN 'low' WHEN total_spent < p90 THEN 'medium' ELSE 'high' END
             AS customer_spend_level
    FROM spending, cuts)"""

SPEND_LEVELS_SQL = SPEND_LEVELS_CTES + " SELECT * FROM levels"

ENRICHED_COLUMNS = ANALYSIS_COLUMNS + ["customer_spend_level", "weekday"]

ENRICHED_FACT_SQL = SPEND_LEVELS_CTES + f"""
SELECT {', '.join('af.' + c if c == 'customer_id' else c for c in ANALYSIS_COLUMNS)},
       lv.customer_spend_level, {WEEKDAY} AS weekday
FROM af JOIN levels lv ON lv.customer_id = af.customer_id"""

SPEND_LEVEL_COUNTS_SQL = SPEND_LEVELS_CTES + """
SELECT lv.customer_spend_level, count(*) AS n_rows FROM af JOIN levels lv ON lv.customer_id = af.customer_id
GROUP BY 1 ORDER BY 1"""


def _monthly(select_keys: str, keys: str) -> str:
    return f"""
SELECT {select_keys}, count(order_id) AS total_orders,
       CAST(round(sum(price), 4) AS DOUBLE) AS total_revenue,
       CAST({_half_up_mean('sum(price)', 'count(price)', 2)} AS DOUBLE) AS average_revenue_per_order,
       round(stddev_samp(CAST(price AS DOUBLE)), 4) AS variability_price_order,
       CAST(round(min(price), 2) AS DOUBLE) AS min_price_order,
       CAST(round(max(price), 2) AS DOUBLE) AS max_price_order
FROM af GROUP BY {keys} ORDER BY {keys}"""


_MONTH = "CAST(month(order_purchase_timestamp) AS INTEGER) AS month"
_YEAR = "CAST(year(order_purchase_timestamp) AS INTEGER) AS year"

MONTHLY_SALES_SQL = ANALYSIS_FACT_CTES + _monthly(_MONTH, "month")

MONTHLY_SALES_BY_YEAR_SQL = ANALYSIS_FACT_CTES + _monthly(f"{_YEAR}, {_MONTH}", "year, month")

MONTHLY_RUNNING_TOTALS_SQL = ANALYSIS_FACT_CTES + """,
m AS (SELECT CAST(month(order_purchase_timestamp) AS INTEGER) AS month, round(sum(price), 4) AS total_revenue,
             count(order_id) AS total_orders FROM af GROUP BY 1)
SELECT month, CAST(total_revenue AS DOUBLE) AS total_revenue, total_orders,
       CAST(sum(total_revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS cummulative_revenue,
       CAST(sum(total_orders) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cummulative_orders
FROM m ORDER BY month"""

SELLER_ZIP_REVENUE_CTE = """zip_revenue AS (
    SELECT seller_zip_code_prefix, avg(seller_geo_lat_mean) AS lat, avg(seller_geo_lng_mean) AS lon,
           CAST(sum(price) AS DECIMAL(28, 2)) AS total_spent
    FROM af GROUP BY seller_zip_code_prefix)"""

SELLER_ZIP_REVENUE_SQL = ANALYSIS_FACT_CTES + f", {SELLER_ZIP_REVENUE_CTE} SELECT * FROM zip_revenue"

REVENUE_INTENSITY_SQL = ANALYSIS_FACT_CTES + f""", {SELLER_ZIP_REVENUE_CTE},
s AS (SELECT quantile_cont(CAST(total_spent AS DOUBLE), 0.95) AS p95, CAST(min(total_spent) AS DOUBLE) AS lo,
             CAST(max(total_spent) AS DOUBLE) AS hi FROM zip_revenue)
SELECT seller_zip_code_prefix, lat, lon,
       CASE WHEN total_spent IS NULL THEN NULL
            ELSE least(greatest(CAST(total_spent AS DOUBLE), 0.0), p95) END AS clipped,
       CASE WHEN total_spent IS NULL OR hi = lo THEN NULL
            ELSE least(greatest((CAST(total_spent AS DOUBLE) - lo) / (hi - lo), 0.1), 1.0) END AS scaled
FROM zip_revenue, s"""

INTERPOLATED_PERCENTILES_SQL = ANALYSIS_FACT_CTES + f""", {CUSTOMER_SPENDING_CTE}, {SELLER_ZIP_REVENUE_CTE}
""" + " UNION ALL ".join(
    f"SELECT '{measure}' AS measure, {p}::DOUBLE AS probability, "
    f"quantile_cont(CAST(total_spent AS DOUBLE), {p}) AS value FROM {source}"
    for measure, source in (("customer_total_spent", "spending"), ("seller_zip_revenue", "zip_revenue"))
    for p in ("0.3", "0.9", "0.95"))

LINE_PRICE_RANK_SQL = ANALYSIS_FACT_CTES + """
SELECT seller_id, product_id, order_id, price,
       CAST(rank() OVER (PARTITION BY seller_id ORDER BY price DESC) AS INTEGER) AS rank FROM af"""

SELLER_PRICE_RANKING_SQL = ANALYSIS_FACT_CTES + """
SELECT DISTINCT seller_id, product_id, price, rank FROM (
  SELECT seller_id, product_id, price,
         CAST(rank() OVER (PARTITION BY seller_id ORDER BY price DESC) AS INTEGER) AS rank FROM af)
ORDER BY seller_id, rank, product_id"""

SELLER_PRODUCT_RANKING_SQL = ANALYSIS_FACT_CTES + """
SELECT seller_id, product_id, total_revenue_product,
       CAST(dense_rank() OVER (PARTITION BY seller_id ORDER BY total_revenue_product DESC) AS INTEGER) AS rank
FROM (SELECT seller_id, product_id, CAST(sum(price) AS DECIMAL(28, 2)) AS total_revenue_product
      FROM af GROUP BY 1, 2)
ORDER BY seller_id, rank, product_id"""

HISTOGRAMS_SQL = f"""WITH {KEYED_TOTALS},
outliers AS (SELECT order_id, total_order_value FROM totals
             WHERE total_order_value <= {_disc('0.01')} OR total_order_value >= {_disc('0.99')}),
kept AS (SELECT * FROM totals WHERE order_id NOT IN (SELECT order_id FROM outliers)),
{DELIVERED},
series AS (
    SELECT 'payment_value' AS series, 50 AS k, CAST(payment_value AS DOUBLE) AS v FROM order_payments
    UNION ALL SELECT 'delivery_days', 30, CAST(day_to_deliver AS DOUBLE) FROM delivered
    UNION ALL SELECT 'order_total', 40, CAST(total_order_value AS DOUBLE) FROM totals
    UNION ALL SELECT 'order_total_trimmed', 40, CAST(total_order_value AS DOUBLE) FROM kept),
b AS (SELECT series, min(v) AS lo, max(v) AS hi FROM series WHERE v IS NOT NULL GROUP BY series),
binned AS (
    SELECT s.series, s.k, b.lo, b.hi,
           CAST(CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((s.v - b.lo) * s.k / (b.hi - b.lo)) + 1, s.k) END
                AS INTEGER) AS bin
    FROM series s JOIN b ON b.series = s.series WHERE s.v IS NOT NULL)
SELECT series, bin, lo + (bin - 1) * ((hi - lo) / k) AS lower,
       CASE WHEN hi = lo THEN hi ELSE lo + bin * ((hi - lo) / k) END AS upper, count(*) AS count
FROM binned GROUP BY series, bin, lo, hi, k"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       any_value(pa.n) AS orders_a, any_value(pb.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (any_value(pa.n)::DOUBLE * any_value(pb.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN p pa ON pa.product_id = x.product_id JOIN p pb ON pb.product_id = y.product_id GROUP BY 1, 2"""

ZIP_NUMBER = r"TRY_CAST(nullif(regexp_extract({}, '^[\s\p{{Z}}]*([0-9]{{1,5}})[\s\p{{Z}}]*$', 1), '') AS INTEGER)"

COMPLETE_ZIP_LOCATIONS_SQL = f"""WITH z AS (
    SELECT customer_zip_code_prefix AS zip FROM shop_customers UNION SELECT seller_zip_code_prefix FROM shop_sellers),
n AS (SELECT zip, {ZIP_NUMBER.format("zip")} AS number FROM z WHERE zip IS NOT NULL),
g AS (SELECT {ZIP_NUMBER.format("geolocation_zip_code_prefix")} AS number, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
      FROM geo_points GROUP BY 1 HAVING number IS NOT NULL),
nearest AS (SELECT n.number, arg_min(g, abs(g.number - n.number) * 200000::BIGINT + g.number) AS g
            FROM (SELECT DISTINCT number FROM n) n CROSS JOIN g WHERE n.number IS NOT NULL GROUP BY 1)
SELECT zip AS zip_code_prefix, g.lat AS geo_lat_mean, g.lng AS geo_lng_mean, lpad(g.number::VARCHAR, 5, '0') AS source_zip
FROM n LEFT JOIN nearest USING (number)"""

CATEGORY_REVIEW_WORDS_SQL = rf"""WITH {TYPED_REVIEWS},
r AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM typed_reviews
      WHERE length(order_id) = 32 AND NOT contains(order_id, ' ')) WHERE review_score IS NOT NULL),
w AS (SELECT DISTINCT id, order_id, review_score, unnest(
          regexp_extract_all(lower(coalesce(review_comment_title, '')), '\p{{L}}[\p{{L}}\p{{M}}]*') ||
          regexp_extract_all(lower(coalesce(review_comment_message, '')), '\p{{L}}[\p{{L}}\p{{M}}]*')) AS word FROM r),
c AS (SELECT DISTINCT order_id, product_category_name FROM order_items JOIN shop_products USING (product_id))
SELECT product_category_name, word, count(*) AS n_reviews, avg(review_score) AS mean_score
FROM w JOIN c USING (order_id) GROUP BY 1, 2"""

COHORT_RETENTION_SQL = """WITH b AS (SELECT customer_id, min(customer_unique_id) AS buyer FROM shop_customers GROUP BY 1),
s AS (SELECT order_id, sum(price) AS revenue FROM order_items GROUP BY 1),
o AS (SELECT buyer, revenue, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
      FROM shop_orders JOIN b USING (customer_id) JOIN s USING (order_id)),
f AS (SELECT buyer, min(month) AS cohort_month FROM o GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT buyer) AS buyers, count(*) AS orders, CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue,
       count(DISTINCT buyer) / any_value(cohort_size) AS retention
FROM o JOIN f USING (buyer) JOIN n USING (cohort_month) GROUP BY 1, 2"""

UNIFIED_CITIES_SQL = r"""WITH RECURSIVE r AS (
    SELECT customer_state AS state, customer_city AS city, customer_zip_code_prefix AS zip FROM shop_customers
    UNION ALL SELECT seller_state, seller_city, seller_zip_code_prefix FROM shop_sellers
    UNION ALL SELECT geolocation_state, geolocation_city, geolocation_zip_code_prefix FROM geo_points),
p AS (SELECT upper(trim(state)) AS state, city, zip,
             trim(regexp_replace(strip_accents(lower(replace(city, '£', ''))), '\s+', ' ', 'g')) AS plain FROM r WHERE city IS NOT NULL),
z AS (SELECT DISTINCT state, plain, zip FROM p),
e AS (SELECT DISTINCT x.state, x.plain AS a, y.plain AS b FROM z x JOIN z y USING (state, zip) WHERE levenshtein(x.plain, y.plain) = 1),
reach AS (SELECT DISTINCT state, plain AS a, plain AS b FROM p UNION SELECT reach.state, reach.a, e.b FROM reach JOIN e ON e.state = reach.state AND e.a = reach.b),
n AS (SELECT state, plain, count(*) AS n FROM p GROUP BY ALL),
u AS (SELECT reach.state, a, b FROM reach JOIN n ON n.state = reach.state AND n.plain = b
      QUALIFY row_number() OVER (PARTITION BY reach.state, a ORDER BY n DESC, b) = 1)
SELECT p.state, city, count(*) AS n_rows, b AS unified_city FROM p JOIN u ON u.state = p.state AND a = plain GROUP BY ALL"""

PRODUCT_SUGGESTIONS_SQL = """WITH b AS (SELECT customer_id, min(customer_unique_id) AS buyer FROM shop_customers GROUP BY 1),
own AS (SELECT DISTINCT buyer, product_id FROM order_items JOIN shop_orders USING (order_id) JOIN b USING (customer_id)),
n AS (SELECT product_id, count(*) AS n_buyers FROM own GROUP BY 1),
both_ AS (SELECT x.product_id AS has, y.product_id, count(*) AS shared FROM own x JOIN own y USING (buyer)
          WHERE x.product_id <> y.product_id GROUP BY ALL),
s AS (SELECT buyer, c.product_id, CAST(sum(shared) AS BIGINT) AS score FROM own o JOIN both_ c ON c.has = o.product_id
      WHERE NOT EXISTS (FROM own k WHERE k.buyer = o.buyer AND k.product_id = c.product_id) GROUP BY ALL)
SELECT buyer AS customer_unique_id,
       CAST(row_number() OVER (PARTITION BY buyer ORDER BY score DESC, n_buyers, product_id) AS INTEGER) AS rank, product_id, score, n_buyers
FROM s JOIN n USING (product_id) QUALIFY rank <= 10"""

PAYMENT_RECONCILIATION_SQL = """WITH c AS (SELECT order_id, sum(price + freight_value) AS charged FROM order_items GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
ids AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM c UNION SELECT order_id FROM p),
m AS (SELECT i.order_id, o.order_id IS NOT NULL AS known, order_status, charged, paid, coalesce(paid, 0) - coalesce(charged, 0) AS d
      FROM ids i LEFT JOIN shop_orders o USING (order_id) LEFT JOIN c USING (order_id) LEFT JOIN p USING (order_id))
SELECT order_id, order_status, CAST(coalesce(charged, 0) AS DECIMAL(28, 2)) AS charged, CAST(coalesce(paid, 0) AS DECIMAL(28, 2)) AS paid,
       CAST(d AS DECIMAL(28, 2)) AS difference,
       CASE WHEN NOT known THEN 'unknown_order' WHEN charged IS NULL THEN 'no_lines' WHEN paid IS NULL THEN 'unpaid'
            WHEN d = 0 THEN 'balanced' WHEN d > 0 THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM m"""

SHIPPING_LANES_SQL = f"""WITH {ZIP_CENTROIDS}, {IMPUTED_PRODUCTS}, {_lines("imputed_products")},
d AS (
    SELECT upper(trim(seller_state)) AS seller_state, upper(trim(customer_state)) AS customer_state, freight_value, product_weight_g,
           CASE WHEN order_status = 'delivered' THEN date_diff('day', CAST(order_purchase_timestamp AS DATE),
                CAST(order_delivered_customer_date AS DATE)) END AS day_to_deliver,
           12742.0 * asin(sqrt(pow(sin(radians(c.lat - s.lat) / 2), 2)
               + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin(radians(c.lng - s.lng) / 2), 2))) AS km
    FROM lines LEFT JOIN zip_centroids c ON c.zip = customer_zip_code_prefix LEFT JOIN zip_centroids s ON s.zip = seller_zip_code_prefix)
SELECT seller_state, customer_state, count(*) AS n_lines, CAST(sum(freight_value) AS DECIMAL(28, 2)) AS total_freight,
       coalesce(sum(product_weight_g), 0) / 1000 AS total_kg,
       CAST(sum(freight_value) AS DOUBLE) / nullif(coalesce(sum(product_weight_g), 0) / 1000, 0) AS freight_per_kg,
       avg(km) AS mean_km, avg(day_to_deliver) AS mean_days
FROM d GROUP BY 1, 2"""

SALES = f"""{TYPED_REVIEWS},
b AS (SELECT customer_id, min(customer_unique_id) AS customer_unique_id, min(customer_state) AS customer_state FROM shop_customers GROUP BY 1),
p AS (SELECT order_id, CAST(sum(payment_value) * 100 AS HUGEINT) AS cents FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
r AS (SELECT order_id, avg(review_score) AS review_score FROM (SELECT DISTINCT * FROM typed_reviews
      WHERE length(order_id) = 32 AND NOT contains(order_id, ' ')) GROUP BY 1),
v AS (SELECT *, CAST((price + freight_value) * 100 AS HUGEINT) AS amount FROM order_items),
w AS (SELECT *, CASE WHEN sum(amount) OVER (PARTITION BY order_id) > 0 THEN amount ELSE 1 END AS weight FROM v),
s AS (SELECT *, sum(weight) OVER (PARTITION BY order_id) AS whole, sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id) AS part FROM w),
sales AS (
    SELECT order_id, order_item_id, order_status, order_purchase_timestamp, customer_unique_id, customer_state, seller_id, seller_state,
           product_id, product_category_name, price, freight_value,
           CAST(((2 * coalesce(cents, 0) * part + whole) // (2 * whole)
                 - (2 * coalesce(cents, 0) * (part - weight) + whole) // (2 * whole)) / 100 AS DECIMAL(28, 2)) AS paid, review_score
    FROM s LEFT JOIN shop_orders USING (order_id) LEFT JOIN b USING (customer_id) LEFT JOIN shop_sellers USING (seller_id)
    LEFT JOIN shop_products USING (product_id) LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id))"""

SALES_FACT_SQL = f"WITH {SALES} SELECT * FROM sales"

SALES_CUBE_SQL = f"""WITH {SALES},
d AS (SELECT *, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, upper(trim(customer_state)) AS state FROM sales)
SELECT grouping(purchase_month) = 0 AS by_month, grouping(product_category_name) = 0 AS by_category, grouping(state) = 0 AS by_state,
       purchase_month, product_category_name, state AS customer_state, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_unique_id) AS n_buyers, CAST(sum(price) AS DECIMAL(28, 2)) AS revenue, CAST(sum(paid) AS DECIMAL(28, 2)) AS paid
FROM d GROUP BY CUBE (purchase_month, product_category_name, state) HAVING count(*) > 0"""

# Job name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "analysis_fact": ANALYSIS_FACT_SQL,
    "order_fact": ORDER_FACT_SQL,
    "enriched_fact": ENRICHED_FACT_SQL,
    "clean_order_detail": CLEAN_ORDER_DETAIL_SQL,
    "order_lines": ORDER_LINES_SQL,
    "order_detail": ORDER_DETAIL_SQL,
    "clean_reviews": CLEAN_REVIEWS_SQL,
    "review_key_rejects": REVIEW_KEY_REJECTS_SQL,
    "dedupe_customers": DEDUPE_CUSTOMERS_SQL,
    "parse_review_scores": PARSE_REVIEW_SCORES_SQL,
    "fill_sentinel_dates": FILL_SENTINEL_DATES_SQL,
    "impute_products_mode": IMPUTE_PRODUCTS_MODE_SQL,
    "impute_products_mean": IMPUTE_PRODUCTS_MEAN_SQL,
    "fold_city_accents": FOLD_CITY_ACCENTS_SQL,
    "zip_centroids": ZIP_CENTROIDS_SQL,
    "zip_state_centroids": ZIP_STATE_CENTROIDS_SQL,
    "outlier_orders": OUTLIER_ORDERS_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "value_frequencies": VALUE_FREQUENCIES_SQL,
    "describe_columns": DESCRIBE_COLUMNS_SQL,
    "order_total_summary": ORDER_TOTAL_SUMMARY_SQL,
    "city_distinct_counts": CITY_DISTINCT_COUNTS_SQL,
    "rows_with_null": ROWS_WITH_NULL_SQL,
    "join_coverage": JOIN_COVERAGE_SQL,
    "unmatched_zips": UNMATCHED_ZIPS_SQL,
    "exact_quantiles": EXACT_QUANTILES_SQL,
    "interpolated_percentiles": INTERPOLATED_PERCENTILES_SQL,
    "histograms": HISTOGRAMS_SQL,
    "product_details": PRODUCT_DETAILS_SQL,
    "category_units": CATEGORY_UNITS_SQL,
    "category_revenue": CATEGORY_REVENUE_SQL,
    "category_revenue_english": CATEGORY_REVENUE_ENGLISH_SQL,
    "delivered_order_days": DELIVERED_ORDER_DAYS_SQL,
    "delivery_stats": DELIVERY_STATS_SQL,
    "slowest_deliveries": SLOWEST_DELIVERIES_SQL,
    "weekend_orders": WEEKEND_ORDERS_SQL,
    "seller_delivery_performance": SELLER_DELIVERY_PERFORMANCE_SQL,
    "shipping_distance": SHIPPING_DISTANCE_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "order_totals_from_payments": ORDER_TOTALS_FROM_PAYMENTS_SQL,
    "seller_revenue": SELLER_REVENUE_SQL,
    "seller_revenue_by_line": SELLER_REVENUE_BY_LINE_SQL,
    "seller_review_scores": SELLER_REVIEW_SCORES_SQL,
    "seller_performance": SELLER_PERFORMANCE_SQL,
    "customer_order_counts": CUSTOMER_ORDER_COUNTS_SQL,
    "customer_spending": CUSTOMER_SPENDING_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "product_metrics": PRODUCT_METRICS_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "repeat_customers": REPEAT_CUSTOMERS_SQL,
    "spend_levels": SPEND_LEVELS_SQL,
    "spend_level_counts": SPEND_LEVEL_COUNTS_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "monthly_sales_by_year": MONTHLY_SALES_BY_YEAR_SQL,
    "monthly_running_totals": MONTHLY_RUNNING_TOTALS_SQL,
    "seller_zip_revenue": SELLER_ZIP_REVENUE_SQL,
    "revenue_intensity": REVENUE_INTENSITY_SQL,
    "line_price_rank": LINE_PRICE_RANK_SQL,
    "seller_price_ranking": SELLER_PRICE_RANKING_SQL,
    "seller_product_ranking": SELLER_PRODUCT_RANKING_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "complete_zip_locations": COMPLETE_ZIP_LOCATIONS_SQL,
    "category_review_words": CATEGORY_REVIEW_WORDS_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "shipping_lanes": SHIPPING_LANES_SQL,
    "sales_fact": SALES_FACT_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "product_suggestions": PRODUCT_SUGGESTIONS_SQL,
    "unified_cities": UNIFIED_CITIES_SQL,
}
