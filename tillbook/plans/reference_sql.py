"""Reference SQL (DuckDB dialect) for the tables and reports of the build.

These restate, independently of the Spark code, what each job returns, over
the landed tables registered as views under their own names. The tests run
them with DuckDB and compare the result with the Spark job. They are written
for clarity, not speed, and are not used by the jobs themselves.

``WITH_STAR`` is the shared chain from raw tables to the star; each query
constant is that chain plus its own final SELECT.
"""

from __future__ import annotations


def _int_of(x: str) -> str:
    """Text to int, truncated toward zero; non-numbers and 32-bit overflow NULL."""
    t = f"trim({x}, ' ')"
    whole = f"regexp_extract({t}, '^([+-]?[0-9]*)', 1)"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST(CASE WHEN regexp_matches({whole}, '[0-9]') THEN {whole} ELSE '0' END AS INTEGER) END)")


def _sale_time(x: str) -> str:
    canonical = (f"substr({x},1,3) || upper(substr({x},4,1)) || lower(substr({x},5,2)) "
                 f"|| substr({x},7,15) || upper(substr({x},22,2))")
    return (f"(CASE WHEN regexp_full_match({x}, "
            f"'[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}} [0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{2}} [AaPp][Mm]') "
            f"THEN try_strptime({canonical}, '%d-%b-%Y %I.%M.%S %p') AT TIME ZONE 'UTC' END)")


def _title(x: str) -> str:
    return (f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"string_split(trim({x}, ' '), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ') END)")


def _up(x: str) -> str:
    # Full Unicode upper-casing: the small sharp s becomes two letters, while a
    # capital sharp s already is upper case and stays as it is.
    return f"upper(replace({x}, 'ß', 'SS'))"


def _not_blank(x: str) -> str:
    return f"COALESCE(length(trim({x}, ' ')) > 0, false)"


OPP_COLS = ("Id, IsDeleted, AccountId, Name, Description, StageName, Amount, Probability, CloseDate, "
            "Type, NextStep, LeadSource, IsClosed, IsWon, ForecastCategory, OwnerId, CreatedDate, "
            "LastModifiedDate")
ACC_COMPARE = ("Id, IsDeleted, Name, Type, ParentId, BillingStreet, BillingCity, BillingState, "
               "BillingPostalCode, BillingCountry, ShippingStreet, ShippingCity, ShippingState, "
               "ShippingPostalCode, ShippingCountry, Phone, Website, Industry, AnnualRevenue, "
               "NumberOfEmployees, Description, CreatedDate")
ACC_COLS = ACC_COMPARE + ", LastModifiedDate"
PROD_COLS = ("product_id, product_name, category, subcategory, brand, unit_price, supplier_name, "
             "launch_date, is_active, updated_at")
INV_COLS = ("inventory_id, product_id, store_id, stock_quantity, reorder_level, warehouse_location, "
            "last_stock_update")

SILVER_OPP_COLS = ("id, is_deleted, account_id, name, description, stage_name, amount, deal_size, "
                   "probability, close_date, type, next_step, lead_source, is_closed, is_won, "
                   "forecast_category, owner_id, created_date, last_modified_date")


def _desc(cols: str) -> str:
    """Every column as a final tie-breaker: the greatest row wins, NULL lowest."""
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(","))


BRONZE_CTES = f"""
silver_tx_all AS (
  SELECT transaction_id, opportunity_name, product_id, store_id,
         {_int_of('quantity')} AS quantity, {_int_of('selling_price')} AS selling_price,
         CAST({_int_of('quantity')} AS BIGINT) * CAST({_int_of('selling_price')} AS BIGINT) AS gross_amount,
         {_int_of('discount_amount')} AS discount_amount,
         {_sale_time('transaction_timestamp')} AS transaction_timestamp,
         payment_mode, sales_channel
  FROM pos_transactions),
silver_tx AS (SELECT * FROM silver_tx_all WHERE transaction_id IS NOT NULL),
bronze_opportunity AS (
  SELECT {OPP_COLS} FROM opportunity_extracts
  WHERE Id IS NOT NULL AND extract_id >= COALESCE(
        (SELECT max(extract_id) FROM opportunity_extracts WHERE extract_mode = 'full'), -1)
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, extract_id DESC,
          {_desc(OPP_COLS)}) = 1),
silver_opp AS (
  SELECT Id AS id, IsDeleted AS is_deleted, AccountId AS account_id, Name AS name,
         Description AS description, StageName AS stage_name, Amount AS amount,
         CASE WHEN Amount < 100000 THEN 'SMALL'
              ELSE 'MID_MARKET' END AS deal_size,
         Probability AS probability, CloseDate AS close_date, Type AS type, NextStep AS next_step,
         LeadSource AS lead_source, IsClosed AS is_closed, IsWon AS is_won,
         ForecastCategory AS forecast_category, OwnerId AS owner_id, CreatedDate AS created_date,
         LastModifiedDate AS last_modified_date
  FROM bronze_opportunity WHERE Id IS NOT NULL),
acc_versions AS (
  SELECT {ACC_COLS} FROM account_extracts WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id, LastModifiedDate ORDER BY extract_id DESC,
          {_desc(ACC_COLS)}) = 1),
acc_marked AS (
  SELECT *, CAST(struct_pack({', '.join(f'{c.strip()} := {c.strip()}' for c in ACC_COMPARE.split(','))}) AS VARCHAR) AS img,
         lag(CAST(struct_pack({', '.join(f'{c.strip()} := {c.strip()}' for c in ACC_COMPARE.split(','))}) AS VARCHAR))
           OVER (PARTITION BY Id ORDER BY LastModifiedDate) AS prev_img
  FROM acc_versions),
acc_kept AS (
  SELECT {ACC_COLS}, LastModifiedDate AS __START_AT,
         lead(LastModifiedDate) OVER (PARTITION BY Id ORDER BY LastModifiedDate) AS next_start
  FROM acc_marked WHERE prev_img IS NULL OR prev_img <> img),
acc_full AS (SELECT DISTINCT extract_id, extracted_at FROM account_extracts WHERE extract_mode = 'full'),
acc_present AS (SELECT DISTINCT Id, extract_id FROM account_extracts
                WHERE extract_mode = 'full' AND Id IS NOT NULL),
acc_closed AS (
  SELECT k.Id, min(f.extracted_at) AS closed_at
  FROM acc_kept k JOIN acc_full f ON f.extracted_at > k.__START_AT
  WHERE k.next_start IS NULL
    AND NOT EXISTS (SELECT 1 FROM acc_present p WHERE p.Id = k.Id AND p.extract_id = f.extract_id)
  GROUP BY k.Id),
bronze_account AS (
  SELECT {', '.join('k.' + c.strip() for c in ACC_COLS.split(','))}, k.__START_AT,
         COALESCE(k.next_start, c.closed_at) AS __END_AT
  FROM acc_kept k LEFT JOIN acc_closed c ON k.Id = c.Id AND k.next_start IS NULL),
silver_account_rows AS (
  SELECT Id AS id, IsDeleted AS is_deleted, {_up("trim(Name, ' ')")} AS customer_name, Type AS type,
         ParentId AS parent_id, BillingStreet AS billing_street, BillingCity AS billing_city,
         BillingState AS billing_state, BillingPostalCode AS billing_postal_code,
         BillingCountry AS billing_country, ShippingStreet AS shipping_street,
         ShippingCity AS shipping_city, ShippingState AS shipping_state,
         ShippingPostalCode AS shipping_postal_code, ShippingCountry AS shipping_country,
         Phone AS phone, Website AS website, COALESCE(Industry, 'UNKNOWN') AS industry,
         AnnualRevenue AS annual_revenue, NumberOfEmployees AS number_of_employees,
         Description AS description, __END_AT IS NULL AS is_active
  FROM bronze_account WHERE Id IS NOT NULL),
prod_versions AS (
  SELECT {PROD_COLS} FROM catalog_changes
  QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY extract_id DESC,
          {_desc(PROD_COLS)}) = 1),
bronze_product_catalog AS (
  SELECT {PROD_COLS}, updated_at AS __START_AT,
         lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS __END_AT
  FROM prod_versions),
product_projection AS (
  SELECT product_id, {_title('product_name')} AS product_name, {_title('category')} AS category,
         {_title('supplier_name')} AS supplier_name, CAST(round(unit_price, 2) AS DECIMAL(18,2)) AS unit_price,
         launch_date
  FROM bronze_product_catalog WHERE is_active),
silver_product_rows AS (
  SELECT DISTINCT product_id, {_title('product_name')} AS product_name, {_title('category')} AS category,
         COALESCE({_title('subcategory')}, 'Unknown') AS subcategory,
         COALESCE({_title('brand')}, 'Unknown') AS brand,
         CAST(round(unit_price, 2) AS DECIMAL(18,2)) AS unit_price,
         CASE WHEN unit_price > 10000 THEN 'PREMIUM' WHEN unit_price > 5000 THEN 'MID_RANGE'
              ELSE 'BUDGET' END AS product_segment,
         {_title('supplier_name')} AS supplier_name, __END_AT IS NULL AS is_active,
         launch_date, updated_at, __START_AT, __END_AT
  FROM bronze_product_catalog
  WHERE is_active AND {_not_blank('product_id')} AND {_not_blank('product_name')}
    AND launch_date IS NOT NULL),
bronze_inventory AS (
  SELECT {INV_COLS} FROM stock_changes WHERE inventory_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY last_stock_update DESC,
          extract_id DESC, product_id DESC NULLS LAST, store_id DESC NULLS LAST,
          stock_quantity DESC NULLS LAST, {_desc(INV_COLS)}) = 1),
inventory_projection AS (SELECT * FROM bronze_inventory),
silver_inventory_rows AS (
  SELECT inventory_id, product_id, store_id, stock_quantity, reorder_level,
         CASE WHEN stock_quantity < reorder_level THEN 'LOW_STOCK' ELSE 'HEALTHY' END AS inventory_status,
         warehouse_location, last_stock_update
  FROM bronze_inventory WHERE inventory_id IS NOT NULL AND {_not_blank('product_id')})
"""

GOLD_CTES = f"""
dim_customer AS (
  SELECT id AS customer_id, customer_name, type AS customer_type, billing_city AS customer_city,
         billing_state AS customer_state, billing_country AS customer_country, phone, website,
         industry, annual_revenue, number_of_employees, description
  FROM silver_account_rows WHERE is_active AND NOT is_deleted),
dim_product AS (
  SELECT product_id, product_name, category, subcategory, brand, product_segment, unit_price,
         supplier_name, launch_date, updated_at
  FROM silver_product_rows WHERE is_active),
dim_calendar AS (
  SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
         CAST(day(d) AS INTEGER) AS day, CAST(week(d) AS INTEGER) AS week_of_year,
         CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
         strftime(d, '%B') AS month_name, strftime(d, '%Y-%m') AS year_month,
         CAST(year(d) AS VARCHAR) || '-Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter,
         dayofweek(d) IN (0, 6) AS is_weekend, dayofweek(d) BETWEEN 1 AND 5 AS is_weekday,
         strftime(d, '%Y-%m-%d') AS date_string, CAST(epoch(CAST(d AS DATE)) AS BIGINT) AS date_timestamp
  FROM range(DATE '2025-01-01', DATE '2029-01-01', INTERVAL 1 DAY) AS r(d)),
fact_inventory AS (
  SELECT inventory_id, product_id, stock_quantity, reorder_level, inventory_status,
         warehouse_location, last_stock_update
  FROM silver_inventory_rows),
fact_sales AS (
  SELECT t.transaction_id, t.opportunity_name, t.product_id, t.store_id, t.quantity, t.selling_price,
         t.discount_amount, t.transaction_timestamp,
         CAST(t.transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS transaction_date,
         t.payment_mode, t.sales_channel, o.name, o.stage_name, o.owner_id, o.amount,
         o.account_id AS customer_id
  FROM silver_tx t LEFT JOIN silver_opp o
    ON {_up("trim(t.opportunity_name, ' ')")} = {_up("trim(o.name, ' ')")}),
star AS (
  SELECT f.*, c.customer_type, c.customer_name AS c_customer_name, c.customer_city,
         c.customer_state, c.customer_country, c.industry, p.category, p.brand, p.product_segment,
         k.date_key, k.year, k.month, k.year_month
  FROM fact_sales f
  LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
  LEFT JOIN dim_product p ON f.product_id = p.product_id
  LEFT JOIN dim_calendar k ON f.transaction_date = k.date_key)
"""

WITH_STAR = "WITH " + BRONZE_CTES.strip() + ",\n" + GOLD_CTES.strip() + "\n"

REVENUE = "CAST(sum(CAST(selling_price AS BIGINT) * quantity) AS BIGINT)"
DISCOUNT = "CAST(sum(discount_amount) AS BIGINT)"
QUANTITY = "CAST(sum(quantity) AS BIGINT)"
TX_COUNT = "CAST(count(DISTINCT transaction_id) AS BIGINT)"
CUSTOMERS = "CAST(count(DISTINCT customer_id) AS BIGINT)"
AVG_VALUE = f"CAST({REVENUE} AS DOUBLE) / NULLIF({TX_COUNT}, 0)"


def _by(col: str, alias: str, measures: str) -> str:
    return WITH_STAR + f"SELECT {col} AS {alias}, {measures} FROM star GROUP BY ALL"


# ---- tables
SYNC_OPPORTUNITIES_SQL = WITH_STAR + "SELECT * FROM bronze_opportunity"
SYNC_ACCOUNT_HISTORY_SQL = WITH_STAR + "SELECT * FROM bronze_account"
EXTRACT_PRODUCT_HISTORY_SQL = WITH_STAR + "SELECT * FROM bronze_product_catalog"
EXTRACT_INVENTORY_LATEST_SQL = WITH_STAR + "SELECT * FROM bronze_inventory"
SILVER_TRANSACTIONS_SQL = WITH_STAR + "SELECT * FROM silver_tx"
SILVER_OPPORTUNITY_SQL = WITH_STAR + "SELECT * FROM silver_opp"
DIM_CUSTOMER_SQL = WITH_STAR + "SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = WITH_STAR + "SELECT * FROM dim_product"
DIM_CALENDAR_SQL = WITH_STAR + "SELECT * FROM dim_calendar"
FACT_INVENTORY_SQL = WITH_STAR + "SELECT * FROM fact_inventory"
FACT_SALES_SQL = WITH_STAR + "SELECT * FROM fact_sales"
# Tables stamped with their load time: compare every column but the stamp.
SILVER_ACCOUNT_SQL = WITH_STAR + "SELECT * FROM silver_account_rows"
SILVER_PRODUCT_CATEGORY_SQL = WITH_STAR + "SELECT * FROM silver_product_rows"
SILVER_INVENTORY_SQL = WITH_STAR + "SELECT * FROM silver_inventory_rows"

# ---- dashboard tiles
TOTAL_REVENUE_COUNTER_SQL = WITH_STAR + f"SELECT {REVENUE} AS total_revenue FROM star"
TRANSACTION_COUNT_COUNTER_SQL = WITH_STAR + f"SELECT {TX_COUNT} AS transaction_count FROM star"
UNIQUE_CUSTOMERS_COUNTER_SQL = WITH_STAR + f"SELECT {CUSTOMERS} AS unique_customers FROM star"
AVG_TRANSACTION_VALUE_COUNTER_SQL = WITH_STAR + f"SELECT {AVG_VALUE} AS avg_transaction_value FROM star"
TOTAL_QUANTITY_COUNTER_SQL = WITH_STAR + f"SELECT {QUANTITY} AS total_quantity FROM star"
TOTAL_DISCOUNT_COUNTER_SQL = WITH_STAR + f"SELECT {DISCOUNT} AS total_discount FROM star"
REVENUE_TREND_SQL = _by("CAST(date_trunc('month', date_key) AS TIMESTAMP) AT TIME ZONE 'UTC'", "month",
                        f"{REVENUE} AS total_revenue")
REVENUE_BY_CATEGORY_SQL = _by("category", "product_category", f"{REVENUE} AS total_revenue")
REVENUE_BY_CHANNEL_SQL = _by("sales_channel", "sales_channel", f"{REVENUE} AS total_revenue")
TOP_BRANDS_SQL = _by("brand", "brand", f"{REVENUE} AS total_revenue")
CUSTOMER_TYPE_ANALYSIS_SQL = _by("customer_type", "customer_type", f"{REVENUE} AS total_revenue")
PAYMENT_MODE_ANALYSIS_SQL = _by("payment_mode", "payment_mode", f"{REVENUE} AS total_revenue")
GEOGRAPHIC_TABLE_SQL = _by("customer_state", "billing_state",
                           f"{REVENUE} AS total_revenue, {TX_COUNT} AS transaction_count, "
                           f"{CUSTOMERS} AS unique_customers")
INDUSTRY_ANALYSIS_SQL = _by("industry", "industry", f"{REVENUE} AS total_revenue")
COUNTRY_ANALYSIS_SQL = _by("customer_country", "billing_country", f"{REVENUE} AS total_revenue")
TRANSACTIONS_BY_MONTH_SQL = _by("year_month", "year_month", f"{TX_COUNT} AS transaction_count")

# ---- other slices of the metric model
REVENUE_BY_DATE_SQL = _by("date_key", "transaction_date",
                          f"{REVENUE} AS total_revenue, {TX_COUNT} AS transaction_count")
REVENUE_BY_YEAR_SQL = _by("year", "year", f"{REVENUE} AS total_revenue, {DISCOUNT} AS total_discount, "
                                          f"{QUANTITY} AS total_quantity")
REVENUE_BY_MONTH_OF_YEAR_SQL = _by("month", "month", f"{REVENUE} AS total_revenue")
REVENUE_BY_OPPORTUNITY_STAGE_SQL = _by("stage_name", "opportunity_stage",
                                       f"{REVENUE} AS total_revenue, {TX_COUNT} AS transaction_count")
REVENUE_BY_OWNER_SQL = _by("owner_id", "owner_id",
                           f"{REVENUE} AS total_revenue, {TX_COUNT} AS transaction_count")
REVENUE_BY_CUSTOMER_NAME_SQL = _by("c_customer_name", "customer_name",
                                   f"{REVENUE} AS total_revenue, {TX_COUNT} AS transaction_count")
REVENUE_BY_BILLING_CITY_SQL = _by("customer_city", "billing_city", f"{REVENUE} AS total_revenue")
REVENUE_BY_PRODUCT_SEGMENT_SQL = _by("product_segment", "product_segment",
                                     f"{REVENUE} AS total_revenue, {QUANTITY} AS total_quantity, "
                                     f"{TX_COUNT} AS transaction_count")
REVENUE_BY_STORE_MONTH_SQL = WITH_STAR + (
    f"SELECT store_id, CAST(date_trunc('month', transaction_date) AS DATE) AS sale_month, "
    f"{REVENUE} AS total_revenue, {QUANTITY} AS total_quantity, {TX_COUNT} AS transaction_count "
    f"FROM fact_sales GROUP BY ALL")
DISCOUNT_RATE_BY_CATEGORY_SQL = WITH_STAR + (
    f"SELECT category AS product_category, {REVENUE} AS total_revenue, {DISCOUNT} AS total_discount, "
    f"CAST({DISCOUNT} AS DOUBLE) / NULLIF({REVENUE}, 0) AS discount_rate FROM star GROUP BY ALL")
MONTHLY_REVENUE_GROWTH_SQL = WITH_STAR + f"""
, trend AS (SELECT CAST(date_trunc('month', date_key) AS DATE) AS m, {REVENUE} AS total_revenue
            FROM star WHERE date_key IS NOT NULL GROUP BY ALL)
SELECT CAST(a.m AS TIMESTAMP) AT TIME ZONE 'UTC' AS month, a.total_revenue, b.total_revenue AS prev_revenue,
       CAST(a.total_revenue - b.total_revenue AS DOUBLE) * 100.0 / NULLIF(b.total_revenue, 0) AS growth_pct
FROM trend a LEFT JOIN trend b ON b.m = a.m - INTERVAL 1 MONTH"""
CUMULATIVE_REVENUE_BY_YEAR_SQL = WITH_STAR + f"""
, daily AS (SELECT date_key, {REVENUE} AS total_revenue FROM star WHERE date_key IS NOT NULL GROUP BY ALL)
SELECT date_key AS transaction_date, total_revenue,
       CAST(sum(total_revenue) OVER (PARTITION BY year(date_key) ORDER BY date_key
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_revenue
FROM daily"""
REVENUE_ROLLUP_YEAR_MONTH_CATEGORY_SQL = WITH_STAR + f"""
SELECT year, month, category AS product_category,
       CAST(CASE grouping(year, month, category) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS grouping_level,
       {REVENUE} AS total_revenue
FROM star GROUP BY ROLLUP (year, month, category)"""
TOP_STATES_SQL = WITH_STAR + f"""
, states AS (SELECT customer_state AS billing_state, {REVENUE} AS total_revenue,
                    {TX_COUNT} AS transaction_count, {CUSTOMERS} AS unique_customers
             FROM star WHERE customer_state IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, billing_state) AS INTEGER) AS rank,
       billing_state, total_revenue, transaction_count, unique_customers
FROM states QUALIFY rank <= 10"""

_DIM_VALUES = {
    "transaction_date": "strftime(date_key, '%Y-%m-%d')", "year": "CAST(year AS VARCHAR)",
    "month": "CAST(month AS VARCHAR)", "product_category": "category", "brand": "brand",
    "customer_type": "customer_type", "payment_mode": "payment_mode", "sales_channel": "sales_channel",
    "year_month": "year_month", "opportunity_stage": "stage_name", "customer_name": "c_customer_name",
    "billing_city": "customer_city", "billing_state": "customer_state",
    "billing_country": "customer_country", "industry": "industry",
}
METRICS_ALL_DIMENSIONS_SQL = WITH_STAR + "\n UNION ALL ".join(
    f"SELECT '{name}' AS dimension, {expr} AS value, {REVENUE} AS total_revenue, "
    f"{DISCOUNT} AS total_discount, {TX_COUNT} AS transaction_count, "
    f"{AVG_VALUE} AS avg_transaction_value, {QUANTITY} AS total_quantity, "
    f"{CUSTOMERS} AS unique_customers FROM star GROUP BY {expr}"
    for name, expr in _DIM_VALUES.items())


def _rule(table: str, rows: str, name: str, action: str, predicate: str) -> str:
    passes = f"COALESCE({predicate}, false)"
    return (f"SELECT '{table}' AS table_name, '{name}' AS rule_name, '{action}' AS action, "
            f"CAST(count(*) FILTER (WHERE {passes}) AS BIGINT) AS passed, "
            f"CAST(count(*) FILTER (WHERE NOT {passes}) AS BIGINT) AS failed FROM {rows}")


_RULES = [
    ("account", "silver_account_rows", "non-null id", "drop", "id IS NOT NULL"),
    ("account", "silver_account_rows", "non-null name", "warn", "customer_name IS NOT NULL"),
    ("inventory", "inventory_projection", "valid_inventory", "drop",
     f"inventory_id IS NOT NULL AND {_not_blank('product_id')}"),
    ("inventory", "inventory_projection", "valid_stock_quantity", "warn", "stock_quantity > 0"),
    ("inventory", "inventory_projection", "valid_product_id", "warn", _not_blank("product_id")),
    ("inventory", "inventory_projection", "valid_store_id", "warn", _not_blank("store_id")),
    ("opportunity", "silver_opp", "non-null id", "drop", "id IS NOT NULL"),
    ("opportunity", "silver_opp", "non-null name", "warn", "name IS NOT NULL"),
    ("opportunity", "silver_opp", "valid amount", "warn", "amount IS NULL OR amount >= 0"),
    ("opportunity", "silver_opp", "valid probability", "warn",
     "probability IS NULL OR (probability >= 0 AND probability <= 100)"),
    ("opportunity", "silver_opp", "valid stage", "warn",
     "stage_name IN ('Prospecting', 'Closed Won', 'Closed Lost')"),
    ("product_category", "product_projection", "valid_product_id", "drop", _not_blank("product_id")),
    ("product_category", "product_projection", "valid_product_name", "drop", _not_blank("product_name")),
    ("product_category", "product_projection", "valid_category", "warn", "category IS NOT NULL"),
    ("product_category", "product_projection", "valid_price", "warn", "unit_price > 0"),
    ("product_category", "product_projection", "valid_launch_date", "drop", "launch_date IS NOT NULL"),
    ("product_category", "product_projection", "valid_supplier", "warn", _not_blank("supplier_name")),
    ("transactions", "silver_tx_all", "non-null transaction_id", "drop", "transaction_id IS NOT NULL"),
    ("transactions", "silver_tx_all", "valid quantity", "warn", "quantity > 0"),
    ("transactions", "silver_tx_all", "valid selling_price", "warn", "selling_price >= 0"),
    ("transactions", "silver_tx_all", "valid discount_amount", "warn", "discount_amount >= 0"),
    ("transactions", "silver_tx_all", "non-null product_id", "warn", "product_id IS NOT NULL"),
    ("transactions", "silver_tx_all", "valid payment_mode", "warn",
     "payment_mode IN ('UPI', 'Card', 'Cash', 'Net Banking')"),
]
QUALITY_AUDIT_SQL = WITH_STAR + "\n UNION ALL ".join(_rule(*r) for r in _RULES)

DEAL_FUNNEL_BY_STAGE_SQL = WITH_STAR + """
SELECT stage_name, deal_size, CAST(count(*) AS BIGINT) AS deals,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       sum(CASE WHEN amount IS NOT NULL AND probability IS NOT NULL
                THEN CAST(amount AS DOUBLE) * probability / 100.0 END) AS weighted_amount
FROM silver_opp WHERE is_deleted = false GROUP BY ALL"""

WIN_RATE_BY_OWNER_SQL = WITH_STAR + """
SELECT owner_id, CAST(count(*) AS BIGINT) AS closed_deals,
       CAST(count(*) FILTER (WHERE is_won) AS BIGINT) AS won_deals,
       CAST(count(*) FILTER (WHERE is_won) AS DOUBLE) / count(*) AS win_rate,
       CAST(sum(CASE WHEN is_won THEN amount END) AS DECIMAL(28,2)) AS won_amount
FROM silver_opp WHERE is_deleted = false AND is_closed = true GROUP BY ALL"""

LOW_STOCK_ALERTS_SQL = WITH_STAR + """
SELECT i.inventory_id, i.product_id, p.product_name, p.category, i.warehouse_location,
       i.stock_quantity, i.reorder_level, i.reorder_level - i.stock_quantity AS shortfall
FROM fact_inventory i LEFT JOIN dim_product p ON i.product_id = p.product_id
WHERE i.inventory_status = 'LOW_STOCK'"""

INVENTORY_STATUS_SUMMARY_SQL = WITH_STAR + """
SELECT warehouse_location, inventory_status, CAST(count(*) AS BIGINT) AS positions,
       CAST(sum(stock_quantity) AS BIGINT) AS total_stock
FROM fact_inventory GROUP BY ALL"""

SELL_THROUGH_BY_PRODUCT_SQL = WITH_STAR + """
, sold AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS s FROM silver_tx
           WHERE product_id IS NOT NULL GROUP BY ALL),
  held AS (SELECT product_id, CAST(sum(stock_quantity) AS BIGINT) AS h FROM fact_inventory
           WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT COALESCE(sold.product_id, held.product_id) AS product_id,
       COALESCE(s, 0) AS units_sold, COALESCE(h, 0) AS units_on_hand,
       CAST(COALESCE(s, 0) AS DOUBLE) / NULLIF(COALESCE(s, 0) + COALESCE(h, 0), 0) AS sell_through
FROM sold FULL OUTER JOIN held ON sold.product_id = held.product_id"""

CUSTOMER_RFM_SQL = WITH_STAR + f"""
SELECT customer_id, max(transaction_date) AS last_purchase,
       CAST(DATE '2027-01-01' - max(transaction_date) AS INTEGER) AS recency_days,
       {TX_COUNT} AS frequency, {REVENUE} AS monetary
FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY ALL"""

CUSTOMER_COHORT_RETENTION_SQL = WITH_STAR + """
, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m
             FROM fact_sales WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
  cohorts AS (SELECT customer_id, min(m) AS cohort_month FROM active GROUP BY ALL),
  sizes AS (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT c.cohort_month, a.m AS activity_month,
       CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, a.m"""

CUSTOMER_360_SQL = WITH_STAR + f"""
, sales AS (SELECT customer_id, {REVENUE} AS total_revenue, {TX_COUNT} AS transaction_count,
                   max(transaction_date) AS last_purchase
            FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY ALL),
  deals AS (SELECT account_id AS customer_id,
                   CAST(count(*) FILTER (WHERE is_closed = false) AS BIGINT) AS open_deals,
                   CAST(count(*) FILTER (WHERE is_won) AS BIGINT) AS won_deals,
                   CAST(sum(CASE WHEN is_won THEN amount END) AS DECIMAL(28,2)) AS won_amount
            FROM silver_opp WHERE is_deleted = false AND account_id IS NOT NULL GROUP BY ALL)
SELECT c.customer_id, c.customer_name, c.customer_type, s.total_revenue,
       COALESCE(s.transaction_count, 0) AS transaction_count, s.last_purchase,
       COALESCE(d.open_deals, 0) AS open_deals, COALESCE(d.won_deals, 0) AS won_deals, d.won_amount
FROM dim_customer c LEFT JOIN sales s USING (customer_id) LEFT JOIN deals d USING (customer_id)"""

FREQUENT_PRODUCT_PAIRS_SQL = WITH_STAR + """
, inc AS (SELECT DISTINCT transaction_id AS b, product_id AS i FROM silver_tx
          WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL),
  n_items AS (SELECT i, count(*) AS n FROM inc GROUP BY i),
  pairs AS (SELECT x.i AS product_a, y.i AS product_b, count(*) AS baskets
            FROM inc x JOIN inc y ON x.b = y.b AND x.i < y.i GROUP BY ALL HAVING count(*) >= 20)
SELECT product_a, product_b, CAST(baskets AS BIGINT) AS baskets,
       CAST(baskets AS DOUBLE) / (SELECT count(DISTINCT b) FROM inc) AS support,
       CAST(baskets AS DOUBLE) / n AS confidence
FROM pairs JOIN n_items ON n_items.i = pairs.product_a"""

REVENUE_BY_CUSTOMER_TYPE_AS_OF_SALE_SQL = WITH_STAR + f"""
SELECT a.Type AS customer_type, {REVENUE} AS total_revenue
FROM fact_sales f LEFT JOIN bronze_account a
  ON a.Id = f.customer_id AND a.__START_AT <= f.transaction_timestamp
 AND (a.__END_AT IS NULL OR f.transaction_timestamp < a.__END_AT)
GROUP BY ALL"""

ORPHAN_SALES_REPORT_SQL = WITH_STAR + """
, flagged AS (
  SELECT CAST(f.selling_price AS BIGINT) * f.quantity AS rev,
         p.product_id IS NULL AS no_product, f.name IS NULL AS no_deal,
         f.name IS NOT NULL AND c.customer_id IS NULL AS no_customer, k.date_key IS NULL AS no_date
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
  LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
  LEFT JOIN dim_calendar k ON f.transaction_date = k.date_key)
SELECT 'no_product' AS reason, CAST(count(*) FILTER (WHERE no_product) AS BIGINT) AS lines,
       CAST(sum(rev) FILTER (WHERE no_product) AS BIGINT) AS total_revenue FROM flagged
UNION ALL SELECT 'no_deal', CAST(count(*) FILTER (WHERE no_deal) AS BIGINT),
       CAST(sum(rev) FILTER (WHERE no_deal) AS BIGINT) FROM flagged
UNION ALL SELECT 'no_customer', CAST(count(*) FILTER (WHERE no_customer) AS BIGINT),
       CAST(sum(rev) FILTER (WHERE no_customer) AS BIGINT) FROM flagged
UNION ALL SELECT 'no_date', CAST(count(*) FILTER (WHERE no_date) AS BIGINT),
       CAST(sum(rev) FILTER (WHERE no_date) AS BIGINT) FROM flagged"""

LATE_SALES_REPORT_SQL = WITH_STAR + f"""
, lines AS (
  SELECT {_sale_time('transaction_timestamp')} AS ts,
         CAST({_int_of('quantity')} AS BIGINT) * CAST({_int_of('selling_price')} AS BIGINT) AS gross,
         ingestion_timestamp
  FROM pos_transactions WHERE transaction_id IS NOT NULL),
  marked AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS d, gross,
         COALESCE(ingestion_timestamp > ts + INTERVAL 7 DAY, false) AS late FROM lines)
SELECT CAST(date_trunc('month', d) AS DATE) AS sale_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE d IS NULL OR d < DATE '2025-01-01' OR d > DATE '2028-12-31') AS BIGINT)
         AS outside_calendar,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_lines,
       CAST(sum(gross) FILTER (WHERE late) AS BIGINT) AS late_revenue
FROM marked GROUP BY ALL"""

DUPLICATE_TRANSACTION_LINES_SQL = """
SELECT transaction_id, opportunity_name, product_id, store_id, quantity, selling_price,
       discount_amount, transaction_timestamp, payment_mode, sales_channel,
       CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT ingestion_timestamp) AS BIGINT) AS loads
FROM pos_transactions GROUP BY ALL HAVING count(*) > 1"""

_ACC_STATE = """(
  SELECT {cols} FROM account_extracts
  WHERE Id IS NOT NULL AND extract_id <= {e} AND extract_id >= COALESCE(
        (SELECT max(extract_id) FROM account_extracts WHERE extract_mode = 'full' AND extract_id <= {e}), -1)
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LastModifiedDate DESC, extract_id DESC, {desc}) = 1)"""
ACCOUNT_CHANGE_FEED_SQL = (
    "WITH b AS " + _ACC_STATE.format(cols=ACC_COLS, e=12, desc=_desc(ACC_COLS))
    + ",\n a AS " + _ACC_STATE.format(cols=ACC_COLS, e=13, desc=_desc(ACC_COLS))
    + f"""
SELECT b.*, 'delete' AS change_type, CAST(13 AS BIGINT) AS change_version
FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.Id = b.Id)
UNION ALL
SELECT a.*, 'insert', CAST(13 AS BIGINT) FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE a.Id = b.Id)
UNION ALL
SELECT b.*, 'update_preimage', CAST(13 AS BIGINT) FROM b JOIN a USING (Id)
WHERE CAST(struct_pack({', '.join(f'{c.strip()} := b.{c.strip()}' for c in ACC_COLS.split(','))}) AS VARCHAR)
   <> CAST(struct_pack({', '.join(f'{c.strip()} := a.{c.strip()}' for c in ACC_COLS.split(','))}) AS VARCHAR)
UNION ALL
SELECT a.*, 'update_postimage', CAST(13 AS BIGINT) FROM a JOIN b USING (Id)
WHERE CAST(struct_pack({', '.join(f'{c.strip()} := b.{c.strip()}' for c in ACC_COLS.split(','))}) AS VARCHAR)
   <> CAST(struct_pack({', '.join(f'{c.strip()} := a.{c.strip()}' for c in ACC_COLS.split(','))}) AS VARCHAR)""")

EXTRACT_CHANGES_SINCE_SQL = WITH_STAR + """
, changed AS (SELECT * FROM bronze_inventory WHERE last_stock_update >= TIMESTAMPTZ '2026-12-01 00:00:00+00')
SELECT *, (SELECT max(last_stock_update) FROM changed) AS new_cursor FROM changed"""

CATALOG_SNAPSHOT_AS_OF_SQL = WITH_STAR + f"""
SELECT {PROD_COLS} FROM bronze_product_catalog
WHERE __START_AT <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND (__END_AT IS NULL OR __END_AT > TIMESTAMPTZ '2026-01-01 00:00:00+00')"""

PRODUCT_PRICE_HISTORY_SQL = WITH_STAR + """
, ordered AS (SELECT product_id, updated_at, unit_price,
                     lag(unit_price) OVER (PARTITION BY product_id ORDER BY __START_AT) AS old_price,
                     row_number() OVER (PARTITION BY product_id ORDER BY __START_AT) AS n
              FROM bronze_product_catalog)
SELECT product_id, updated_at AS changed_at, old_price, unit_price AS new_price,
       CASE WHEN old_price <> 0 THEN (CAST(unit_price AS DOUBLE) - CAST(old_price AS DOUBLE))
            / CAST(old_price AS DOUBLE) * 100.0 END AS change_pct
FROM ordered WHERE n > 1 AND old_price IS DISTINCT FROM unit_price"""

FACT_SALES_LATEST_LIVE_DEAL_SQL = WITH_STAR + f"""
, live AS (SELECT * FROM silver_opp WHERE is_deleted = false AND name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY {_up("trim(name, ' ')")}
                                      ORDER BY last_modified_date DESC, id DESC,
                                      {_desc(SILVER_OPP_COLS)}) = 1)
SELECT t.transaction_id, t.opportunity_name, t.product_id, t.store_id, t.quantity, t.selling_price,
       t.discount_amount, t.transaction_timestamp,
       CAST(t.transaction_timestamp AT TIME ZONE 'UTC' AS DATE) AS transaction_date,
       t.payment_mode, t.sales_channel, o.name, o.stage_name, o.owner_id, o.amount,
       o.account_id AS customer_id
FROM silver_tx t LEFT JOIN live o ON {_up("trim(t.opportunity_name, ' ')")} = {_up("trim(o.name, ' ')")}"""

REVENUE_BY_STORE_SQL = _by("store_id", "store_id",
                           f"{REVENUE} AS total_revenue, {QUANTITY} AS total_quantity, "
                           f"{TX_COUNT} AS transaction_count, {CUSTOMERS} AS unique_customers")

SELLING_PRICE_VS_CATALOG_SQL = WITH_STAR + """
, matched AS (
  SELECT t.product_id, t.selling_price, c.unit_price,
         c.unit_price IS NOT NULL AND c.unit_price > 0 AS priced
  FROM silver_tx t LEFT JOIN bronze_product_catalog c
    ON c.product_id = t.product_id AND c.__START_AT <= t.transaction_timestamp
   AND (c.__END_AT IS NULL OR t.transaction_timestamp < c.__END_AT)
  WHERE t.product_id IS NOT NULL AND t.selling_price IS NOT NULL)
SELECT product_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE priced) AS BIGINT) AS matched_lines,
       CAST(count(*) FILTER (WHERE priced AND selling_price < unit_price) AS BIGINT) AS below_catalog_lines,
       avg(CASE WHEN priced THEN CAST(selling_price AS DOUBLE) / CAST(unit_price AS DOUBLE) END)
         AS avg_price_ratio
FROM matched GROUP BY ALL"""

INVENTORY_COVER_DAYS_SQL = WITH_STAR + f"""
, lines AS (
  SELECT product_id, store_id, {_int_of('quantity')} AS quantity,
         CAST({_sale_time('transaction_timestamp')} AT TIME ZONE 'UTC' AS DATE) AS d
  FROM pos_transactions
  WHERE transaction_id IS NOT NULL AND {_sale_time('transaction_timestamp')} <= ingestion_timestamp),
  sold AS (SELECT product_id, store_id, CAST(sum(quantity) AS BIGINT) AS u FROM lines
           WHERE d > (SELECT max(d) FROM lines) - INTERVAL 28 DAY GROUP BY ALL)
SELECT i.inventory_id, i.product_id, i.store_id, i.stock_quantity,
       COALESCE(s.u, 0) AS units_last_window, CAST(COALESCE(s.u, 0) AS DOUBLE) / 28.0 AS daily_rate,
       CASE WHEN COALESCE(s.u, 0) > 0 THEN CAST(i.stock_quantity AS DOUBLE) / (CAST(s.u AS DOUBLE) / 28.0) END
         AS cover_days
FROM silver_inventory_rows i LEFT JOIN sold s ON s.product_id = i.product_id AND s.store_id = i.store_id"""

BASKET_SIZE_BY_CHANNEL_SQL = WITH_STAR + """
, per_sale AS (SELECT transaction_id, sales_channel, count(*) AS n, sum(quantity) AS u, sum(gross_amount) AS r
               FROM silver_tx GROUP BY ALL)
SELECT sales_channel, CAST(count(*) AS BIGINT) AS sales, CAST(sum(n) AS BIGINT) AS lines,
       avg(n) AS avg_lines_per_sale, avg(u) AS avg_units_per_sale, avg(r) AS avg_revenue_per_sale
FROM per_sale GROUP BY ALL"""

DEAL_CONVERSION_BY_LEAD_SOURCE_SQL = WITH_STAR + """
SELECT lead_source, CAST(count(*) AS BIGINT) AS deals,
       CAST(count(*) FILTER (WHERE is_closed = false) AS BIGINT) AS open_deals,
       CAST(count(*) FILTER (WHERE is_closed AND is_won) AS BIGINT) AS won_deals,
       CAST(count(*) FILTER (WHERE is_closed AND is_won = false) AS BIGINT) AS lost_deals,
       CAST(count(*) FILTER (WHERE is_closed AND is_won) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE is_closed), 0) AS win_rate,
       CAST(sum(CASE WHEN is_closed AND is_won THEN amount END) AS DECIMAL(28,2)) AS won_amount,
       CAST(sum(CASE WHEN is_closed = false THEN amount END) AS DECIMAL(28,2)) AS open_amount
FROM silver_opp WHERE is_deleted = false GROUP BY ALL"""

# The daily job: bronze transactions are the landed sales plus the lines of
# landed files not yet among them; everything downstream follows from that.
_LANDED_FIELDS = """list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN f LIKE '"%"' AND length(f) >= 2
                          THEN NULLIF(replace(f[2:-2], '""', '"'), '') ELSE NULLIF(f, '') END)"""
_LANDED_COLS = ("transaction_id", "opportunity_name", "product_id", "store_id", "quantity",
                "selling_price", "discount_amount", "transaction_timestamp", "payment_mode",
                "sales_channel")
DAILY_REFRESH_SQL = f"""
WITH parsed AS (
  SELECT file_name, line_number, line, {_LANDED_FIELDS} AS fields
  FROM landing_lines
  WHERE file_name NOT IN (SELECT source_file FROM pos_transactions WHERE source_file IS NOT NULL)),
 headers AS (SELECT file_name, fields AS header FROM parsed WHERE line_number = 1),
 landed AS (
  SELECT {', '.join(f"CASE WHEN list_position(header, '{c}') > 0 THEN fields[list_position(header, '{c}')] END AS {c}" for c in _LANDED_COLS)}
  FROM parsed d JOIN headers h USING (file_name)
  WHERE d.line_number > 1 AND length(d.line) > 0),
 all_lines AS (SELECT {', '.join(_LANDED_COLS)} FROM pos_transactions
               UNION ALL SELECT {', '.join(_LANDED_COLS)} FROM landed),
""" + BRONZE_CTES.strip().replace("FROM pos_transactions)", "FROM all_lines)", 1) + ",\n" + GOLD_CTES.strip() + """
SELECT 'bronze.transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM all_lines
UNION ALL SELECT 'bronze.opportunity', CAST(count(*) AS BIGINT) FROM bronze_opportunity
UNION ALL SELECT 'bronze.account', CAST(count(*) AS BIGINT) FROM bronze_account
UNION ALL SELECT 'bronze.product_catalog', CAST(count(*) AS BIGINT) FROM bronze_product_catalog
UNION ALL SELECT 'bronze.inventory', CAST(count(*) AS BIGINT) FROM bronze_inventory
UNION ALL SELECT 'silver.transactions', CAST(count(*) AS BIGINT) FROM silver_tx
UNION ALL SELECT 'silver.opportunity', CAST(count(*) AS BIGINT) FROM silver_opp
UNION ALL SELECT 'silver.account', CAST(count(*) AS BIGINT) FROM silver_account_rows
UNION ALL SELECT 'silver.product_category', CAST(count(*) AS BIGINT) FROM silver_product_rows
UNION ALL SELECT 'silver.inventory', CAST(count(*) AS BIGINT) FROM silver_inventory_rows
UNION ALL SELECT 'gold.dim_customer', CAST(count(*) AS BIGINT) FROM dim_customer
UNION ALL SELECT 'gold.dim_product', CAST(count(*) AS BIGINT) FROM dim_product
UNION ALL SELECT 'gold.dim_calendar', CAST(count(*) AS BIGINT) FROM dim_calendar
UNION ALL SELECT 'gold.fact_inventory', CAST(count(*) AS BIGINT) FROM fact_inventory
UNION ALL SELECT 'gold.fact_sales', CAST(count(*) AS BIGINT) FROM fact_sales"""

CUSTOMER_CHURN_FLAGS_SQL = WITH_STAR + """
, days AS (SELECT DISTINCT customer_id, transaction_date FROM fact_sales
           WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
  gaps AS (SELECT customer_id, transaction_date,
                  transaction_date - lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS g
           FROM days),
  per AS (SELECT customer_id, CAST(count(*) AS BIGINT) AS purchase_days, max(transaction_date) AS last_purchase,
                 CAST(median(g) AS DOUBLE) AS typical_gap_days
          FROM gaps GROUP BY ALL)
SELECT customer_id, purchase_days, last_purchase, typical_gap_days,
       CAST(DATE '2027-01-01' - last_purchase AS INTEGER) AS recency_days,
       COALESCE(purchase_days >= 3 AND (DATE '2027-01-01' - last_purchase) > typical_gap_days * 3.0, false)
         AS at_risk
FROM per"""

ERASE_DELETED_ACCOUNTS_SQL = WITH_STAR + """, gone AS (
  SELECT Id AS account FROM bronze_account GROUP BY Id HAVING NOT bool_or(__END_AT IS NULL AND NOT coalesce(IsDeleted, false)))
SELECT * REPLACE (""" + ", ".join(
    f"CASE WHEN Id NOT IN (SELECT account FROM gone) THEN {c} END AS {c}"
    for c in ("Name", "BillingStreet", "BillingCity", "BillingPostalCode", "ShippingStreet", "ShippingCity",
              "ShippingPostalCode", "Phone", "Website", "Description")) + ") FROM bronze_account"

INVENTORY_MONTH_END_SQL = """
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2025-02-01', DATE '2027-01-01', INTERVAL 1 MONTH)) AS DATE) AS following),
 states AS (
  SELECT following - 1 AS month_end, s.*, row_number() OVER (PARTITION BY following, inventory_id ORDER BY
    last_stock_update DESC, extract_id DESC, product_id DESC NULLS LAST, store_id DESC NULLS LAST,
    stock_quantity DESC NULLS LAST, reorder_level DESC NULLS LAST, warehouse_location DESC) AS n
  FROM stock_changes s JOIN months ON last_stock_update < following WHERE inventory_id IS NOT NULL)
SELECT CAST(month_end AS DATE) AS month_end, inventory_id, product_id, store_id, stock_quantity, reorder_level,
       CASE WHEN stock_quantity < reorder_level THEN 'LOW_STOCK' ELSE 'HEALTHY' END AS inventory_status,
       warehouse_location, last_stock_update
FROM states WHERE n = 1 AND trim(product_id, ' ') <> ''"""

STORE_SALES_PER_DAY_OPEN_SQL = WITH_STAR + """
, sold AS (
  SELECT s.store_id, s.opened_on, CAST(f.selling_price AS BIGINT) * f.quantity AS amount,
         COALESCE(f.transaction_date < s.opened_on, false) AS early
  FROM stores s LEFT JOIN fact_sales f
    ON f.store_id = s.store_id AND f.transaction_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'),
totals AS (
  SELECT store_id, opened_on,
         CAST(CASE WHEN opened_on <= DATE '2025-01-01' THEN 730 WHEN opened_on > DATE '2026-12-31' THEN 0
                   ELSE DATE '2027-01-01' - opened_on END AS INTEGER) AS days_open,
         CAST(COALESCE(sum(amount) FILTER (WHERE NOT early), 0) AS BIGINT) AS revenue,
         CAST(COALESCE(sum(amount) FILTER (WHERE early), 0) AS BIGINT) AS revenue_before_opening
  FROM sold GROUP BY store_id, opened_on)
SELECT *, CAST(revenue AS DOUBLE) / NULLIF(days_open, 0) AS revenue_per_day FROM totals"""

LIKE_FOR_LIKE_SALES_SQL = WITH_STAR + """
, months AS (SELECT CAST(m AS DATE) AS sale_month, CAST(m - INTERVAL 1 YEAR AS DATE) AS year_before
             FROM range(DATE '2026-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) AS r(m)),
sold AS (SELECT store_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
                sum(CAST(selling_price AS BIGINT) * quantity) AS amount FROM fact_sales GROUP BY ALL),
totals AS (
  SELECT s.region, m.sale_month, CAST(count(*) AS BIGINT) AS stores,
         CAST(COALESCE(sum(a.amount), 0) AS BIGINT) AS revenue,
         CAST(COALESCE(sum(b.amount), 0) AS BIGINT) AS revenue_year_before
  FROM stores s JOIN months m ON s.opened_on <= m.year_before
  LEFT JOIN sold a ON a.store_id = s.store_id AND a.month = m.sale_month
  LEFT JOIN sold b ON b.store_id = s.store_id AND b.month = m.year_before
  GROUP BY ALL)
SELECT *, CAST(revenue AS DOUBLE) / NULLIF(revenue_year_before, 0) - 1 AS growth FROM totals"""

DEAL_SALES_RECONCILIATION_SQL = WITH_STAR + f"""
, live AS (SELECT id, {_up("trim(name, ' ')")} AS k FROM silver_opp WHERE is_deleted = false AND name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY {_up("trim(name, ' ')")} ORDER BY last_modified_date DESC, id DESC) = 1),
booked AS (
  SELECT l.id, count(DISTINCT transaction_id) AS n, sum(CAST(selling_price AS BIGINT) * quantity) AS r,
         min(CAST(transaction_timestamp AT TIME ZONE 'UTC' AS DATE)) AS first_sale,
         max(CAST(transaction_timestamp AT TIME ZONE 'UTC' AS DATE)) AS last_sale
  FROM silver_tx t JOIN live l ON {_up("trim(t.opportunity_name, ' ')")} = l.k GROUP BY l.id)
SELECT o.id AS deal_id, o.name, o.amount, CAST(COALESCE(n, 0) AS BIGINT) AS transaction_count,
       CAST(COALESCE(r, 0) AS BIGINT) AS booked_revenue, first_sale, last_sale,
       CAST(COALESCE(r, 0) - o.amount AS DECIMAL(28,2)) AS difference
FROM silver_opp o LEFT JOIN booked b ON o.id = b.id WHERE o.is_won AND NOT o.is_deleted"""

DEAL_STAGE_DURATIONS_SQL = """
WITH versions AS (
  SELECT Id, LastModifiedDate AS t, StageName AS stage, bool_or(IsDeleted) OVER (PARTITION BY Id, LastModifiedDate) AS gone
  FROM opportunity_extracts WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id, LastModifiedDate ORDER BY extract_id DESC, StageName DESC) = 1),
lasting AS (SELECT * FROM versions QUALIFY NOT last_value(gone) OVER (
              PARTITION BY Id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
starts AS (SELECT * FROM lasting QUALIFY lag(stage) OVER (PARTITION BY Id ORDER BY t) IS DISTINCT FROM stage),
stays AS (SELECT stage AS stage_name, lead(stage) OVER w AS next_stage, epoch_us(lead(t) OVER w) - epoch_us(t) AS us
          FROM starts WINDOW w AS (PARTITION BY Id ORDER BY t))
SELECT stage_name, next_stage, CAST(count(*) AS BIGINT) AS stays, avg(us) / 86400000000 AS mean_days,
       median(us) / 86400000000 AS median_days
FROM stays GROUP BY ALL"""

_TYPICAL = """
, typical AS (SELECT product_id, median(gross_amount) AS typical_amount FROM silver_tx WHERE gross_amount > 0 GROUP BY ALL)"""

SUSPECT_SALE_LINES_SQL = WITH_STAR + _TYPICAL + """
SELECT t.transaction_id, t.product_id, t.store_id, t.transaction_timestamp, t.quantity, t.selling_price,
       t.gross_amount, typical_amount
FROM silver_tx t JOIN typical y ON t.product_id IS NOT DISTINCT FROM y.product_id
WHERE t.gross_amount > 100 * typical_amount"""

# Every fact row on its own: landed lines are numbered, then joined to each deal of their name.
REVENUE_BRIDGE_BY_MONTH_SQL = WITH_STAR + _TYPICAL + f"""
, numbered AS (
  SELECT *, row_number() OVER () AS line,
         row_number() OVER (PARTITION BY transaction_id, opportunity_name, product_id, store_id, quantity, selling_price,
                            discount_amount, transaction_timestamp, payment_mode, sales_channel) AS copy
  FROM pos_transactions WHERE transaction_id IS NOT NULL),
typed AS (
  SELECT line, copy, product_id, opportunity_name,
         CAST({_int_of('quantity')} AS BIGINT) * {_int_of('selling_price')} AS amount,
         CAST(date_trunc('month', {_sale_time('transaction_timestamp')} AT TIME ZONE 'UTC') AS DATE) AS sale_month
  FROM numbered),
matched AS (
  SELECT t.*, row_number() OVER (PARTITION BY line) AS match
  FROM typed t LEFT JOIN silver_opp o ON {_up("trim(t.opportunity_name, ' ')")} = {_up("trim(o.name, ' ')")}),
parts AS (
  SELECT sale_month, COALESCE(amount, 0) AS amount,
         CASE WHEN match > 1 THEN 'matched' WHEN copy > 1 THEN 'repeated'
              WHEN amount > 100 * typical_amount THEN 'suspect' ELSE 'net' END AS part
  FROM matched m LEFT JOIN typical y ON m.product_id IS NOT DISTINCT FROM y.product_id)
SELECT sale_month, CAST(sum(amount) AS BIGINT) AS reported_revenue,
       CAST(COALESCE(sum(amount) FILTER (WHERE part = 'matched'), 0) AS BIGINT) AS double_matched_revenue,
       CAST(COALESCE(sum(amount) FILTER (WHERE part = 'repeated'), 0) AS BIGINT) AS repeated_revenue,
       CAST(COALESCE(sum(amount) FILTER (WHERE part = 'suspect'), 0) AS BIGINT) AS suspect_revenue,
       CAST(COALESCE(sum(amount) FILTER (WHERE part = 'net'), 0) AS BIGINT) AS net_revenue
FROM parts GROUP BY ALL"""
