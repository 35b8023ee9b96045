"""DuckDB queries that compute the expected output of each SCD type from the full change feed."""

from tillhouse.models.expected_sql import DATED_STORE_SALES

CHANGES = """(
    SELECT DISTINCT *, make_timestamp(epoch_us(updated_at))::DATE AS day
    FROM customer_updates WHERE customer_id NOTNULL AND updated_at NOTNULL)"""

LAST_CHANGE = f"""(
    SELECT DISTINCT ON (customer_id) * FROM {CHANGES} ORDER BY updated_at DESC, update_id DESC)"""

_DAILY = f"""(
    SELECT DISTINCT ON (customer_id, day) * FROM {CHANGES}
    ORDER BY updated_at DESC, update_id DESC)"""

_VERSIONS = f"""(
    SELECT customer_id, customer_name, city, loyalty_tier, day AS valid_from,
           lead(day, 1, DATE '9999-12-31') OVER past AS valid_to,
           lead(day) OVER past ISNULL AS is_current, (row_number() OVER past)::INT AS number
    FROM (FROM {_DAILY} WINDOW days AS (PARTITION BY customer_id ORDER BY day)
          QUALIFY row_number() OVER days = 1
               OR city IS DISTINCT FROM lag(city) OVER days
               OR loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER days)
    WINDOW past AS (PARTITION BY customer_id ORDER BY day))"""

SCD0_RETAIN = f"""
SELECT c_customer_sk AS customer_id, ca_city AS city, ca_state AS state, c_email_address AS email,
       NULL::TIMESTAMPTZ AS added_at
FROM customer_master
UNION ALL
(SELECT DISTINCT ON (customer_id) customer_id, city, state, email, updated_at
 FROM {CHANGES} ANTI JOIN customer_master ON c_customer_sk = customer_id
 ORDER BY updated_at, update_id)"""

SCD1_OVERWRITE = f"""
SELECT c_customer_sk AS customer_id, c_customer_id AS customer_code,
       if(update_id ISNULL, ca_city, u.city) AS city, loyalty_tier, updated_at
FROM customer_master LEFT JOIN {LAST_CHANGE} u ON u.customer_id = c_customer_sk"""

SCD1_MERGE = f"""
SELECT ifnull(c_customer_sk, u.customer_id) AS customer_id,
       if(c_customer_sk ISNULL, u.customer_name, trim(concat(c_first_name, ' ', c_last_name), ' '))
           AS customer_name,
       phone, if(update_id ISNULL, c_email_address, u.email) AS email,
       if(update_id ISNULL, NULL, TIMESTAMPTZ '2025-04-01 00:00:00+00') AS updated_at
FROM customer_master FULL JOIN {LAST_CHANGE} u ON u.customer_id = c_customer_sk"""

SCD2_APPLY = f"""
SELECT concat('SK_', customer_id, '_', valid_from) AS surrogate_key, * EXCLUDE (number)
FROM {_VERSIONS}"""

SCD2_CURRENT = f"""
SELECT customer_id, customer_name, city, loyalty_tier, valid_from, number AS version_number
FROM {_VERSIONS} WHERE is_current"""

SCD2_POINT_IN_TIME = f"""
SELECT * EXCLUDE (number, is_current) FROM {_VERSIONS}
WHERE DATE '2023-06-15' BETWEEN valid_from AND valid_to - 1"""

SCD2_AS_OF_JOIN = f"""
SELECT order_id, ss_item_sk AS item_id, customer_id, d_date AS order_date,
       paid::DOUBLE AS net_revenue, customer_name, city AS historical_city,
       loyalty_tier AS historical_tier
FROM {DATED_STORE_SALES}
ASOF JOIN {_VERSIONS} ON customer_id = ss_customer_sk AND d_date >= valid_from"""

SCD3_SHIFT = f"""
WITH versions AS {_VERSIONS}
SELECT v.customer_id, origin.customer_name, v.city AS current_city, prior.city AS previous_city,
       v.loyalty_tier AS current_tier, prior.loyalty_tier AS previous_tier,
       v.valid_from AS effective_date
FROM versions v
JOIN versions origin ON origin.customer_id = v.customer_id AND origin.number = 1
LEFT JOIN versions prior ON prior.customer_id = v.customer_id AND prior.number = v.number - 1
WHERE v.is_current"""

SCD4_SPLIT = f"""
SELECT 'dim_customers_history' AS table_name, customer_id, customer_name, city, loyalty_tier,
       valid_from, if(is_current, NULL, valid_to - 1) AS valid_to
FROM {_VERSIONS}
UNION ALL
SELECT 'dim_customers', customer_id, customer_name, city, loyalty_tier, day, NULL
FROM {LAST_CHANGE}"""

SCD6_HYBRID = f"""
WITH versions AS {_VERSIONS}
SELECT v.customer_id, v.city, v.loyalty_tier, prior.city AS previous_city,
       prior.loyalty_tier AS previous_tier, today.city AS current_city,
       today.loyalty_tier AS current_tier, v.valid_from, v.valid_to, v.is_current
FROM versions v
JOIN versions today ON today.customer_id = v.customer_id AND today.is_current
LEFT JOIN versions prior ON prior.customer_id = v.customer_id AND prior.number = v.number - 1"""

SCD2_SNAPSHOT_CHECK = f"""
WITH master AS (
    SELECT c_customer_sk AS customer_id, ca_city AS city, ca_state AS state,
           cd_credit_rating AS credit_rating
    FROM customer_master LEFT JOIN customer_demographics ON cd_demo_sk = c_current_cdemo_sk),
changed AS (SELECT customer_id, city, state, credit_rating FROM {LAST_CHANGE} EXCEPT FROM master)
SELECT *, valid_from AS updated_at FROM (
    SELECT *, TIMESTAMPTZ '2021-01-01 00:00:00+00' AS valid_from,
           if(customer_id IN (SELECT customer_id FROM changed),
              TIMESTAMPTZ '2025-04-01 00:00:00+00', NULL) AS valid_to
    FROM master
    UNION ALL
    SELECT *, TIMESTAMPTZ '2025-04-01 00:00:00+00', NULL FROM changed)"""

REVENUE_BY_HISTORICAL_CITY = f"""
WITH placed AS (
    SELECT d_year AS sales_year, paid, ifnull(past.city, 'Unknown City') AS past_city,
           ifnull(today.city, 'Unknown City') AS present_city
    FROM {DATED_STORE_SALES}
    ASOF JOIN {_DAILY} past ON past.customer_id = ss_customer_sk AND d_date >= past.day
    JOIN {LAST_CHANGE} today ON today.customer_id = ss_customer_sk)
SELECT sales_year, city, ifnull(past, 0)::DOUBLE AS historical_revenue,
       ifnull(present, 0)::DOUBLE AS current_revenue
FROM (SELECT sales_year, past_city AS city, sum(paid) AS past FROM placed GROUP BY ALL)
FULL JOIN (SELECT sales_year, present_city AS city, sum(paid) AS present FROM placed GROUP BY ALL)
USING (sales_year, city)"""

CUSTOMER_HISTORY_ETL = f"""
WITH tiers AS (SELECT * REPLACE (ifnull(loyalty_tier, 'Unknown') AS loyalty_tier) FROM {_VERSIONS}),
sales AS (
    SELECT order_id, paid, d_date, date_trunc('month', d_date)::DATE AS month_start,
           ifnull(ss_customer_sk, 0) AS buyer
    FROM {DATED_STORE_SALES}),
held AS (
    SELECT month_start, t.loyalty_tier, count(*) AS members,
           count(*) FILTER (past.customer_id ISNULL) AS new_members,
           count(*) FILTER (past.loyalty_tier != t.loyalty_tier) AS moved_in,
           count(*) FILTER (today.loyalty_tier = t.loyalty_tier) AS still_current
    FROM (SELECT DISTINCT month_start FROM sales)
    JOIN tiers t ON t.valid_from <= last_day(month_start) AND last_day(month_start) < t.valid_to
    JOIN tiers today ON today.customer_id = t.customer_id AND today.is_current
    LEFT JOIN tiers past ON past.customer_id = t.customer_id
                        AND past.valid_from < month_start AND month_start <= past.valid_to
    GROUP BY ALL),
bought AS (
    SELECT month_start, loyalty_tier, count(DISTINCT order_id) AS orders, sum(paid) AS paid
    FROM sales ASOF JOIN tiers ON customer_id = buyer AND d_date >= valid_from GROUP BY ALL)
SELECT month_start, loyalty_tier, ifnull(members, 0) AS members,
       ifnull(new_members, 0) AS new_members, ifnull(moved_in, 0) AS moved_in,
       ifnull(still_current, 0) AS still_current, ifnull(orders, 0) AS total_orders,
       ifnull(paid, 0)::DOUBLE AS total_revenue
FROM held FULL JOIN bought USING (month_start, loyalty_tier)"""
