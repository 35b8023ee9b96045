"""Reference DuckDB SQL over the raw tables for the only model with an exact expected result."""

from tillhouse.models.expected_sql import DATED_STORE_SALES

DISCOUNT_RESPONSE = f"""
SELECT category, count(*) AS line_count,
       if(var_pop(x) < 1e-12, NULL, covar_pop(x, y) / var_pop(x)) AS slope,
       avg(y) - slope * avg(x) AS intercept
FROM (SELECT ifnull(i_category, 'General') AS category, ln(quantity) AS y,
             1 - paid / (quantity * ss_list_price::DOUBLE) AS x
      FROM {DATED_STORE_SALES} JOIN item ON i_item_sk = ss_item_sk
      WHERE paid > 0 AND ss_list_price > 0)
GROUP BY category"""
