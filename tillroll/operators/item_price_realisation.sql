SELECT goods_code, sales, unit_price_sum,
       CASE WHEN unit_price_sum <> 0 THEN CAST(sales AS DOUBLE) / CAST(unit_price_sum AS DOUBLE) END AS ratio
FROM (SELECT goods_code, coalesce(sum(line_amount), 0) AS sales, coalesce(sum(unit_price), 0) AS unit_price_sum
      FROM enriched_by_code GROUP BY goods_code)
