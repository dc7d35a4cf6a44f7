SELECT CAST(row_number() OVER (ORDER BY ratio DESC, goods_code) AS INTEGER) AS rank, goods_code, ratio
FROM (SELECT goods_code,
             CAST(coalesce(sum(line_amount), 0) AS DOUBLE) / CAST(coalesce(sum(unit_price), 0) AS DOUBLE) AS ratio
      FROM enriched_by_code GROUP BY goods_code HAVING coalesce(sum(unit_price), 0) <> 0
      ORDER BY ratio DESC, goods_code LIMIT 10)
ORDER BY rank
