-- Every landed stock count, with what its two texts read as.
SELECT *,
       if(regexp_full_match(stock_qty, ' *[+-]?[0-9]{1,18} *'), try_cast(stock_qty AS BIGINT), NULL) AS units,
       if(regexp_full_match(restock_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(restock_date, ' ') >= '0001',
          try_cast(restock_date AS DATE), NULL) AS restocked
FROM raw_inventory
