SELECT coalesce(manager, '0') AS manager, seller_article,
       avg(coalesce(cost, 0) - 150) AS purchase_price, avg(150 + coalesce(marking_fee, 0)) AS package_full
FROM oz_unit_costs GROUP BY 1, 2
