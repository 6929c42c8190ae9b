WITH b AS (SELECT * FROM applications a LEFT JOIN loan_outcomes o ON a.application_id = o.id)
SELECT 'rule_97' AS rule, rule_97 AS value, count(id) AS applications, count(issued_date) AS issued_dates,
  avg(main_debt) AS main_debt, avg(ext_score) AS ext_score, avg(is_issued) AS is_issued, avg(fpd_30) AS fpd_30,
  avg(surplus_60) AS surplus_60, avg(ltv_60) AS ltv_60, avg(dpd_20_75) AS dpd_20_75
FROM b WHERE loan_serial_number IS DISTINCT FROM 0 AND rule_97 IS NOT NULL GROUP BY 1, 2
