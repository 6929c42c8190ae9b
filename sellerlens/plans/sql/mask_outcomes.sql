SELECT * REPLACE (
  CASE WHEN status IN ('LoanIssued', 'LoanReturned') THEN fpd_30 END AS fpd_30,
  CASE WHEN status IN ('LoanIssued', 'LoanReturned') THEN surplus_60 END AS surplus_60,
  CASE WHEN status IN ('LoanIssued', 'LoanReturned') THEN ltv_60 END AS ltv_60,
  CASE WHEN status IN ('LoanIssued', 'LoanReturned') THEN dpd_20_75 END AS dpd_20_75,
  CASE WHEN status IN ('LoanIssued', 'LoanReturned') THEN 1 ELSE 0 END AS is_issued)
FROM loan_outcomes
