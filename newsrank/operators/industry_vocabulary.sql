-- Sorted distinct values of the three industry columns.
SELECT DISTINCT value FROM (
  SELECT industry_division AS value FROM companies UNION ALL
  SELECT industry_group FROM companies UNION ALL
  SELECT industry_class FROM companies
) WHERE value IS NOT NULL ORDER BY value
