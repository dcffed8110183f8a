-- Every zip spelling with its canonical five-digit prefix and row counts per table.
WITH z AS (
  SELECT CASE WHEN customer_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_zip_code_prefix END AS raw_zip, 'customers' AS src FROM raw_customers
  UNION ALL
  SELECT CASE WHEN seller_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seller_zip_code_prefix END AS raw_zip, 'sellers' AS src FROM raw_sellers
  UNION ALL
  SELECT CASE WHEN geolocation_zip_code_prefix IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE geolocation_zip_code_prefix END AS raw_zip, 'geolocation' AS src FROM raw_geolocation
)
SELECT raw_zip,
  CASE WHEN regexp_full_match(trim(raw_zip, ' '), '[0-9]{1,5}') THEN lpad(trim(raw_zip, ' '), 5, '0') END AS zip5,
  count(*) FILTER (WHERE src = 'customers') AS customers,
  count(*) FILTER (WHERE src = 'sellers') AS sellers,
  count(*) FILTER (WHERE src = 'geolocation') AS geolocation
FROM z WHERE raw_zip IS NOT NULL GROUP BY raw_zip
