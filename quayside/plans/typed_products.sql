-- One row per product_id (the greatest row as text) with whole-number counts and a volume.
WITH n AS (SELECT CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS product_id, CASE WHEN product_category_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_category_name END AS product_category_name, CASE WHEN product_name_lenght IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_name_lenght END AS product_name_lenght, CASE WHEN product_description_lenght IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_description_lenght END AS product_description_lenght, CASE WHEN product_photos_qty IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_photos_qty END AS product_photos_qty, CASE WHEN product_weight_g IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_weight_g END AS product_weight_g, CASE WHEN product_length_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_length_cm END AS product_length_cm, CASE WHEN product_height_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_height_cm END AS product_height_cm, CASE WHEN product_width_cm IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_width_cm END AS product_width_cm FROM raw_products),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_id DESC NULLS LAST, product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST) AS rn
  FROM n WHERE product_id IS NOT NULL),
t AS (SELECT product_id, product_category_name,
  CASE WHEN regexp_full_match(trim(product_name_lenght), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(product_name_lenght), '^([0-9]+)', 1) AS INTEGER) END AS product_name_lenght,
  CASE WHEN regexp_full_match(trim(product_description_lenght), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(product_description_lenght), '^([0-9]+)', 1) AS INTEGER) END AS product_description_lenght,
  CASE WHEN regexp_full_match(trim(product_photos_qty), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(product_photos_qty), '^([0-9]+)', 1) AS INTEGER) END AS product_photos_qty,
  CASE WHEN regexp_full_match(trim(product_weight_g), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(product_weight_g), '^([0-9]+)', 1) AS INTEGER) END AS product_weight_g,
  CASE WHEN regexp_full_match(trim(product_length_cm), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(product_length_cm), '^([0-9]+)', 1) AS INTEGER) END AS product_length_cm,
  CASE WHEN regexp_full_match(trim(product_height_cm), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(product_height_cm), '^([0-9]+)', 1) AS INTEGER) END AS product_height_cm,
  CASE WHEN regexp_full_match(trim(product_width_cm), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim(product_width_cm), '^([0-9]+)', 1) AS INTEGER) END AS product_width_cm
  FROM r WHERE rn = 1)
SELECT *, CAST(product_length_cm AS BIGINT) * product_height_cm * product_width_cm AS volume_cm3 FROM t
