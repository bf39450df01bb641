-- uses: stage_contracts
-- One row per product group (NULL included) with display name and category.
SELECT CAST(('0x' || substr(md5(product_group_key), 1, 15)) AS BIGINT) AS product_group_id,
       product_group_key,
       array_to_string(list_transform(
           regexp_extract_all(lower(product_group_key), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
           lambda w: upper(w[1]) || w[2:]), '') AS product_group_name,
       CASE WHEN product_group_key IN ('dog', 'cat') THEN 'pets'
            WHEN product_group_key IN ('dental') THEN 'health'
            WHEN product_group_key IN ('car', 'vehicle') THEN 'property'
            WHEN product_group_key IN ('liability', 'legal') THEN 'liability'
            ELSE 'others' END AS product_category
FROM (SELECT DISTINCT product_group AS product_group_key FROM stage_contracts) AS k
