-- uses: stage_charges
-- One row per partner key (NULL included) with display name and partner type.
SELECT CAST(('0x' || substr(md5(party_key), 1, 15)) AS BIGINT) AS party_id,
       party_key,
       array_to_string(list_transform(
           regexp_extract_all(lower(replace(party_key, '_', ' ')), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
           lambda w: upper(w[1]) || w[2:]), '') AS party_name,
       CASE WHEN party_key LIKE '%re' THEN 'Reinsurer'
            WHEN party_key LIKE '%digital' THEN 'digital_partner'
            WHEN party_key LIKE '%land' THEN 'property_partner'
            ELSE 'partner' END AS party_type
FROM (SELECT DISTINCT charged_party AS party_key FROM stage_charges) AS k
