-- One row per client: first row by the name and description columns, with the
-- name lower-cased and legal-form words (sa, ltd, ltda after a whitespace
-- character, at the end of a word) removed. The replace runs twice because a
-- match consumes the character after the word, which may start the next one.
SELECT client_id, client_name,
       regexp_replace(regexp_replace(lower(client_name),
           '[\pZ\t\n\x0B\f\r\x{85}](?:ltda|ltd|sa)([^\pL\pN_]|$)', '\1', 'g'),
           '[\pZ\t\n\x0B\f\r\x{85}](?:ltda|ltd|sa)([^\pL\pN_]|$)', '\1', 'g') AS match_name,
       subsector, industry_division, industry_group, industry_class
FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id
            ORDER BY client_name ASC NULLS FIRST, subsector ASC NULLS FIRST,
                     industry_division ASC NULLS FIRST, industry_group ASC NULLS FIRST,
                     industry_class ASC NULLS FIRST) AS rn
  FROM companies WHERE client_id IS NOT NULL
) WHERE rn = 1
