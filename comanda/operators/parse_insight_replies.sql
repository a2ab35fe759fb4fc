-- Summary, lists and bullets of each insight reply, tolerating code fences and broken JSON.
WITH t AS (
  SELECT reply_id, store_id, regexp_replace(text, '^\s+|\s+$', '', 'g') AS t0 FROM model_replies WHERE kind = 'insight'),
f AS (
  SELECT reply_id, store_id,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(t0, '^```json', ''), '^```', ''), '```$', ''),
                        '^\s+|\s+$', '', 'g') AS clean
  FROM t),
j AS (
  SELECT *, COALESCE(CASE WHEN json_valid(clean) THEN json_type(clean) = 'OBJECT' ELSE false END, false) AS parsed FROM f)
SELECT reply_id, store_id, parsed,
       CASE WHEN parsed THEN json_extract_string(clean, '$.summary')
            WHEN length(clean) <= 200 THEN clean
            ELSE left(clean, 200) || '...' END AS summary,
       CASE WHEN parsed THEN COALESCE(CAST(json_extract_string(clean, '$.improvements[*]') AS VARCHAR[]), []::VARCHAR[]) ELSE []::VARCHAR[] END AS improvements,
       CASE WHEN parsed THEN COALESCE(CAST(json_extract_string(clean, '$.attention_points[*]') AS VARCHAR[]), []::VARCHAR[]) ELSE []::VARCHAR[] END AS attention_points,
       CASE WHEN parsed THEN COALESCE(CAST(json_extract_string(clean, '$.recommendations[*]') AS VARCHAR[]), []::VARCHAR[]) ELSE []::VARCHAR[] END AS recommendations,
       COALESCE(list_filter(list_transform(string_split(clean, chr(10)),
                                           lambda l: regexp_replace(regexp_replace(l, '^\s+|\s+$', '', 'g'), '^[-•0-9. ]+', '')),
                            lambda l: l <> ''), []::VARCHAR[]) AS bullets
FROM j
