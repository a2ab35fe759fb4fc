-- The four verdicts of each anomaly reply (last line per key) and the detections counted.
WITH lines AS (
  SELECT reply_id,
         list_filter(list_transform(string_split(COALESCE(text, ''), chr(10)),
                                    lambda l: regexp_replace(l, '^\s+|\s+$', '', 'g')),
                     lambda l: instr(l, ':') > 0) AS kv
  FROM model_replies WHERE kind = 'anomaly'),
pairs AS (
  SELECT reply_id,
         list_transform(kv, lambda l: {'k': replace(lower(regexp_replace(split_part(l, ':', 1), '^\s+|\s+$', '', 'g')), ' ', '_'),
                                  'v': regexp_replace(substr(l, instr(l, ':') + 1), '^\s+|\s+$', '', 'g')}) AS p
  FROM lines)
SELECT reply_id,
       COALESCE(list_extract(list_transform(list_filter(p, lambda x: x.k = 'queda_semanal'), lambda x: x.v), -1), 'NÃO DETECTADA') AS queda_semanal,
       COALESCE(list_extract(list_transform(list_filter(p, lambda x: x.k = 'pico_promocional'), lambda x: x.v), -1), 'NÃO DETECTADA') AS pico_promocional,
       COALESCE(list_extract(list_transform(list_filter(p, lambda x: x.k = 'crescimento_linear'), lambda x: x.v), -1), 'NÃO DETECTADA') AS crescimento_linear,
       COALESCE(list_extract(list_transform(list_filter(p, lambda x: x.k = 'sazonalidade'), lambda x: x.v), -1), 'NÃO DETECTADA') AS sazonalidade,
       CAST(len(list_filter(p, lambda x: x.k IN ('queda_semanal', 'pico_promocional', 'crescimento_linear', 'sazonalidade')
                                    AND NOT contains(upper(x.v), 'NÃO DETECTADA'))) AS INTEGER) AS anomalies_found
FROM pairs
