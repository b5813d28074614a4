WITH counts AS (SELECT query_key, count(*) AS searches FROM keyed GROUP BY ALL)
SELECT typed.query_key, meant.query_key AS meant_key, typed.searches, meant.searches AS meant_searches
FROM counts typed
JOIN counts meant ON meant.query_key = translate(
    typed.query_key, 'qwertyuiop[]asdfghjkl;''zxcvbnm,.`', 'йцукенгшщзхъфывапролджэячсмитьбюё')
WHERE regexp_matches(typed.query_key, '[a-z]')
  AND NOT regexp_matches(typed.query_key, '[\x{0400}-\x{04FF}]')
