SELECT query_key, count(*) AS searches, count(*) FILTER (failed) AS found_nothing,
       count(*) FILTER (failed AND NOT went_on) AS gave_up, max(ts) FILTER (failed) AS last_failed_at
FROM (SELECT *, EXISTS (FROM opened o WHERE o.session_id = s.session_id AND o.seq > s.seq) AS went_on
      FROM keyed s)
GROUP BY ALL
HAVING found_nothing > 0
