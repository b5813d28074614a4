SELECT open_date, doc_id, sum(opens)::BIGINT AS opens,
       if(count(*) = 2, 'updated', any_value(alone)) AS outcome
FROM (SELECT *, 'kept' AS alone FROM archived_daily_opens
      UNION ALL SELECT *, 'inserted' FROM logged_daily_opens)
GROUP BY open_date, doc_id
