SELECT file_id, session_seq, seq, bool_or(closes) AS terminated,
       count(*) FILTER (in_card AND line ^@ 'QS') AS lost_quick,
       count(*) FILTER (in_card AND line ^@ 'CARD_SEARCH_START') AS lost_cards,
       count(*) FILTER (in_card AND line ^@ 'DOC_OPEN') AS lost_opens
FROM line_roles
WHERE in_card OR begins = 'card'
GROUP BY ALL
HAVING NOT terminated OR lost_quick + lost_cards + lost_opens > 0
