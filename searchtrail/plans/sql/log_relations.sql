-- The raw logs, read line by line.
logged_sessions AS (
    WITH decoded AS (
        SELECT file_id, folder, landed_at, array_to_string([
            CASE WHEN code < 128 THEN chr(code)
                 WHEN code >= 192 THEN chr(code - 192 + unicode('А'))
                 -- The Windows-1251 characters from 0x80 to 0xBF.
                 ELSE ('ЂЃ‚ѓ„…†‡€‰Љ‹ЊЌЋЏђ‘’“”•–—' || chr(65533) || '™љ›њќћџ' || chr(160)
                       || 'ЎўЈ¤Ґ¦§Ё©Є«¬' || chr(173) || '®Ї°±Ііґµ¶·ё№є»јЅѕї')[code - 127] END
            FOR code IN [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(raw_bytes), '..')]
        ], '') AS content
        FROM log_files
    ), pieces AS (
        SELECT file_id, folder, landed_at, unnest(parts) AS text, generate_subscripts(parts, 1) AS n
        FROM (SELECT *, string_split(content, 'SESSION_START') AS parts FROM decoded)
    )
    SELECT file_id, folder, landed_at, text,
           (row_number() OVER (PARTITION BY file_id ORDER BY n))::INT AS session_seq
    FROM pieces
    WHERE regexp_matches(text, '[^\x00-\x20]')
),
logged_lines AS (
    WITH raw AS (
        SELECT file_id, session_seq, generate_subscripts(parts, 1) AS n,
               regexp_replace(unnest(parts), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM logged_sessions)
    )
    SELECT file_id, session_seq, line, regexp_split_to_array(line, '[\s\v]+') AS tokens,
           (row_number() OVER (PARTITION BY file_id, session_seq ORDER BY n))::INT AS line_no
    FROM raw
    WHERE line <> ''
),
line_roles AS (
    WITH inside AS (
        SELECT *, coalesce(last_value(
            CASE WHEN line ^@ 'CARD_SEARCH_START' THEN true
                 WHEN line ^@ 'CARD_SEARCH_END' THEN false END IGNORE NULLS
        ) OVER (PARTITION BY file_id, session_seq ORDER BY line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS in_card
        FROM logged_lines
    ), marked AS (
        SELECT *, in_card AND line ^@ 'CARD_SEARCH_END' AS closes,
               CASE WHEN in_card THEN NULL
                    WHEN line ^@ 'QS' THEN 'quick'
                    WHEN line ^@ 'CARD_SEARCH_START' THEN 'card'
                    WHEN line ^@ 'DOC_OPEN' THEN 'open' END AS begins
        FROM inside
    )
    SELECT *, (count(begins) OVER log_order)::INT AS seq,
           coalesce(lag(closes OR begins = 'quick') OVER log_order, false)
               AND NOT regexp_matches(line, '^(QS|CARD|DOC|SESSION)') AS is_result,
           begins IS NOT NULL OR in_card OR is_result AS in_block
    FROM marked
    WINDOW log_order AS (PARTITION BY file_id, session_seq ORDER BY line_no)
),
logged_blocks AS (
    SELECT file_id, session_seq, seq, max(begins) AS kind, min(line_no) AS line_no,
           arg_min(line, line_no) AS line, arg_min(tokens, line_no) AS tokens,
           string_agg(line, chr(10) ORDER BY line_no) AS block,
           any_value(tokens) FILTER (is_result) AS answer, bool_or(closes) AS terminated
    FROM line_roles
    WHERE in_block
    GROUP BY ALL
),
logged_events AS (
    WITH texts AS (
        SELECT *,
               CASE kind WHEN 'quick' THEN regexp_matches(line, '(?s)\{.*\}')
                         WHEN 'open' THEN len(tokens) >= 3 ELSE true END AS complete,
               CASE kind WHEN 'start' THEN line
                         WHEN 'quick' THEN regexp_replace(
                             split_part(line, '{', 1)[3:], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                         WHEN 'card' THEN coalesce(tokens[2], '')
                         ELSE if(len(tokens) > 3, tokens[2], '') END AS time_text
        FROM (FROM logged_blocks UNION ALL BY NAME
              SELECT file_id, session_seq, line_no, line, 0 AS seq, 'start' AS kind
              FROM logged_lines WHERE line_no = 1)
    ), forms AS (
        SELECT *,
               regexp_extract(time_text, '^()(\d\d?)\.(\d\d)\.(\d{4})_(\d\d):(\d\d):(\d\d)()$',
                              ['wd', 'd', 'm', 'y', 'hh', 'mm', 'ss', 'zone']) AS dotted,
               regexp_extract(time_text,
                   '^(\w{3}),_(\d\d?)_([A-Z][a-z]{2})_(\d{4})_(\d\d):(\d\d):(\d\d)_[+-](\d\d[0-5]\d)$',
                   ['wd', 'd', 'm', 'y', 'hh', 'mm', 'ss', 'zone']) AS english,
               CASE WHEN kind IN ('quick', 'card') THEN if(dotted['d'] <> '', dotted, english)
                    WHEN len(dotted['d']) = 2 THEN dotted END AS f
        FROM texts
    ), days AS (
        SELECT *, try_strptime(f.y || '-' || f.m, ['%Y-%m', '%Y-%b'])::DATE AS month_start,
               CASE WHEN f.y <> '0000' AND try_cast(f.d AS INT) BETWEEN 1 AND 31
                    THEN least(month_start + (try_cast(f.d AS INT) - 1), last_day(month_start))
               END AS calendar_day
        FROM forms
    ), timed AS (
        SELECT * EXCLUDE (dotted, english, f, month_start, calendar_day),
               CASE WHEN f.wd IN ('', strftime(calendar_day, '%a')) AND f.zone <= '1800'
                     AND f.mm < '60' AND f.ss < '60' AND f.hh || f.mm || f.ss <= '240000'
                    THEN calendar_day + try_cast(concat_ws(':', f.hh, f.mm, f.ss) AS INTERVAL)
               END AS ts
        FROM days
    )
    SELECT *, ts IS NULL AND time_text <> '' AS bad_time,
           max(ts) FILTER (kind = 'start') OVER (PARTITION BY file_id, session_seq) AS start_ts
    FROM timed
),
logged_searches AS (
    SELECT *, coalesce(answer[1], 'NO_ID') AS search_id, coalesce(answer[2:], []) AS result_docs
    FROM logged_events
    WHERE kind IN ('quick', 'card') AND complete
),
logged_params AS (
    SELECT file_id, session_seq, seq, line_no, tokens[1] AS field,
           regexp_replace(line, '^[^\s\v]+[\s\v]+', '') AS value
    FROM line_roles
    WHERE in_card AND line ^@ '$' AND len(tokens) > 1
),
logged_opens AS (
    SELECT file_id, session_seq, seq, start_ts, len(tokens) = 3 AS ts_imputed,
           if(ts_imputed, start_ts, e.ts) AS ts,
           tokens[if(ts_imputed, 2, 3)] AS search_id, tokens[if(ts_imputed, 3, 4)] AS doc_id
    FROM logged_events e
    WHERE kind = 'open' AND complete AND NOT bad_time
),
logged_errors AS (
    FROM (
        SELECT file_id, session_seq, line_no, line, unnest([
            if(kind = 'start' AND bad_time, 'Session_DateParseError', NULL),
            if(kind = 'quick' AND NOT complete, 'QuickSearch_UnexpectedEOF', NULL),
            if(kind = 'quick' AND complete AND bad_time, 'QuickSearch_DateParseError', NULL),
            if(kind = 'quick' AND complete AND answer IS NULL, 'QuickSearch_MissingResults', NULL),
            if(kind = 'card' AND bad_time, 'CardSearch_DateParseError', NULL),
            if(kind = 'open' AND bad_time, 'DocOpen_DateParseError', NULL),
            if(kind = 'open' AND NOT complete, 'DocOpen_UnknownFormat', NULL)
        ]) AS code, kind = 'open' OR NOT complete AS dropped
        FROM logged_events
    )
    WHERE code IS NOT NULL
),
logged_error_counts AS (
    SELECT known.code, (SELECT count(*) FROM logged_errors e WHERE known.code IN (e.code, 'total')) AS errors
    FROM unnest([
        'Session_DateParseError', 'QuickSearch_DateParseError', 'QuickSearch_MissingResults',
        'QuickSearch_UnexpectedEOF', 'CardSearch_DateParseError', 'CardSearch_UnexpectedEOF',
        'DocOpen_DateParseError', 'DocOpen_UnknownFormat', 'total'
    ]) known(code)
),
logged_card_matches AS (
    SELECT field, variant, count(DISTINCT (file_id, session_seq, seq)) AS searches
    FROM logged_params
    JOIN (VALUES ('latin', 'ACC_45616'), ('cyrillic', 'АСС_45616')) v(variant, spelling)
      ON contains(value, spelling)
    WHERE field IN ('$0', '$134')
    GROUP BY ALL
),
logged_daily_opens AS (
    SELECT o.ts::DATE AS open_date, doc_id, count(*) AS opens
    FROM logged_opens o JOIN logged_searches s USING (file_id, session_seq, search_id)
    WHERE s.kind = 'quick'
    GROUP BY ALL
)
