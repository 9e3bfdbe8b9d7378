SELECT event_id, CASE WHEN status = 'ok' THEN number END AS k, status
FROM (SELECT event_id, CASE WHEN json_valid(props) THEN props END AS doc, TRY_CAST(doc ->> 'k' AS BIGINT) AS number,
             CASE WHEN props IS NULL OR regexp_full_match(props, '[ \t\r\n]*') THEN 'empty'
                  WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                  WHEN json_type(doc, '$.k') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'malformed'
                  WHEN (doc ->> 'k') IS NOT NULL AND number IS NULL THEN 'malformed'
                  ELSE 'ok' END AS status
      FROM events)
