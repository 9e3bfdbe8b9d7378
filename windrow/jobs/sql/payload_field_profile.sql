SELECT topic, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (SELECT topic, arrived_at, unnest(json_keys(raw)) AS field_name, unnest(json_type(raw, '$.*')) AS kind
      FROM usable_once)
GROUP BY ALL
