-- Holds as long as no payload has a bare line break inside a JSON string, which the dump would mend.
SELECT topic, count(*) AS lines, count(*) FILTER (status = 'ok') AS usable_lines,
       count(*) FILTER (status <> 'ok') AS rejected_lines, count(DISTINCT uid) FILTER (status = 'ok') AS distinct_uids,
       min(message) FILTER (status = 'ok') AS min_message, max(message) FILTER (status = 'ok') AS max_message
FROM (SELECT DISTINCT * FROM judged) WHERE status <> 'empty' GROUP BY topic
