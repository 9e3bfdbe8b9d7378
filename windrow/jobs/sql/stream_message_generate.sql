SELECT plan_id, count(*) AS messages, count(DISTINCT message) AS distinct_messages,
       max(message) AS max_message, count(DISTINCT uid) AS distinct_uids
FROM planned GROUP BY plan_id
