WITH lengths AS (
    SELECT plan_id, topic, greatest(end_exclusive, 1) - 1 AS total
    FROM producer_plans WHERE coalesce(pool_size, 100) >= 1
), lines AS (
    SELECT plan_id, topic, 'milestone' AS kind, unnest(range(10000, total + 1, 10000)) AS messages_pushed FROM lengths
    UNION ALL
    SELECT plan_id, topic, 'total', total FROM lengths
)
SELECT *, 'Messages pushed: ' || messages_pushed AS progress_line, messages_pushed AS readable_messages FROM lines
