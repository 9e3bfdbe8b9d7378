WITH saved AS (
    SELECT group_name, topic, partition_id, committed_at, max(next_offset) AS next_offset
    FROM offset_commits GROUP BY ALL
), compared AS (
    SELECT *, next_offset - (SELECT max(until_offset) FROM fetch_ranges f
                             WHERE f.group_name = s.group_name AND f.topic = s.topic
                               AND f.partition_id = s.partition_id AND f.from_offset < f.until_offset
                               AND f.fetched_at <= s.committed_at) AS ahead
    FROM saved s
), committers AS (
    SELECT group_name, topic, partition_id, count(*) AS commits, count(*) FILTER (ahead IS NULL) AS unbacked,
           count(*) FILTER (ahead > 0) AS too_far, max(ahead) AS lost, max(-ahead) AS reread,
           first(next_offset ORDER BY committed_at DESC) AS last_commit
    FROM compared GROUP BY ALL
), fetchers AS (
    SELECT group_name, topic, partition_id, min(from_offset) AS read_from, max(until_offset) AS read_until
    FROM fetch_ranges WHERE from_offset < until_offset GROUP BY ALL
)
SELECT group_name, topic, partition_id, coalesce(commits, 0) AS commits, coalesce(unbacked, 0) AS unbacked_commits,
       coalesce(too_far, 0) AS commits_ahead, greatest(lost, 0) AS max_offsets_lost,
       greatest(reread, 0) AS max_offsets_reread,
       greatest(read_until - coalesce(last_commit, read_from), 0) AS uncommitted_offsets
FROM committers FULL JOIN fetchers USING (group_name, topic, partition_id)
