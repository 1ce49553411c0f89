"""Reference DuckDB SQL for the change feed queries."""

_OPERATIONS = """
WITH commits AS (
    SELECT DISTINCT ON (seq) * FROM firehose_messages WHERE kind = 'commit' AND len(blocks) > 0),
first_blocks AS (
    SELECT seq, block.cid, block.record
    FROM (SELECT seq, unnest(blocks) AS block, generate_subscripts(blocks, 1) AS place FROM commits)
    QUALIFY place = min(place) OVER (PARTITION BY seq, block.cid)),
operations AS (
    SELECT *, split_part(path, '/', 1) AS collection
    FROM (SELECT seq, repo, op_pos, op.*
        FROM (SELECT *, unnest(ops) AS op, generate_subscripts(ops, 1)::INTEGER - 1 AS op_pos
            FROM commits))
    LEFT JOIN first_blocks USING (seq, cid)),
op_types(collection, op_type) AS (VALUES
    ('app.bsky.feed.post', 'posts'), ('app.bsky.feed.repost', 'reposts'),
    ('app.bsky.feed.like', 'likes'), ('app.bsky.graph.follow', 'follows')),
counted AS (
    SELECT seq, op_pos, op_type, action || 'd' AS action, 'at://' || repo || '/' || path AS uri,
        cid, repo, record
    FROM operations JOIN op_types USING (collection)
    WHERE action = 'delete' OR (action = 'create' AND record.type = collection))"""

RESOLVED_RECORDS = f"""{_OPERATIONS}
SELECT seq, op_pos, repo, path, cid, record.type AS record_type, record.text AS text,
    record.json AS record_json
FROM operations WHERE action = 'create' AND record IS NOT NULL"""

CLASSIFIED_OPERATIONS = f"""{_OPERATIONS}
SELECT seq, op_pos, op_type, action, uri, IF(action = 'created', cid, NULL) AS cid,
    IF(action = 'created', repo, NULL) AS author
FROM counted"""

GROUPED_OPERATIONS = f"""{_OPERATIONS}
SELECT seq, op_type,
    coalesce(list(uri ORDER BY op_pos) FILTER (action = 'created'), []) AS created,
    coalesce(list(uri ORDER BY op_pos) FILTER (action = 'deleted'), []) AS deleted
FROM (SELECT seq, unnest(['posts', 'reposts', 'likes', 'follows']) AS op_type
    FROM commits WHERE repo IS NOT NULL)
LEFT JOIN counted USING (seq, op_type) GROUP BY seq, op_type"""

RESUME_CURSOR = """
WITH positions AS (SELECT DISTINCT seq FROM firehose_messages WHERE kind = 'commit')
SELECT cursor_seq, (SELECT count(*) FROM positions WHERE seq > cursor_seq) AS commits_after
FROM (SELECT coalesce(max(seq), 0) AS cursor_seq FROM positions WHERE seq % 20 = 0)"""

EXACT_ACTIVE_AUTHORS = f"""{_OPERATIONS}
SELECT op_type, action, count(*) AS operations, count(DISTINCT repo) AS authors
FROM counted GROUP BY ALL"""

NEW_POSTS = f"""{_OPERATIONS}
SELECT seq, op_pos, uri, cid, repo AS author, record.text AS text, record.langs AS langs
FROM counted WHERE op_type = 'posts' AND action = 'created'"""

LIVE_RECORDS = f"""{_OPERATIONS}
SELECT uri, op_type, repo AS author, cid, seq FROM counted WHERE repo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY seq DESC, op_pos DESC) = 1
    AND action = 'created'"""
