"""DuckDB reference SQL for the social queries, excluding columns with implementation-defined text."""

from feedloom.operators.posts import REQUIRED_ACCOUNT_FIELDS, REQUIRED_POST_FIELDS
from feedloom.queries.common_sql import to_epoch_micros, with_json_doc
from feedloom.schemas import ACCOUNT_FIELDS, FLAT_POST_FIELDS, POST_FIELDS


def _build_validation_rules(
    prefix: str, fields: dict[str, str], required_fields: tuple[str, ...]
) -> list[str]:
    allowed_json_types = {"int": "'BIGINT', 'UBIGINT'", "boolean": "'BOOLEAN'"}
    created_at_expr = f"(doc->>'{prefix}.created_at')"
    return [
        *(f"(doc->>'{prefix}.{name}') IS NOT NULL" for name in required_fields),
        *(
            f"coalesce(json_type(doc, '{prefix}.{name}'), 'NULL') IN ('NULL', {allowed_json_types[data_type]})"
            for name, data_type in fields.items()
            if data_type in allowed_json_types
        ),
        f"({created_at_expr} IS NULL OR {to_epoch_micros(created_at_expr)} IS NOT NULL)",
    ]


def _extract_integer(path: str) -> str:
    is_integer = f"json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"IF({is_integer}, TRY_CAST(doc->>'{path}' AS INTEGER), NULL)"


def _micros_to_timestamp(epoch_micros: str) -> str:
    return f"timezone('UTC', make_timestamp({epoch_micros}))"


def _build_warehouse_columns(fields: dict[str, str], timestamp_template: str) -> str:
    templates = {
        "string": "coalesce({}, '')",
        "int": "coalesce({}, 0)",
        "boolean": "coalesce({}, false)::TINYINT",
        "timestamp": timestamp_template,
    }
    return ", ".join(
        templates[data_type].format(f'"{name}"')
        + f" AS {'is_group' if name == 'group' else name}"
        for name, data_type in fields.items()
        if data_type in templates
    )


_IS_VALID = " AND ".join(
    _build_validation_rules("$", POST_FIELDS, REQUIRED_POST_FIELDS)
    + _build_validation_rules("$.account", ACCOUNT_FIELDS, REQUIRED_ACCOUNT_FIELDS)
)
_STATUSES = f"""(SELECT *, {_IS_VALID} AS is_valid, epoch_us(fetched_at) AS fetched_us,
        doc->>'id' AS id, doc->>'content' AS content, doc->>'$.account.id' AS account_id,
        doc->>'$.account.username' AS username,
        {_extract_integer("$.favourites_count")} AS favourites_count,
        {_extract_integer("$.account.followers_count")} AS followers_count,
        {to_epoch_micros("doc->>'created_at'")} AS post_us,
        {to_epoch_micros("doc->>'$.account.created_at'")} AS account_us
    FROM {with_json_doc("timeline_statuses")})"""
_VALID_STATUSES = f"(SELECT *, coalesce(post_us, fetched_us) AS created_us FROM {_STATUSES} WHERE is_valid)"

POST_VALIDITY = f"SELECT fetch_id, server_name, is_valid FROM {_STATUSES}"

TYPED_POSTS = f"""
SELECT fetch_id, id, account_id, username, followers_count,
    {_micros_to_timestamp("account_us // 1000 * 1000")} AS account_created_at,
    {_micros_to_timestamp("post_us // 1000 * 1000")} AS created_at, content, favourites_count,
    IF(json_type(doc, '$.sensitive') = 'BOOLEAN', (doc->>'sensitive') = 'true', NULL) AS sensitive,
    doc->>'language' AS language,
    IF(json_type(doc, '$.media_attachments') = 'ARRAY',
        json_array_length(doc, '$.media_attachments'), NULL)::INTEGER AS media_count,
    doc->>'$.card.url' AS card_url
FROM {_STATUSES} WHERE doc IS NOT NULL"""

TIMELINE_CURSORS = f"""
SELECT server_name, last(id ORDER BY length(id), id) FILTER (is_valid) AS min_id
FROM {_STATUSES} GROUP BY server_name"""

LAST_HOUR_BACKFILL = f"""
WITH timeline AS (
    SELECT *, created_us <= (SELECT epoch_us(max(fetched_at)) FROM timeline_statuses) - 3600000000
        AS is_old
    FROM {_VALID_STATUSES} QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY server_name, id))
SELECT server_name, id, row_number() OVER walk AS walk_no, fetch_id, account_id, content,
    created_us // 1000 AS created_at_ms
FROM timeline WINDOW walk AS (PARTITION BY server_name ORDER BY length(id) DESC, id DESC)
QUALIFY NOT bool_or(is_old) OVER walk"""

INGESTED_POSTS = f"""
SELECT fetch_id, server_name, id, account_id, content, created_us // 1000000 AS created_at,
    coalesce(account_us, fetched_us) // 1000000 AS account_created_at
FROM {_VALID_STATUSES}"""

STORED_TIMELINES = f"""
WITH polled AS (SELECT *, created_us // 1000000 * 1000 AS created_at_ms FROM {_VALID_STATUSES}),
posts AS (
    SELECT account_id, id, created_at_ms, content, favourites_count FROM polled
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY account_id, id, created_at_ms)),
accounts AS (
    SELECT account_id, username, followers_count FROM polled
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY account_id))
SELECT * FROM posts JOIN accounts USING (account_id)"""

_ACCOUNTS = "(SELECT seq, account.* FROM post_log)"
_FLAT_POSTS = f"""(SELECT seq, {", ".join(FLAT_POST_FIELDS)}
    FROM (SELECT *, account.id AS account_id, account.username FROM post_log))"""

EXTRACTED_ACCOUNTS = f"""
SELECT * EXCLUDE ("group") REPLACE (to_timestamp(created_at) AS created_at), "group" AS is_group
FROM {_ACCOUNTS}"""

EXTRACTED_POSTS = (
    f"SELECT * REPLACE (to_timestamp(created_at) AS created_at) FROM {_FLAT_POSTS}"
)

SEARCH_DOCUMENTS = f"""
SELECT * EXCLUDE (reblog, emojis, media_attachments, mentions, tags, card, poll, application)
    REPLACE (strftime(make_timestamp(created_at * 1000000), '%Y/%m/%d %H:%M:%S') AS created_at)
FROM {_FLAT_POSTS}"""

WAREHOUSE_POSTS = f"SELECT seq, {_build_warehouse_columns(FLAT_POST_FIELDS, '{} * 1000')} FROM {_FLAT_POSTS}"

WAREHOUSE_ACCOUNTS = f"""
SELECT seq, {_build_warehouse_columns(ACCOUNT_FIELDS, "to_timestamp(coalesce({}, 0))")} FROM {_ACCOUNTS}"""

POST_STORE = f"""
SELECT account_id, id, created_at * 1000 AS created_at_ms, seq, uri, url, content, in_reply_to_id,
    in_reply_to_account_id, replies_count, reblogs_count, favourites_count, sensitive, spoiler_text,
    visibility, language
FROM {_FLAT_POSTS} WHERE account_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY account_id, id, created_at)"""

ACCOUNT_STORE = f"""
SELECT id, acct, username, seq, display_name, locked, created_at * 1000 AS created_at_ms,
    followers_count, following_count, statuses_count, note, url, avatar, avatar_static, header,
    header_static, bot, last_status_at, discoverable, "group" AS is_group
FROM {_ACCOUNTS} WHERE id IS NOT NULL AND acct IS NOT NULL AND username IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY id, acct, username)"""

POST_LOOKUPS = f"""
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY created_at_ms DESC)::INTEGER AS result_no,
    posts.account_id, id, created_at_ms, seq, content, favourites_count
FROM lookup_requests AS asked JOIN ({POST_STORE}) AS posts
    ON kind = 'post' AND asked.account_id = posts.account_id AND post_id = id"""

ACCOUNT_LOOKUPS = f"""
SELECT request_id, id, acct, accounts.username, seq, display_name, followers_count, statuses_count
FROM lookup_requests AS asked JOIN ({ACCOUNT_STORE}) AS accounts
    ON (kind = 'account_id' AND account_id = id)
    OR (kind = 'username' AND asked.username = accounts.username)"""

LOOKUP_RESULTS = f"""
SELECT request_id, kind, coalesce(len(found), 0) AS matches, coalesce(found, []) AS seqs
FROM lookup_requests LEFT JOIN (
    SELECT request_id, list(seq ORDER BY result_no) AS found FROM ({POST_LOOKUPS}) GROUP BY request_id
    UNION ALL
    SELECT request_id, list(seq ORDER BY id, acct, username) FROM ({ACCOUNT_LOOKUPS}) GROUP BY request_id
) USING (request_id)"""

REPLY_THREADS = f"""
WITH RECURSIVE posts AS (
    SELECT account_id, id, in_reply_to_account_id, in_reply_to_id FROM {_FLAT_POSTS}
    WHERE account_id IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY account_id, id)),
threads AS (
    SELECT account_id, id, account_id AS root_account_id, id AS root_id, 0 AS depth
    FROM posts ANTI JOIN posts AS parents
        ON posts.in_reply_to_account_id = parents.account_id AND posts.in_reply_to_id = parents.id
    UNION ALL
    SELECT posts.account_id, posts.id, root_account_id, root_id, depth + 1
    FROM posts JOIN threads
        ON in_reply_to_account_id = threads.account_id AND in_reply_to_id = threads.id)
SELECT account_id, id, root_account_id, root_id, depth
FROM posts LEFT JOIN threads USING (account_id, id)"""

_WINDOWED_POSTS = """(SELECT (created_at // 30 + 1) * 30000 AS window_end_ms, seq, id, content,
    favourites_count FROM post_log)"""
_VERSIONS = f"(SELECT DISTINCT * EXCLUDE (seq) FROM {_WINDOWED_POSTS})"

RANKED_POSTS = f"""
SELECT *, rank() OVER (ORDER BY favourites_count DESC) AS favourites_rank FROM {_VERSIONS}"""

TOP_POSTS = f"""
SELECT row_number() OVER (ORDER BY favourites_count DESC, id, window_end_ms, content)::INTEGER
    AS rank_no, *
FROM {_VERSIONS} QUALIFY rank_no <= 10"""

TOP_POSTS_PER_WINDOW = f"""
SELECT window_end_ms,
    row_number() OVER (PARTITION BY window_end_ms ORDER BY favourites_count DESC, id, seq)::INTEGER
        AS rank_no,
    seq, id, content, favourites_count
FROM {_WINDOWED_POSTS} QUALIFY rank_no <= 10"""

RECENT_POSTS = """
SELECT row_number() OVER (ORDER BY seq)::INTEGER AS feed_no, *
FROM (SELECT seq, account.username, content FROM post_log ORDER BY seq DESC LIMIT 50)"""
