"""DuckDB reference SQL for the transport queries, excluding columns with implementation-defined formatting."""

from feedloom.queries.common_sql import FRAMES, to_epoch_micros, number, with_json_doc
from feedloom.schemas import ARCHIVE_FIELDS, OPTIONAL_TICKER_FIELDS, TICKER_FIELDS

RELAYED_FRAMES = "SELECT msg_id, payload FROM ticker_frames WHERE payload IS NOT NULL"

PRODUCT_TOPICS = f"""
SELECT msg_id,
    coalesce(nullif(doc->>'$.events[0].tickers[0].product_id', ''), 'unknown-ticker') AS topic,
    payload
FROM {FRAMES}"""

CONSUMED_TOPICS = f"""
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY msg_id) - 1 AS topic_offset, msg_id,
    epoch_ms(received_at) AS received_ms, routed.payload
FROM ({PRODUCT_TOPICS}) AS routed JOIN ticker_frames USING (msg_id)"""

EPOCH_OUTCOMES = f"""
SELECT msg_id, {to_epoch_micros("doc->>'time'")} // 1000 AS time_epoch_ms,
    CASE WHEN doc IS NULL THEN 'bad_json'
         WHEN NOT list_contains(json_keys(doc), 'time') THEN 'unchanged'
         WHEN time_epoch_ms IS NULL THEN 'bad_time' ELSE 'converted' END AS outcome,
    IF(outcome LIKE 'bad%', payload, NULL) AS raw
FROM {FRAMES}"""

KEYED_EVENTS = f"""
SELECT msg_id, IF(event_key IS NULL, 'rejected', 'events') AS destination, event_key, payload
FROM (SELECT *, IF(json_type(doc, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), doc->>'id', NULL)
        AS event_key
    FROM {with_json_doc("code_events")})"""

_TICKER_COLUMNS = ", ".join(
    (number(f"ticker->>'{name}'") if data_type == "double" else f"ticker->>'{name}'")
    + f" AS {name}"
    for name, data_type in TICKER_FIELDS.items()
)
_TICKER_IS_INVALID = " OR ".join(
    f"{name} IS NULL" for name in TICKER_FIELDS if name not in OPTIONAL_TICKER_FIELDS
)
FRAME_CTES = f"""
WITH frames AS {FRAMES},
frame_events AS (
    SELECT msg_id, unnest(items) AS event, generate_subscripts(items, 1)::INTEGER - 1 AS event_pos
    FROM (SELECT msg_id, json_extract(doc, '$.events[*]') AS items FROM frames)),
tickers AS (
    SELECT msg_id, event_pos, ticker_pos, event_type, {_TICKER_COLUMNS}
    FROM (SELECT *, unnest(items) AS ticker, generate_subscripts(items, 1)::INTEGER - 1 AS ticker_pos
        FROM (SELECT msg_id, event_pos, event->>'type' AS event_type,
            json_extract(event, '$.tickers[*]') AS items FROM frame_events))),
valid_frames AS (
    SELECT * FROM frames
    WHERE (doc->>'channel') IS NOT NULL AND (doc->>'timestamp') IS NOT NULL
        AND (doc->>'events') IS NOT NULL
        AND msg_id NOT IN (SELECT msg_id FROM frame_events
            WHERE (event->>'type') IS NULL OR (event->>'tickers') IS NULL)
        AND msg_id NOT IN (SELECT msg_id FROM tickers WHERE {_TICKER_IS_INVALID}))"""

CAPTURED_TICKERS = f"""{FRAME_CTES}
SELECT tickers.* EXCLUDE (event_type), doc->>'timestamp' AS parent_timestamp,
    TRY_CAST(doc->>'sequence_num' AS BIGINT) AS parent_sequence_num
FROM tickers JOIN valid_frames USING (msg_id)
WHERE (doc->>'channel') = 'ticker' AND event_type = 'update'"""

_FINITE_COLUMNS = ", ".join(
    f"IF(isfinite({name}), {name}, NULL) AS {name}" if data_type == "double" else name
    for name, data_type in ARCHIVE_FIELDS.items()
)
REPLAYED_TICKERS = f"SELECT id, {_FINITE_COLUMNS} FROM ticker_archive"

ARCHIVE_PREVIEW = f"""
SELECT *, count(*) OVER () AS total_rows FROM ({REPLAYED_TICKERS}) ORDER BY id LIMIT 100"""
