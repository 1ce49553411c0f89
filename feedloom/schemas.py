"""Explicit schemas for every record the library reads or writes. Schema inference is never used."""

from collections.abc import Mapping

STRING_MAP = "map<string,string>"
STRING_MAP_ARRAY = f"array<{STRING_MAP}>"


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of field names to data types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def texts(*names: str) -> str:
    """Build a DDL schema string in which every field has type ``string``."""
    return to_ddl(dict.fromkeys(names, "string"))


# A topic message. ``msg_id`` is its offset in the source log and ``origin`` identifies that log.
# ``segment`` increases with every append, so a topic is ordered by (segment, msg_id).
MESSAGE_FIELDS = {
    "topic": "string",
    "segment": "bigint",
    "msg_id": "bigint",
    "received_at": "timestamp",
    "origin": "string",
    "key": "string",
    "payload": "string",
}

# A raw message as ingested from a feed.
RAW_MESSAGE_SCHEMA = "msg_id bigint, received_at timestamp, payload string"

# A price tick. ``seq`` is its unique sequence number in arrival order and ``ts`` is its trade time.
TICK_SCHEMA = "seq bigint, product_id string, ts timestamp, price double"

# Exchange ticker fields with their archive types. On the wire they are all strings.
TICKER_FIELDS = {
    "type": "string",
    "product_id": "string",
    "price": "double",
    "volume_24_h": "double",
    "low_24_h": "double",
    "high_24_h": "double",
    "low_52_w": "string",
    "high_52_w": "string",
    "price_percent_chg_24_h": "double",
    "best_bid": "double",
    "best_ask": "double",
    "best_bid_quantity": "double",
    "best_ask_quantity": "double",
    "last_size": "double",
    "volume_3d": "double",
    "open_24h": "double",
}
OPTIONAL_TICKER_FIELDS = ("last_size", "volume_3d", "open_24h")

# A flattened ticker as archived: the ticker fields plus two fields from its parent frame.
ARCHIVE_FIELDS = {
    **TICKER_FIELDS,
    "parent_timestamp": "string",
    "parent_sequence_num": "bigint",
}

# The position of a captured ticker in its source topic.
CAPTURE_POSITION_FIELDS = {"msg_id": "bigint", "event_pos": "int", "ticker_pos": "int"}

# Social account and post fields. ``created_at`` is a timestamp after parsing.
ACCOUNT_FIELDS = {
    "id": "string",
    "username": "string",
    "acct": "string",
    "display_name": "string",
    "locked": "boolean",
    "created_at": "timestamp",
    "followers_count": "int",
    "following_count": "int",
    "statuses_count": "int",
    "note": "string",
    "url": "string",
    "avatar": "string",
    "avatar_static": "string",
    "header": "string",
    "header_static": "string",
    "emojis": STRING_MAP_ARRAY,
    "fields": STRING_MAP_ARRAY,
    "bot": "boolean",
    "source": STRING_MAP,
    "profile": STRING_MAP,
    "last_status_at": "string",
    "discoverable": "boolean",
    "group": "boolean",
}
POST_FIELDS = {
    "id": "string",
    "uri": "string",
    "url": "string",
    "account": f"struct<{to_ddl(ACCOUNT_FIELDS)}>",
    "in_reply_to_id": "string",
    "in_reply_to_account_id": "string",
    "reblog": STRING_MAP,
    "content": "string",
    "created_at": "timestamp",
    "emojis": "array<string>",
    "replies_count": "int",
    "reblogs_count": "int",
    "favourites_count": "int",
    "reblogged": "boolean",
    "favourited": "boolean",
    "muted": "boolean",
    "sensitive": "boolean",
    "spoiler_text": "string",
    "visibility": "string",
    "media_attachments": STRING_MAP_ARRAY,
    "mentions": STRING_MAP_ARRAY,
    "tags": STRING_MAP_ARRAY,
    "card": STRING_MAP,
    "poll": STRING_MAP,
    "application": STRING_MAP,
    "language": "string",
}

# A flattened post references its account instead of nesting it.
_ACCOUNT_REFERENCE_FIELDS = {"account_id": "string", "username": "string"}
FLAT_POST_FIELDS = {
    flat_name: flat_type
    for name, data_type in POST_FIELDS.items()
    for flat_name, flat_type in (
        _ACCOUNT_REFERENCE_FIELDS if name == "account" else {name: data_type}
    ).items()
}

# The log of validated posts. Both ``created_at`` fields are stored as epoch values.
_EPOCH_ACCOUNT_TYPE = f"struct<{to_ddl({**ACCOUNT_FIELDS, 'created_at': 'bigint'})}>"
POST_LOG_SCHEMA = to_ddl(
    {
        "seq": "bigint",
        **POST_FIELDS,
        "account": _EPOCH_ACCOUNT_TYPE,
        "created_at": "bigint",
    }
)

# A post as polled from a server, before validation.
STATUS_SCHEMA = (
    "fetch_id bigint, server_name string, fetched_at timestamp, payload string"
)

LOOKUP_REQUEST_SCHEMA = "request_id bigint, " + texts(
    "kind", "account_id", "post_id", "username"
)

# A decoded change feed message.
FIREHOSE_MESSAGE_SCHEMA = """
    seq bigint, kind string, repo string,
    ops array<struct<action string, path string, cid string>>,
    blocks array<struct<
        cid string, record struct<type string, text string, langs array<string>, json string>>>
"""
