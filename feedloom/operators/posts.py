"""Validate polled JSON social posts, cast their fields and reshape them for downstream consumers.

All transformations are row-wise and also work on streaming DataFrames.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.json_text import (
    is_boolean,
    is_integer,
    is_missing,
    parse_json_object,
    to_json_message,
)
from feedloom.functions.times import (
    EpochUnit,
    from_epoch,
    parse_timestamp,
    format_slash_timestamp,
    to_epoch,
)
from feedloom.schemas import ACCOUNT_FIELDS, FLAT_POST_FIELDS, POST_FIELDS, to_ddl

# A post or its account is invalid if any of these fields is missing.
REQUIRED_POST_FIELDS = (
    "id",
    "uri",
    "url",
    "account",
    "content",
    "replies_count",
    "reblogs_count",
    "favourites_count",
    "sensitive",
    "visibility",
)
REQUIRED_ACCOUNT_FIELDS = (
    "id",
    "username",
    "acct",
    "display_name",
    "locked",
    "followers_count",
    "following_count",
    "statuses_count",
    "url",
    "avatar",
    "avatar_static",
    "header",
    "header_static",
    "emojis",
    "fields",
    "bot",
)


def _to_raw_fields(fields: Mapping[str, str]) -> dict[str, str]:
    """Map string and timestamp fields to strings, and the rest to variants, which preserve the JSON type."""
    text_types = ("string", "timestamp")
    return {
        name: "string" if data_type in text_types else "variant"
        for name, data_type in fields.items()
    }


_RAW_ACCOUNT_FIELDS = _to_raw_fields(ACCOUNT_FIELDS)
_RAW_POST_FIELDS = {
    **_to_raw_fields(POST_FIELDS),
    "account": f"struct<{to_ddl(_RAW_ACCOUNT_FIELDS)}>",
}


def parse_raw_posts(messages: DataFrame) -> DataFrame:
    """Add ``post``: the raw values of each payload's known fields, or null if the payload is malformed."""
    return messages.select(
        "*", parse_json_object(F.col("payload"), to_ddl(_RAW_POST_FIELDS)).alias("post")
    )


def check_posts(messages: DataFrame) -> DataFrame:
    """Add the parsed ``post`` and a validation failure ``reason``, which is null for valid posts."""
    post = F.col("post")
    reason = F.coalesce(
        F.when(post.isNull(), "not a JSON object"),
        *_build_validation_errors(
            "post", POST_FIELDS, _RAW_POST_FIELDS, REQUIRED_POST_FIELDS
        ),
        *_build_validation_errors(
            "post.account", ACCOUNT_FIELDS, _RAW_ACCOUNT_FIELDS, REQUIRED_ACCOUNT_FIELDS
        ),
    )
    return parse_raw_posts(messages).withColumn("reason", reason)


def _build_validation_errors(
    parent: str,
    fields: Mapping[str, str],
    raw_fields: Mapping[str, str],
    required: Sequence[str],
) -> Iterator[Column]:
    type_checks = {
        "int": (is_integer, "an integer"),
        "boolean": (is_boolean, "a boolean"),
        "timestamp": (
            lambda text: parse_timestamp(text).isNotNull(),
            "a readable time",
        ),
    }
    for name, data_type in fields.items():
        if name not in required and data_type not in type_checks:
            continue
        field = F.col(f"{parent}.{name}")
        missing = is_missing(field) if raw_fields[name] == "variant" else field.isNull()
        if name in required:
            yield F.when(missing, f"{parent}.{name} is missing")
        if data_type in type_checks:
            has_type, expected = type_checks[data_type]
            yield F.when(
                ~(missing | has_type(field)), f"{parent}.{name} is not {expected}"
            )


def coalesce_created_at(parent: str, fallback: str) -> Column:
    """Return the ``created_at`` of a validated post or account, defaulting to the ``fallback`` column."""
    return F.coalesce(parse_timestamp(F.col(f"{parent}.created_at")), fallback)


def to_post_messages(valid_posts: DataFrame, unit: EpochUnit = "seconds") -> DataFrame:
    """Serialize validated posts as messages with exactly the known fields and both timestamps as epoch values."""

    def build_columns(
        parent: str, fields: Mapping[str, str], **overrides: Column
    ) -> list[Column | str]:
        overrides["created_at"] = to_epoch(
            coalesce_created_at(parent, "fetched_at"), unit
        )
        return [
            overrides[n].alias(n) if n in overrides else f"{parent}.{n}" for n in fields
        ]

    account = F.struct(*build_columns("post.account", ACCOUNT_FIELDS))
    return valid_posts.select(
        F.col("fetch_id").alias("msg_id"),
        F.col("fetched_at").alias("received_at"),
        F.col("server_name").alias("origin"),
        to_json_message(*build_columns("post", POST_FIELDS, account=account)).alias(
            "payload"
        ),
    )


def cast_valid_posts(valid_posts: DataFrame) -> DataFrame:
    """Cast validated posts to the post schema, with timestamps truncated to seconds and ``fetch_id`` as ``seq``."""

    def parse_truncated_timestamp(text: Column) -> Column:
        return F.timestamp_seconds(
            F.unix_seconds(F.coalesce(parse_timestamp(text), "fetched_at"))
        )

    return valid_posts.select(
        F.col("fetch_id").alias("seq"),
        *_cast_fields("post", POST_FIELDS, parse_truncated_timestamp),
    )


def parse_typed_posts(
    messages: DataFrame, time_format: Literal["iso"] | EpochUnit = "iso"
) -> DataFrame:
    """Parse every JSON object in a topic into a typed, nested post, without validation.

    A missing or unparseable field becomes null without affecting other columns. Values nested inside
    maps remain JSON strings.
    """

    def to_timestamp(text: Column) -> Column:
        if time_format == "iso":
            return F.timestamp_millis(F.unix_millis(parse_timestamp(text)))
        return from_epoch(text.try_cast("bigint"), time_format)

    posts = parse_raw_posts(messages).where("post IS NOT NULL")
    return posts.select(
        F.col("msg_id").alias("seq"), *_cast_fields("post", POST_FIELDS, to_timestamp)
    )


def _cast_fields(
    parent: str, fields: Mapping[str, str], timestamp_parser: Callable[[Column], Column]
) -> Iterator[Column]:
    for name, data_type in fields.items():
        field = F.col(f"{parent}.{name}")
        if name == "account":
            field = F.when(
                field.isNotNull(),
                F.struct(
                    *_cast_fields(f"{parent}.account", ACCOUNT_FIELDS, timestamp_parser)
                ),
            )
        elif data_type == "timestamp":
            field = timestamp_parser(field)
        elif data_type == "int":
            field = F.when(is_integer(field), field.try_cast(data_type))
        elif data_type == "boolean":
            field = F.when(is_boolean(field), field.try_cast(data_type))
        elif data_type != "string":
            field = field.try_cast(data_type)
        yield field.alias(name)


def convert_epochs_to_timestamps(
    post_log: DataFrame, unit: EpochUnit = "seconds"
) -> DataFrame:
    """Convert the post and account ``created_at`` fields from epoch values to timestamps."""
    account_created_at = from_epoch(F.col("account.created_at"), unit)
    return post_log.withColumns(
        {
            "created_at": from_epoch(F.col("created_at"), unit),
            "account": F.col("account").withField("created_at", account_created_at),
        }
    )


def select_accounts(posts: DataFrame) -> DataFrame:
    """Select the account from each typed post, without deduplicating."""
    return posts.select("seq", "account.*")


def flatten_posts(posts: DataFrame) -> DataFrame:
    """Flatten typed posts, replacing the account struct with ``account_id`` and ``username``."""
    account_cols = {
        "account_id": F.col("account.id"),
        "username": F.col("account.username"),
    }
    return posts.withColumns(account_cols).select("seq", *FLAT_POST_FIELDS)


def to_search_documents(flat_posts: DataFrame) -> DataFrame:
    """Format ``created_at`` as a string that a search index maps to a date."""
    return flat_posts.withColumn(
        "created_at", format_slash_timestamp(F.col("created_at"))
    )


def to_warehouse_rows(rows: DataFrame) -> DataFrame:
    """Cast booleans to 0 or 1 and fill nulls with type defaults, for a warehouse that supports neither."""
    defaults = {
        "string": "''",
        "timestamp": "timestamp_seconds(0)",
        "array": "array()",
        "map": "map()",
    }

    def build_cast_expr(field) -> str:
        type_name = field.dataType.typeName()
        target_type = (
            "tinyint" if type_name == "boolean" else field.dataType.simpleString()
        )
        default = f"CAST({defaults.get(type_name, '0')} AS {target_type})"
        return f"coalesce(CAST(`{field.name}` AS {target_type}), {default}) AS `{field.name}`"

    return rows.selectExpr(*map(build_cast_expr, rows.schema))


def to_warehouse_posts(flat_posts: DataFrame) -> DataFrame:
    """Convert flat posts to warehouse types, with ``created_at`` in epoch milliseconds."""
    return to_warehouse_rows(
        flat_posts.withColumn("created_at", F.unix_millis("created_at"))
    )
