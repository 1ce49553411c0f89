"""Factories for small test inputs. All products, prices, accounts and posts are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

from feedloom.schemas import FIREHOSE_MESSAGE_SCHEMA, STATUS_SCHEMA, TICK_SCHEMA

START = datetime(2025, 3, 9, 7, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000
ABSENT = object()


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def values(df, *columns, order=None) -> list:
    """Collect one column as values or several as tuples, optionally sorted by ``order``."""
    rows = (df if order is None else df.orderBy(order)).selectExpr(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def make_series(spark, prices, product="A"):
    """Create a DataFrame with one tick per second."""
    return make_timed_series(spark, enumerate(prices), product)


def make_timed_series(spark, points, product="A"):
    """Create a tick DataFrame from (second, price) pairs given in arrival order."""
    rows = [
        (seq, product, timestamp_at(second), float(price))
        for seq, (second, price) in enumerate(points)
    ]
    return spark.createDataFrame(rows, TICK_SCHEMA)


def random_walk(length: int, seed: int, reversal: float = 0.5) -> list[float]:
    """Generate a random walk of prices where each step changes direction with probability ``reversal``."""
    rng = random.Random(seed)
    prices = [1000.0]
    direction = 1
    while len(prices) < length:
        direction *= -1 if rng.random() < reversal else 1
        prices.append(round(prices[-1] + direction * rng.uniform(0.5, 1.5), 2))
    return prices


def _drop_absent(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def make_ticker(product="A", price="10.5", **overrides) -> dict:
    stats_fields = (
        "volume_24_h low_24_h high_24_h low_52_w high_52_w price_percent_chg_24_h"
    )
    book_fields = "best_bid best_ask best_bid_quantity best_ask_quantity"
    defaults = dict.fromkeys(f"{stats_fields} {book_fields}".split(), "1.5")
    return _drop_absent(
        {
            "type": "ticker",
            "product_id": product,
            "price": price,
            **defaults,
            **overrides,
        }
    )


def make_frame(*tickers, kind="update", second=0.0, **overrides) -> dict:
    events = [{"type": kind, "tickers": list(tickers)}]
    envelope = {
        "channel": "ticker",
        "timestamp": timestamp_at(second).isoformat(),
        "sequence_num": 7,
    }
    return _drop_absent({**envelope, "events": events, **overrides})


def _serialize_payload(payload):
    return json.dumps(payload) if isinstance(payload, dict) else payload


def messages(spark, payloads, first_id=0):
    """Create a DataFrame of messages received one second apart. Each payload is a dict, raw text or None."""
    rows = [
        (n, timestamp_at(n), _serialize_payload(payload))
        for n, payload in enumerate(payloads, start=first_id)
    ]
    return spark.createDataFrame(
        rows, "msg_id bigint, received_at timestamp, payload string"
    )


def make_account(account_id="1", username="ada", **overrides) -> dict:
    urls = dict.fromkeys(
        ["url", "avatar", "avatar_static", "header", "header_static"], ""
    )
    counts = dict.fromkeys(["followers_count", "following_count", "statuses_count"], 3)
    identity_fields = {
        "id": account_id,
        "username": username,
        "acct": username,
        "display_name": "",
    }
    other_fields = {"locked": False, "bot": False, "emojis": [], "fields": []}
    return _drop_absent(
        {**identity_fields, **urls, **counts, **other_fields, **overrides}
    )


def make_post(post_id="100", second=0.0, **overrides) -> dict:
    counts = dict.fromkeys(["replies_count", "reblogs_count", "favourites_count"], 0)
    text_fields = {
        "id": post_id,
        "uri": "",
        "url": "",
        "content": "<p>hi</p>",
        "visibility": "public",
    }
    other_fields = {
        "account": make_account(),
        "sensitive": False,
        "created_at": timestamp_at(second).isoformat(),
    }
    return _drop_absent({**text_fields, **counts, **other_fields, **overrides})


def make_statuses_df(spark, payloads, server="one.example", first_id=0):
    rows = [
        (n, server, timestamp_at(n), _serialize_payload(item))
        for n, item in enumerate(payloads, start=first_id)
    ]
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def make_commit(seq, ops, blocks, repo="did:example:a", kind="commit") -> tuple:
    """Build a firehose message from (action, path, cid) operations and (cid, record type) blocks."""
    records = [
        (cid, record_type and (record_type, f"text of {cid}", ["en"], "{}"))
        for cid, record_type in blocks or []
    ]
    return seq, kind, repo, ops, None if blocks is None else records


def make_firehose_df(spark, commits):
    return spark.createDataFrame(commits, FIREHOSE_MESSAGE_SCHEMA)
