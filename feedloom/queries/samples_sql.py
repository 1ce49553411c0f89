"""DuckDB reference SQL for the sample queries, excluding the random holdout assignment."""

from feedloom.queries.common_sql import (
    PRICED_TICKS,
    SERIES_WINDOW,
    TIMESTAMPED_TICKS,
    build_features_sql,
    build_threshold_samples_sql,
)

_TICKS_WITH_FEATURES = build_features_sql(PRICED_TICKS)
_SAMPLES = f"(SELECT * FROM {_TICKS_WITH_FEATURES} WHERE label IS NOT NULL)"

DELTA_FEATURES = (
    f"SELECT * EXCLUDE (next_price, label, tick_no) FROM {_TICKS_WITH_FEATURES}"
)

NEXT_MOVE_SAMPLES = f"SELECT * EXCLUDE (next_price, tick_no) FROM {_SAMPLES}"

THRESHOLD_SAMPLES = build_threshold_samples_sql(TIMESTAMPED_TICKS)

COUNT_BATCHES = f"""
SELECT seq, product_id, price, place // 1055 AS batch_no, (place % 1055)::INTEGER AS batch_pos
FROM (SELECT *, row_number() OVER w - 1 AS place FROM {PRICED_TICKS} {SERIES_WINDOW})
QUALIFY count(*) OVER (PARTITION BY product_id, batch_no) = 1055"""

TRAINING_SAMPLE = f"""
SELECT product_id, (tick_no - 5)::INTEGER AS sample_no, seq, d1, d2, d3, d4, d5, label
FROM {_SAMPLES} WHERE tick_no <= 1005"""

_CLASS_COUNTS = f"""(SELECT product_id, label, count(*) AS samples,
        (sum(count(*)) OVER (PARTITION BY product_id))::BIGINT AS total
    FROM {_SAMPLES} GROUP BY product_id, label)"""

LABEL_BALANCE = f"""
SELECT product_id, label, samples, samples / total AS share, total / (2 * samples) AS weight
FROM {_CLASS_COUNTS}"""

TEST_QUOTAS = f"""
WITH shares AS (
    SELECT *, (total + 4) // 5 AS tests, tests * samples // total AS whole,
        tests * samples % total AS remainder
    FROM {_CLASS_COUNTS}),
quotas AS (
    SELECT product_id, label, whole + IF(
        row_number() OVER (PARTITION BY product_id ORDER BY remainder DESC, label) = 1,
        tests - sum(whole) OVER (PARTITION BY product_id), 0) AS quota
    FROM shares)
SELECT seq, product_id, label, quota::BIGINT AS test_quota
FROM {_SAMPLES} JOIN quotas USING (product_id, label)"""

_SCALING_AGGREGATES = ", ".join(
    f"avg(d{n}) AS mean{n}, IF(min(d{n}) = max(d{n}), 1, stddev_pop(d{n})) AS scale{n}"
    for n in range(1, 6)
)
Z_SCORES = f"""
SELECT seq, product_id, label IS NOT NULL AS is_train,
    {", ".join(f"(d{n} - mean{n}) / scale{n} AS z{n}" for n in range(1, 6))}
FROM {_TICKS_WITH_FEATURES} JOIN (SELECT product_id, {_SCALING_AGGREGATES} FROM {_SAMPLES} GROUP BY product_id)
    USING (product_id)"""

BASELINE_REPORT = f"""
WITH judged AS (
    SELECT product_id, label, (d5 < 0)::INTEGER AS said, unnest([0, 1]) AS class FROM {_SAMPLES}),
counts AS (
    SELECT product_id, class, count(*) FILTER (label = class AND said = class) AS hits,
        count(*) FILTER (said = class) AS claimed, count(*) FILTER (label = class) AS support,
        avg((label = said)::INTEGER) AS accuracy
    FROM judged GROUP BY product_id, class),
classes AS (
    SELECT product_id, IF(class = 1, 'UP', 'NOT UP') AS report_row,
        IF(claimed = 0, 0, hits / claimed) AS "precision", IF(support = 0, 0, hits / support) AS recall,
        IF(hits = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1, support, accuracy
    FROM counts)
SELECT * FROM classes
UNION ALL
SELECT product_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT,
    max(accuracy)
FROM classes GROUP BY product_id
UNION ALL
SELECT product_id, 'weighted avg', sum("precision" * support) / sum(support),
    sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT,
    max(accuracy)
FROM classes GROUP BY product_id"""
