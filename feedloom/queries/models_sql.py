"""DuckDB reference SQL for the model queries' samples and counts. Model fitting is not covered."""

from feedloom.queries.common_sql import (
    PRICED_TICKS,
    UPDATE_TICKS,
    build_features_sql,
    build_threshold_samples_sql,
)


def _build_batch_labels_sql(ticks_sql: str) -> str:
    return f"""
    SELECT product_id, batch_no, up_samples,
        CASE least(up_samples, 1000 - up_samples) WHEN 0 THEN 'skipped' WHEN 1 THEN 'error'
            ELSE 'trained' END AS status,
        IF(status = 'trained', round(up_samples / 5), NULL)::BIGINT AS test_up
    FROM (SELECT product_id, (tick_no - 1) // 1055 AS batch_no,
            count(*) FILTER (label = 1 AND tick_no % 1055 BETWEEN 6 AND 1005) AS up_samples
        FROM {build_features_sql(ticks_sql)} GROUP BY ALL HAVING bool_or(tick_no % 1055 = 0))"""


STORED_BATCH_LABELS = _build_batch_labels_sql(PRICED_TICKS)
STREAMED_BATCH_LABELS = _build_batch_labels_sql(UPDATE_TICKS)

STREAMED_FEATURES = f"SELECT * FROM {build_features_sql(UPDATE_TICKS)}"

STREAMED_THRESHOLD_SAMPLES = build_threshold_samples_sql(
    f"(SELECT * FROM {UPDATE_TICKS} WHERE frame_us IS NOT NULL)"
)

NEXT_RETURN_SAMPLES = f"""
SELECT * REPLACE (IF(price != 0 AND (next_price - price) / price > 0.0005, 1, -1) AS label)
FROM {build_features_sql(PRICED_TICKS)} WHERE next_price IS NOT NULL"""

TRAINING_DATA_SUMMARY = f"""
WITH updates AS {UPDATE_TICKS}, featured AS {build_features_sql("updates")}
SELECT product_id, count(*) AS ticks, count(label) AS samples,
    count(*) FILTER (label = 1) AS up_samples, avg(label) AS up_share,
    samples >= 6 AND least(up_samples, samples - up_samples) >= 2 AS has_enough_data
FROM updates LEFT JOIN featured USING (seq, product_id)
GROUP BY product_id"""

TRAINED_PRODUCTS = f"""
SELECT product_id, samples, up_samples, (samples + 4) // 5 AS test_samples
FROM ({TRAINING_DATA_SUMMARY}) WHERE has_enough_data"""
