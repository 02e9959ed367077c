"""Pieces of DuckDB SQL that the statements beside the queries share."""

IS_SCORABLE = (
    "NOT (coalesce(evaluation, '') IN ('Positive', 'Negative') AND points IS NULL)"
)
SIGNED_POINTS = "CASE evaluation WHEN 'Positive' THEN points WHEN 'Negative' THEN -points ELSE 0 END"
NEGATIVE_REVIEWS = "count(*) FILTER (evaluation = 'Negative')"
STATS_RECORD = "struct_pack(total_reviews, negative_reviews, score, avg_points)"

# DuckDB prints a double without an exponent from 0.0001 up to 1e16, the range in which this holds.
RESULT_LINE = r"""format(
    '({}, ({}, {}, {}, {}))',
    coalesce(
        '''' || replace(replace(regexp_replace(cuisine, '[\\'']', '\\\0', 'g'), chr(10), '\n'), chr(13), '\r')
            || '''',
        'None'
    ),
    total_reviews, negative_reviews, score, avg_points::VARCHAR
)"""

SCORABLE_REVIEWS = (
    f"(SELECT *, {SIGNED_POINTS} AS signed_points FROM reviews WHERE {IS_SCORABLE})"
)

REVIEWS_WITH_LOCATION = "(SELECT reviews.*, city, district FROM reviews LEFT JOIN restaurants USING (restaurant_id))"

DEDUPLICATED_REVIEWS = "(SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrived_at) = 1)"

LATEST_EDITS = """(
    SELECT * FROM review_edits WHERE review_id IS NOT NULL AND edit_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY edited_at DESC, edit_id DESC) = 1
)"""

EDITED_REVIEWS = f"""(
    SELECT review_id, cuisine, evaluation, points, reviewed_at, 'unchanged' AS origin
    FROM {DEDUPLICATED_REVIEWS} WHERE review_id NOT IN (SELECT review_id FROM {LATEST_EDITS})
    UNION ALL
    SELECT review_id, cuisine, evaluation, points, reviewed_at,
        CASE WHEN review_id IN (SELECT review_id FROM reviews) THEN 'updated' ELSE 'inserted' END
    FROM {LATEST_EDITS} WHERE edit_kind = 'upsert'
)"""


def decode_lines(lines: str) -> str:
    """Rows with a ``raw_line``, with its fields and its status. Of a repeated key the last value counts."""

    def last(key: str) -> str:
        return f"json_extract(review, '$.*')[-list_position(list_reverse(json_keys(review)), '{key}')]"

    return f"""(
        WITH parsed AS (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line END AS content FROM {lines}),
        objects AS (SELECT *, CASE WHEN json_type(content) = 'OBJECT' THEN content END AS review FROM parsed),
        fields AS (
            SELECT *, {last("cuisine")} ->> '$' AS cuisine, {last("evaluation")} ->> '$' AS evaluation,
                {last("points")} AS written_points,
                CASE WHEN json_type(written_points) IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(written_points ->> '$' AS BIGINT) END AS points,
                CASE WHEN json_type(written_points) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN try_cast(written_points ->> '$' AS DOUBLE) END AS fractional_points
            FROM objects
        )
        SELECT *, CASE WHEN trim(raw_line, ' ' || chr(9)) = '' THEN 'blank' WHEN review IS NULL THEN 'malformed'
            WHEN {IS_SCORABLE} THEN 'ok' ELSE 'unscorable' END AS status
        FROM fields
    )"""


DECODED_LINES = decode_lines("review_lines")
FOLDER_REVIEWS = f"(SELECT * FROM {DECODED_LINES} WHERE status <> 'blank')"
STREAMED_REVIEWS = f"(SELECT * FROM {DECODED_LINES} WHERE status = 'ok')"


def interval_start(seconds: int, origin: int = 0) -> str:
    """The start of the interval that holds ``arrived_at``, counted from ``origin`` in epoch seconds."""
    return f"time_bucket(INTERVAL {seconds} SECONDS, arrived_at, epoch_ms({origin * 1000}))"


def summarize_reviews(
    reviews: str, keys: str = "cuisine", score_type: str = "BIGINT"
) -> str:
    """The totals and the average of each group of scorable reviews."""
    return f"""(
        SELECT {keys}, count(*) AS total_reviews, {NEGATIVE_REVIEWS} AS negative_reviews,
            sum({SIGNED_POINTS})::{score_type} AS score, score / total_reviews AS avg_points
        FROM {reviews} WHERE {IS_SCORABLE} GROUP BY {keys}
    )"""


def rank_reviews(
    reviews: str,
    scope: str = "",
    limit: float = 0.1,
    key: str = "cuisine",
    score_type: str = "BIGINT",
) -> str:
    """The ranking of each scope, which is a list of columns of ``reviews``."""
    keys = f"{scope}, {key}" if scope else key
    within = f"PARTITION BY {scope}" if scope else ""
    return f"""(
        SELECT {keys}, rank() OVER ({within} ORDER BY avg_points DESC) AS place,
            total_reviews, negative_reviews, score, avg_points
        FROM (
            SELECT *, avg(total_reviews) OVER ({within}) AS mean_reviews
            FROM {summarize_reviews(reviews, keys, score_type)}
        )
        WHERE total_reviews >= mean_reviews AND negative_reviews / total_reviews < {limit}
    )"""


def assign_windows(rows: str, width: int = 40, slide: int = 40, origin: int = 0) -> str:
    """Each row once for every window that holds its arrival. Width and slide are in seconds."""
    return f"""(
        SELECT *, window_end - INTERVAL {width} SECONDS AS window_start
        FROM (
            SELECT *, {interval_start(slide, origin)} + to_seconds({slide} * unnest(range(1, {width // slide + 2})))
                AS window_end
            FROM {rows}
        )
        WHERE arrived_at >= window_start
    )"""


def assign_batches(rows: str) -> str:
    """Each row with the start of its 3-second batch."""
    return f"(SELECT *, {interval_start(3)} AS batch_start FROM {rows})"


def with_event_time_progress(reviews: str) -> str:
    """Plausibly dated reviews, each with its 40-second step and the newest writing time of earlier steps."""
    return f"""(
        SELECT *, max(reviewed_at) OVER (
            ORDER BY step_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
        ) AS newest_before
        FROM (SELECT *, {interval_start(40)} AS step_start FROM {reviews} WHERE reviewed_at <= arrived_at)
    )"""


def assign_periods(reviews: str) -> str:
    """Dated reviews, each with the month and the week in which it was written."""
    return f"""(
        SELECT *, date_trunc('month', reviewed_at)::DATE AS review_month,
            date_trunc('week', reviewed_at)::DATE AS week_start
        FROM {reviews} WHERE reviewed_at IS NOT NULL
    )"""
