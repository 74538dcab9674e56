"""DuckDB reference queries for the streaming jobs' results after all available data is processed."""

from addonkeys.plans.history_sql import WITH_STATES
from addonkeys.plans.inputs_sql import IS_LIVE, DETECTED_KIND, WITH_VIEWS, matches

STREAM_TRANSLATE = f"""{WITH_VIEWS}
SELECT list_id, line_no, id, guid, slug, user_id FROM live_hits LEFT JOIN primary_owners USING (id)
"""

STREAM_PARTITION = f"""{WITH_VIEWS}
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_date, kind, count(*) AS n_lines,
    count(DISTINCT list_id) AS n_lists
FROM lines GROUP BY ALL
"""

STREAM_MISS_RATE = f"""{WITH_VIEWS}
SELECT to_timestamp(floor(epoch(d.sent_at) / 3600) * 3600) AS hour_start, d.input_kind,
    count(*) AS n_lines, count(m.line_no) AS n_missed, count(m.line_no) / count(*) AS miss_rate
FROM declared d LEFT JOIN missed m ON m.list_id = d.list_id AND m.line_no = d.line_no GROUP BY 1, 2
"""

STREAM_LIST_BATCHES = f"""{WITH_VIEWS},
gaps AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY list_id ORDER BY sent_at) AS gap
    FROM lines
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY list_id ORDER BY sent_at) AS batch_no
    FROM gaps
)
SELECT list_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS n_lines,
    {DETECTED_KIND} AS detected_kind
FROM numbered GROUP BY list_id, batch_no
"""

STREAM_EXPAND = f"""{WITH_VIEWS},
involved AS (
    SELECT user_id, min(sent_at) AS sent_at FROM hits JOIN edges USING (id)
    WHERE input_kind = 'guid' GROUP BY 1
)
SELECT id, guid, min(user_id) AS user_id, min(sent_at) AS first_reached_at
FROM involved JOIN edges USING (user_id) JOIN live USING (id) GROUP BY ALL
"""

STREAM_CATALOG_UPSERT = (
    f"{WITH_STATES} SELECT id, guid, slug, deleted, change_id, changed_at FROM final"
)

STREAM_LATE_MATCHES = f"""{WITH_VIEWS},
offers AS (SELECT *, addon_id AS id FROM addon_changes WHERE op <> 'delete' AND {IS_LIVE})
SELECT DISTINCT list_id, line_no, change_id, addon_id, changed_at
FROM {matches("missed", "input_kind", "offers")}
WHERE input_kind <> 'id' AND epoch_us(changed_at) - epoch_us(sent_at) BETWEEN 1 AND 86400000000
"""
