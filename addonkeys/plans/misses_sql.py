"""DuckDB reference queries for the unmatched-identifier jobs."""

import string

from addonkeys.plans.inputs_sql import WITH_VIEWS, matches, number
from addonkeys.plans.ownership_sql import WITH_CHAIN_ENDS

_ASCII_CASES = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

SHORTFALL = f"""{WITH_VIEWS}
SELECT list_id, count(DISTINCT line_no) AS n_inputs, count(DISTINCT id) AS n_results,
    greatest(n_inputs - n_results, 0) AS shortfall, count(*) FILTER (id IS NULL) AS n_missed
FROM declared LEFT JOIN live_hits USING (list_id, line_no) GROUP BY list_id
"""

UNMATCHED = f"""{WITH_VIEWS}
SELECT input_kind, identifier, count(*) AS n_lines, count(DISTINCT list_id) AS n_lists
FROM missed GROUP BY ALL
"""

MISS_REASONS = f"""{WITH_VIEWS},
passing AS (SELECT * FROM live_hits SEMI JOIN wx_addons USING (id)),
states AS (
    SELECT input_kind, identifier, CASE
        WHEN bool_or(NOT starts_with(guid, 'guid-reused-by-pk-')) THEN 'no_webextension'
        WHEN count(guid) > 0 THEN 'tombstone' ELSE 'no_guid' END AS state
    FROM hits GROUP BY 1, 2
)
SELECT DISTINCT input_kind, identifier, CASE
    WHEN state IS NOT NULL THEN state
    WHEN number IN (SELECT id FROM addons) OR identifier IN (SELECT guid FROM addons)
        OR identifier IN (SELECT slug FROM addons) THEN 'wrong_kind'
    WHEN input_kind = 'id' AND kind <> 'id' THEN 'malformed_id' ELSE 'unknown' END AS reason
FROM declared ANTI JOIN passing USING (input_kind, identifier)
LEFT JOIN states USING (input_kind, identifier)
"""

REPAIR_IDENTIFIERS = f"""{WITH_VIEWS},
stripped AS (
    SELECT DISTINCT input_kind, identifier AS raw,
        trim(identifier, ' ''",;' || chr(9) || chr(13) || chr(10) || chr(160)) AS cleaned
    FROM missed WHERE cleaned <> ''
),
attempts AS (
    SELECT *, translate(cleaned, {_ASCII_CASES}) AS identifier, {number("cleaned")} AS number
    FROM stripped
    UNION ALL SELECT *, '{{' || translate(cleaned, {_ASCII_CASES}) || '}}', NULL
    FROM stripped WHERE input_kind = 'guid'
),
lowered AS (
    SELECT id, translate(guid, {_ASCII_CASES}) AS guid, translate(slug, {_ASCII_CASES}) AS slug FROM live
)
SELECT DISTINCT input_kind, raw AS identifier, id, cleaned
FROM {matches("attempts", "input_kind", "lowered")}
"""

REDIRECT_TOMBSTONED = f"""{WITH_CHAIN_ENDS}
SELECT DISTINCT input_kind, identifier, start AS id, ends.id AS successor_id, ends.guid AS successor_guid
FROM hits SEMI JOIN missed USING (list_id, line_no) JOIN ends ON start = hits.id AND outcome = 'live'
"""

SLUG_SUGGESTIONS = f"""{WITH_VIEWS},
typed AS (SELECT DISTINCT identifier FROM missed WHERE input_kind = 'slug'),
typed_gaps AS (
    SELECT identifier, i, substr(identifier, 1, i - 1) || substr(identifier, i + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(identifier))) AS i FROM typed)
),
slug_gaps AS (
    SELECT id, slug, i, substr(slug, 1, i - 1) || substr(slug, i + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(slug))) AS i FROM live)
)
SELECT identifier, id, slug FROM typed_gaps JOIN slug_gaps USING (i, rest)
UNION SELECT identifier, id, slug FROM typed_gaps JOIN live ON rest = slug AND slug <> ''
UNION SELECT identifier, id, slug FROM typed JOIN slug_gaps ON rest = identifier
"""
