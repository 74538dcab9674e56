"""DuckDB reference queries for the request jobs."""

from addonkeys.plans.inputs_sql import (
    COUNTS_BY_KIND,
    DETECTED_KIND,
    WITH_VIEWS,
    matches,
    number,
    shape,
)

_WITH_REQUESTS = rf"""{WITH_VIEWS},
given AS (
    SELECT * REPLACE (coalesce(input_kinds, []) AS input_kinds, coalesce(outputs, []) AS outputs),
        IF(command = 'convert', ['id', 'guid', 'slug', 'user_id'], ['id', 'guid', 'slug']) AS allowed
    FROM lookup_requests
),
checked AS (
    SELECT *, CASE
        WHEN command NOT IN ('convert', 'partition') THEN 'bad_command'
        WHEN command = 'partition' AND (len(input_kinds) > 0 OR coalesce(by_owner, wx) IS NOT NULL)
            THEN 'unknown_option'
        WHEN len(input_kinds) > 1 THEN 'repeated_input'
        WHEN len(input_kinds) = 1
            AND coalesce(input_kinds[1], '') NOT IN ('id', 'guid', 'slug', 'user_id', 'auto')
            THEN 'bad_input'
        WHEN len([1 FOR o IN outputs IF o IS NULL OR NOT list_contains(allowed, o)]) > 0
            THEN 'bad_output'
    END AS error
    FROM given
),
valid AS (
    SELECT request_id, coalesce(wx, false) AS wx, len(outputs) > 0 AS chose_outputs,
        CASE WHEN command = 'partition' THEN 'partition' WHEN by_owner THEN 'expand'
            WHEN outputs = ['user_id'] THEN 'owners' ELSE 'translate' END AS mode,
        IF(command = 'convert', coalesce(input_kinds[1], 'auto'), NULL) AS input_kind,
        IF(len(outputs) > 0, outputs, allowed) AS formats
    FROM checked WHERE error IS NULL
),
listed AS (
    SELECT request_id, IF(len(arguments) > 0, 'arguments', 'stdin') AS source,
        IF(len(arguments) > 0, arguments, regexp_split_to_array(stdin_text, '\r\n|\r|\n')) AS items
    FROM lookup_requests
),
entries AS (
    SELECT *, {shape("identifier")} AS kind, {number("identifier")} AS number
    FROM (
        SELECT request_id, generate_subscripts(items, 1) AS place, source, unnest(items) AS identifier
        FROM listed
    )
    WHERE identifier <> ''
),
detected AS (SELECT request_id, {DETECTED_KIND} AS detected_kind FROM entries GROUP BY 1),
asked AS (
    SELECT *, IF(input_kind = 'auto', detected_kind, input_kind) AS used_kind
    FROM entries JOIN valid USING (request_id) JOIN detected USING (request_id)
),
seeds AS (
    SELECT request_id, mode, id FROM {matches("asked", "used_kind", "addons")}
    UNION SELECT request_id, mode, id FROM asked JOIN edges ON used_kind = 'user_id' AND number = user_id
),
unfiltered AS (
    SELECT request_id, id, user_id FROM seeds LEFT JOIN primary_owners USING (id) WHERE mode = 'translate'
    UNION ALL SELECT request_id, id, user_id FROM seeds JOIN addons_users ON addon_id = id
    WHERE mode = 'owners'
    UNION ALL SELECT request_id, id, min(user_id)
    FROM (SELECT DISTINCT request_id, user_id FROM seeds JOIN edges USING (id) WHERE mode = 'expand')
    JOIN edges USING (user_id) GROUP BY ALL
),
answers AS (
    SELECT * FROM unfiltered JOIN valid USING (request_id) JOIN addons USING (id)
    WHERE mode = 'owners'
        OR id IN (SELECT id FROM live) AND (NOT wx OR id IN (SELECT id FROM wx_addons))
),
cells AS (
    SELECT *, [
        coalesce(CASE name WHEN 'id' THEN id::VARCHAR WHEN 'guid' THEN guid WHEN 'slug' THEN slug
            ELSE user_id::VARCHAR END, '') FOR name IN shown
    ] AS texts
    FROM (
        SELECT *, IF(mode = 'expand' AND len(formats) > 1 AND NOT list_contains(formats, 'user_id'),
            formats || ['user_id'], formats) AS shown
        FROM answers
    )
),
formatted AS (
    SELECT *, IF(len(shown) > 1, array_to_string(shown, ','), NULL) AS header,
        IF(len(shown) > 1, array_to_string([replace(t, ',', '\,') FOR t IN texts], ','), texts[1]) AS line
    FROM cells
)
"""

VALIDATE_REQUESTS = f"""{_WITH_REQUESTS}
SELECT request_id, error, mode, input_kind, array_to_string(formats, ',') AS output_list
FROM checked LEFT JOIN valid USING (request_id)
"""

REQUEST_IDENTIFIERS = (
    f"{_WITH_REQUESTS} SELECT request_id, place, source, identifier FROM entries"
)

SERVE_CONVERT_REQUESTS = f"""{_WITH_REQUESTS}
SELECT request_id, mode, id, guid, slug, user_id FROM answers WHERE input_kind IN ('id', 'guid', 'slug')
"""

SERVE_PARTITION_REQUESTS = f"""{_WITH_REQUESTS},
titles(kind, rank, title) AS (VALUES ('id', 1, 'IDs:'), ('guid', 2, 'GUIDs:'), ('slug', 3, 'Slugs:')),
sections AS (
    SELECT request_id, rank, title, string_agg(identifier, chr(10) ORDER BY place) AS body
    FROM entries JOIN valid USING (request_id) JOIN titles USING (kind)
    WHERE list_contains(formats, kind) GROUP BY ALL
),
reports AS (
    SELECT request_id, string_agg(body, chr(10) ORDER BY rank) AS flat,
        string_agg(title || chr(10) || body, chr(10) || chr(10) ORDER BY rank) AS titled
    FROM sections GROUP BY 1
)
SELECT request_id, coalesce(IF(chose_outputs, flat, titled), '') AS report, {COUNTS_BY_KIND}
FROM valid LEFT JOIN reports USING (request_id) LEFT JOIN entries USING (request_id)
WHERE mode = 'partition' GROUP BY 1, 2
"""

PROJECT_OUTPUTS = f"""{_WITH_REQUESTS}
SELECT request_id, id, header, line FROM formatted
WHERE mode = 'translate' AND NOT wx AND input_kind IN ('id', 'guid', 'slug')
"""

CONVERT_ENTRY_POINT = f"""{_WITH_REQUESTS},
balances AS (
    SELECT request_id, 1 AS n FROM asked WHERE used_kind <> 'mixed'
    UNION ALL SELECT request_id, -1 FROM answers
)
SELECT DISTINCT request_id, 'output' AS channel, 1::BIGINT AS line_no, header AS line
FROM formatted WHERE header IS NOT NULL
UNION ALL SELECT request_id, 'output',
    row_number() OVER (PARTITION BY request_id ORDER BY id, user_id) + (header IS NOT NULL)::INT, line
FROM formatted
UNION ALL SELECT request_id, 'error', 1, error FROM checked WHERE command = 'convert' AND error IS NOT NULL
UNION ALL SELECT DISTINCT request_id, 'error', 1, 'mixed_input' FROM asked WHERE used_kind = 'mixed'
UNION ALL SELECT request_id, 'warning', 1, sum(n) || ' not found' FROM balances GROUP BY 1 HAVING sum(n) > 0
"""
