"""DuckDB reference queries for the change feed jobs."""

from addonkeys.plans.inputs_sql import IS_LIVE, WITH_VIEWS, matches

WITH_STATES = f"""{WITH_VIEWS},
states AS (
    SELECT id, guid, slug, false AS deleted, NULL::BIGINT AS change_id,
        NULL::TIMESTAMPTZ AS changed_at
    FROM addons
    UNION SELECT addon_id, IF(op = 'delete', NULL, guid), IF(op = 'delete', NULL, slug),
        op = 'delete', change_id, changed_at
    FROM addon_changes
),
timed AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_id) AS until
    FROM states
),
final AS (SELECT * FROM timed WHERE until IS NULL)
"""

CATALOG_MERGE = f"""{WITH_STATES}
SELECT id, guid, slug, change_id AS last_change_id FROM final WHERE NOT deleted
"""

IDENTIFIER_HISTORY = f"""{WITH_STATES},
turns AS (
    SELECT * FROM timed WHERE coalesce(changed_at < until, true)
    WINDOW w AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
    QUALIFY deleted IS DISTINCT FROM lag(deleted) OVER w
        OR guid IS DISTINCT FROM lag(guid) OVER w OR slug IS DISTINCT FROM lag(slug) OVER w
)
SELECT id, count(*) FILTER (NOT deleted) OVER w AS period_no, guid, slug, changed_at AS valid_from,
    lead(changed_at) OVER w AS valid_to
FROM turns WINDOW w AS (PARTITION BY id ORDER BY changed_at NULLS FIRST) QUALIFY NOT deleted
"""

RESOLVE_AS_OF = f"""{WITH_STATES},
found AS (
    SELECT list_id, line_no, id FROM {matches("declared", "input_kind", "timed")}
    WHERE {IS_LIVE} AND coalesce(changed_at <= sent_at, true) AND coalesce(sent_at < until, true)
)
SELECT list_id, line_no, count(id) AS n_matches, min(id) AS id
FROM declared LEFT JOIN found USING (list_id, line_no) GROUP BY ALL
"""

RESOLUTION_DRIFT = f"""{WITH_STATES},
earlier AS (SELECT input_kind, identifier, min(id) AS id_before FROM live_hits GROUP BY ALL),
later AS (
    SELECT input_kind, identifier, min(id) AS id_after
    FROM {matches("declared", "input_kind", "final")} WHERE {IS_LIVE} GROUP BY ALL
)
SELECT *, CASE WHEN id_before IS NULL THEN 'gained' WHEN id_after IS NULL THEN 'lost'
    ELSE 'moved' END AS drift
FROM earlier FULL JOIN later USING (input_kind, identifier) WHERE id_before IS DISTINCT FROM id_after
"""

WITH_ROLES = f"""{WITH_STATES},
roles AS (
    SELECT *, lead(since, 1, 'infinity') OVER (PARTITION BY addon_id, user_id ORDER BY since, change_id) AS ends
    FROM (
        SELECT addon_id, user_id, bool_or(position = 0) AS is_primary, 'insert' AS op, 0 AS change_id,
            '-infinity'::TIMESTAMPTZ AS since
        FROM addons_users GROUP BY ALL
        UNION SELECT addon_id, user_id, position = 0, op, change_id, changed_at FROM ownership_changes
    )
    QUALIFY op <> 'delete' AND since < ends
)
"""

CONVERT_CURRENT_CATALOG = f"""{WITH_ROLES}
SELECT DISTINCT list_id, id, guid, slug,
    (SELECT min(user_id) FROM roles WHERE addon_id = id AND is_primary AND ends = 'infinity') AS user_id
FROM {matches("declared", "input_kind", "final")} WHERE {IS_LIVE}
"""

EXPAND_AS_OF = f"""{WITH_ROLES},
existing AS (
    SELECT id, guid, slug, coalesce(changed_at, '-infinity') AS named_at, coalesce(until, 'infinity') AS until
    FROM timed WHERE NOT deleted
),
involved AS (
    SELECT DISTINCT user_id, sent_at FROM {matches("declared", "input_kind", "existing")} JOIN roles ON addon_id = id
    WHERE sent_at >= greatest(named_at, since) AND sent_at < least(until, ends)
)
SELECT id, guid, slug, user_id, sent_at AS first_reached_at, max(sent_at) OVER (PARTITION BY id) AS last_reached_at
FROM involved JOIN roles USING (user_id) JOIN existing ON addon_id = id
WHERE {IS_LIVE} AND sent_at >= greatest(named_at, since) AND sent_at < least(until, ends)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at, user_id) = 1
"""

OWNERSHIP_HANDOVERS = f"""{WITH_ROLES},
hands AS (
    SELECT addon_id, instant, bool_and(edges.id IS NULL AND roles.user_id IS NOT NULL) AS is_new
    FROM (SELECT DISTINCT addon_id, changed_at AS instant FROM ownership_changes) instants
    LEFT JOIN (SELECT addon_id AS held, user_id, since, ends FROM roles) roles
        ON held = addon_id AND since <= instant AND instant < ends
    LEFT JOIN edges ON edges.id = held AND edges.user_id = roles.user_id
    GROUP BY ALL
),
handed AS (
    SELECT addon_id, min(user_id) AS from_user_id, min(instant) AS handed_over_at
    FROM (FROM hands QUALIFY bool_and(is_new) OVER (PARTITION BY addon_id ORDER BY instant DESC))
    JOIN edges ON id = addon_id GROUP BY ALL
)
SELECT addon_id AS id, from_user_id, user_id AS to_user_id, handed_over_at,
    count(*) OVER (PARTITION BY user_id) AS n_acquired
FROM handed JOIN roles USING (addon_id) WHERE ends = 'infinity'
QUALIFY user_id = min(user_id) OVER (PARTITION BY addon_id)
"""
