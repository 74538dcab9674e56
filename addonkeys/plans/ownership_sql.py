"""DuckDB reference queries for the ownership jobs."""

from addonkeys.plans.inputs_sql import IS_LIVE, WITH_VIEWS, number

INVOLVED_USERS = f"""{WITH_VIEWS}
SELECT user_id, count(s.id) AS n_seeds, count(*) AS n_addons
FROM edges e LEFT JOIN by_guid s ON s.id = e.id GROUP BY 1 HAVING n_seeds > 0
"""

EXPANSION_PROVENANCE = f"""{WITH_VIEWS},
seed_edges AS (SELECT * FROM edges SEMI JOIN by_guid USING (id)),
reached AS (
    SELECT id, count(*) AS n_involved
    FROM edges SEMI JOIN live USING (id) SEMI JOIN seed_edges USING (user_id) GROUP BY 1
),
links AS (
    SELECT e.id, s.id AS via_seed_id, user_id AS via_user_id
    FROM edges e JOIN seed_edges s USING (user_id) WHERE e.id <> s.id
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY s.id, user_id) = 1
)
SELECT id, id IN (SELECT id FROM by_guid) AS is_seed, n_involved, via_seed_id, via_user_id
FROM reached LEFT JOIN links USING (id)
"""

OWNER_PORTFOLIOS = f"""{WITH_VIEWS}
SELECT user_id, count(DISTINCT a.id) AS n_addons,
    count(DISTINCT a.id) FILTER (position = 0) AS n_primary,
    count(DISTINCT a.id) FILTER ({IS_LIVE}) AS n_live,
    count(DISTINCT w.id) FILTER ({IS_LIVE}) AS n_live_wx,
    (
        SELECT count(DISTINCT other.user_id) FROM edges own JOIN edges other USING (id)
        WHERE own.user_id = u.user_id AND other.user_id <> own.user_id
    ) AS n_co_owners
FROM addons_users u LEFT JOIN addons a ON a.id = addon_id LEFT JOIN wx_addons w ON w.id = a.id
GROUP BY user_id
"""

CO_OWNER_PAIRS = f"""{WITH_VIEWS},
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM edges)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared, a.n + b.n - count(*) AS n_either
FROM sized a JOIN sized b ON a.id = b.id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n
"""

EXPAND_TRANSITIVE = f"""{WITH_VIEWS},
reached(id, hops) USING KEY (id) AS (
    SELECT id, 0::BIGINT FROM by_guid
    UNION ALL
    SELECT DISTINCT far.id, hops + 1
    FROM reached r JOIN edges near ON near.id = r.id JOIN edges far USING (user_id)
    WHERE far.id NOT IN (SELECT id FROM recurring.reached)
)
SELECT id, guid, hops FROM reached JOIN live USING (id)
"""

OWNERSHIP_GROUPS = f"""{WITH_VIEWS},
grouped(id, group_id) USING KEY (id) AS (
    SELECT id, id FROM addons
    UNION ALL
    SELECT far.id, min(g.group_id)
    FROM grouped g JOIN edges near ON near.id = g.id JOIN edges far USING (user_id)
    JOIN recurring.grouped known ON known.id = far.id AND known.group_id > g.group_id
    GROUP BY far.id
),
sizes AS (
    SELECT group_id, count(DISTINCT id) AS n_addons, count(DISTINCT user_id) AS n_users
    FROM grouped LEFT JOIN edges USING (id) GROUP BY 1
)
SELECT id, group_id, n_addons, n_users FROM grouped JOIN sizes USING (group_id)
"""

SEED_PROXIMITY = f"""{WITH_VIEWS},
arcs AS (
    SELECT *, count(*) OVER (PARTITION BY from_addon, source) AS n_edges
    FROM (
        SELECT true AS from_addon, id AS source, user_id AS target FROM edges
        UNION ALL SELECT false, user_id, id FROM edges
    )
),
starts AS (SELECT DISTINCT id FROM edges SEMI JOIN by_guid USING (id)),
spread(step, is_addon, node, score) AS (
    SELECT 0, true, id, 1::DOUBLE FROM starts
    UNION ALL
    SELECT step + 1, NOT is_addon, target, 0.85 * sum(score / n_edges)
    FROM spread JOIN arcs ON from_addon = is_addon AND source = node WHERE step < 20 GROUP BY ALL
)
SELECT id, id IN (SELECT id FROM starts) AS is_seed, sum(IF(step = 20, 1, 0.15) * score) AS score
FROM spread JOIN live ON is_addon AND id = node GROUP BY id
"""

WITH_CHAIN_ENDS = f"""{WITH_VIEWS},
tombstones AS (
    SELECT id, regexp_full_match(guid[19:], '[0-9]+') AS is_number, {number("guid[19:]")} AS target
    FROM addons WHERE starts_with(guid, 'guid-reused-by-pk-')
),
walks(start, here, visited) AS (
    SELECT id, id, []::BIGINT[] FROM tombstones
    UNION ALL
    SELECT start, target, list_append(visited, here) FROM walks JOIN tombstones ON id = here
    WHERE is_number AND NOT list_contains(visited, here)
),
ends AS (
    SELECT start, id, guid, len(visited) AS n, CASE
        WHEN id IS NULL THEN 'missing' WHEN list_contains(visited, here) THEN 'cycle'
        WHEN guid IS NULL THEN 'no_guid' WHEN {IS_LIVE} THEN 'live' ELSE 'malformed' END AS outcome
    FROM walks LEFT JOIN addons ON id = here QUALIFY n = max(n) OVER (PARTITION BY start)
)
"""

TOMBSTONE_SUCCESSORS = f"""{WITH_CHAIN_ENDS}
SELECT start AS id, outcome, IF(outcome = 'live', ends.id, NULL) AS successor_id,
    IF(outcome = 'live', guid, NULL) AS successor_guid, IF(outcome = 'live', n, NULL) AS hops
FROM ends
"""
