"""DuckDB reference queries for the per-list jobs."""

from addonkeys.plans.inputs_sql import DETECTED_KIND, WITH_VIEWS, matches

CONVERT_AUTO = f"""{WITH_VIEWS},
detected AS (SELECT list_id, {DETECTED_KIND} AS detected_kind FROM undeclared GROUP BY 1),
typed AS (SELECT * FROM undeclared JOIN detected USING (list_id))
SELECT DISTINCT list_id, detected_kind, id, guid, slug, user_id
FROM {matches("typed", "detected_kind", "records")}
"""

CONVERT_LISTS_RESUMABLE = f"""{WITH_VIEWS}
SELECT DISTINCT list_id, id, guid, slug, user_id FROM live_hits LEFT JOIN primary_owners USING (id)
"""

RESOLVE_MIXED_LINES = f"""{WITH_VIEWS},
found AS (
    SELECT list_id, line_no, count(*) AS n, min(id) AS id
    FROM {matches("lines", "kind", "live")} GROUP BY ALL
)
SELECT list_id, line_no, kind, coalesce(n, 0) AS n_matches, id, guid, slug, user_id
FROM all_lines LEFT JOIN found USING (list_id, line_no) LEFT JOIN records USING (id)
WHERE input_kind <> 'user_id'
"""

DEDUPE_LISTS = f"""{WITH_VIEWS}
SELECT list_id, id, guid, min(line_no) AS first_line_no, count(*) AS n_lines,
    count(DISTINCT identifier) AS n_spellings
FROM {matches("undeclared", "kind", "live")} GROUP BY ALL
"""

RECONCILE_LISTS = f"""{WITH_VIEWS}
SELECT id, guid, bool_or(input_kind = 'id') AS in_ids, bool_or(input_kind = 'guid') AS in_guids,
    bool_or(input_kind = 'slug') AS in_slugs
FROM live_hits GROUP BY ALL HAVING count(DISTINCT input_kind) < 3
"""

TOP_LISTED_ADDONS = f"""{WITH_VIEWS},
counted AS (
    SELECT id, guid, slug, count(DISTINCT list_id) AS n_lists, count(*) AS n_lines
    FROM live_hits GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY n_lists DESC, id) AS place, * FROM counted QUALIFY place <= 100
"""

SIMILAR_LISTS = f"""{WITH_VIEWS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY list_id) AS n
    FROM (SELECT DISTINCT list_id, identifier FROM lines)
)
SELECT a.list_id AS list_a, b.list_id AS list_b, count(*) AS n_shared, a.n + b.n - count(*) AS n_union
FROM members a JOIN members b ON a.identifier = b.identifier AND a.list_id < b.list_id
GROUP BY a.list_id, b.list_id, a.n, b.n
HAVING n_shared >= 10 AND 10 * n_shared >= 7 * n_union
"""
