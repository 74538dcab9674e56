"""Shared CTEs and expressions for the DuckDB reference queries in the other ``*_sql`` modules."""


def shape(value: str) -> str:
    """Build an expression that infers a value's identifier kind from its format; null if blank."""
    uuid_pattern = r"\{[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}"
    return f"""CASE WHEN regexp_full_match({value}, '[0-9]+') THEN 'id'
        WHEN regexp_full_match({value}, '{uuid_pattern}') THEN 'guid'
        WHEN regexp_full_match({value}, '[A-Za-z0-9._-]*@[A-Za-z0-9._-]+') THEN 'guid'
        WHEN {value} <> '' THEN 'slug' END"""


def number(value: str) -> str:
    """Build an expression that casts a string of ASCII digits to BIGINT; null for anything else."""
    return f"CASE WHEN regexp_full_match({value}, '[0-9]+') THEN TRY_CAST({value} AS BIGINT) END"


def matches(lines: str, kind_column: str, addons: str) -> str:
    """Build a subquery that joins ``lines`` to ``addons`` on the key selected by ``kind_column``."""
    return f"""(
        SELECT * FROM {lines} r JOIN {addons} a ON r.{kind_column} = 'id' AND r.number = a.id
        UNION ALL SELECT * FROM {lines} r JOIN {addons} a ON r.{kind_column} = 'guid' AND r.identifier = a.guid
        UNION ALL SELECT * FROM {lines} r JOIN {addons} a ON r.{kind_column} = 'slug' AND r.identifier = a.slug
    )"""


def owner_expansion_sql(seeds: str) -> str:
    """Build a subquery of live add-ons sharing an owner with ``seeds``, each with the lowest such user id."""
    return f"""(
        SELECT id, guid, slug, min(user_id) AS user_id FROM live JOIN edges USING (id)
        WHERE user_id IN (SELECT user_id FROM edges WHERE id IN (SELECT id FROM {seeds}))
        GROUP BY ALL
    )"""


def delimited_line_sql(*columns: str) -> str:
    """Build an expression that formats the columns as a comma-delimited export line, escaping commas."""
    return " || ',' || ".join(
        rf"replace(coalesce({name}::VARCHAR, ''), ',', '\,')" for name in columns
    )


def split_lines_sql(text: str) -> str:
    """Build an expression that splits text into lines, as if written with a line ending and read back."""
    return rf"unnest(regexp_split_to_array({text} || chr(10), '\r\n|\r|\n')[:-2])"


IS_LIVE = "coalesce(NOT starts_with(guid, 'guid-reused-by-pk-'), false)"

DETECTED_KIND = """CASE WHEN count(kind) = 0 THEN 'slug'
    WHEN bool_and(kind = 'id') THEN 'id'
    WHEN bool_and(kind = 'guid') THEN 'guid'
    WHEN bool_and(kind <> 'guid') THEN 'slug' ELSE 'mixed' END"""

COUNTS_BY_KIND = """count(*) FILTER (kind = 'id') AS n_ids,
    count(*) FILTER (kind = 'guid') AS n_guids,
    count(*) FILTER (kind = 'slug') AS n_slugs"""

WITH_VIEWS = f"""
WITH RECURSIVE
live AS (SELECT * FROM addons WHERE {IS_LIVE}),
primary_owners AS (
    SELECT addon_id AS id, min(user_id) AS user_id FROM addons_users WHERE position = 0 GROUP BY 1
),
records AS (SELECT id, guid, slug, user_id FROM live LEFT JOIN primary_owners USING (id)),
wx_addons AS (
    SELECT DISTINCT addon_id AS id FROM addon_versions v JOIN version_files ON version_id = v.id
    WHERE is_webextension = 1
),
edges AS (SELECT DISTINCT id, user_id FROM addons_users JOIN addons ON id = addon_id),
all_lines AS (
    SELECT DISTINCT *, {shape("identifier")} AS kind, {number("identifier")} AS number
    FROM identifier_lines
),
lines AS (SELECT * FROM all_lines WHERE identifier <> ''),
declared AS (SELECT * FROM lines WHERE input_kind IN ('id', 'guid', 'slug')),
undeclared AS (SELECT * FROM lines WHERE input_kind = 'auto'),
hits AS (SELECT * FROM {matches("declared", "input_kind", "addons")}),
live_hits AS (SELECT * FROM hits WHERE {IS_LIVE}),
missed AS (SELECT * FROM declared ANTI JOIN live_hits USING (list_id, line_no)),
by_id AS (SELECT DISTINCT id FROM hits WHERE input_kind = 'id'),
by_guid AS (SELECT DISTINCT id FROM hits WHERE input_kind = 'guid'),
by_slug AS (SELECT DISTINCT id FROM hits WHERE input_kind = 'slug'),
by_shape AS (SELECT DISTINCT id FROM {matches("undeclared", "kind", "addons")}),
by_user_id AS (
    SELECT DISTINCT id FROM edges JOIN lines ON input_kind = 'user_id' AND number = user_id
)
"""
