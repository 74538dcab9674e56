"""DuckDB reference queries for the single-step jobs."""

from addonkeys.plans.inputs_sql import (
    WITH_VIEWS,
    delimited_line_sql,
    owner_expansion_sql,
    split_lines_sql,
)

SOURCE_INLINE = """
SELECT request_id, generate_subscripts(arguments, 1) AS place, unnest(arguments) AS identifier
FROM lookup_requests
"""

DROP_BLANK = (
    "SELECT list_id, line_no, identifier FROM identifier_lines WHERE identifier <> ''"
)

CLASSIFY = f"{WITH_VIEWS} SELECT DISTINCT identifier, kind FROM all_lines"

SELECT_KINDS = f"{CLASSIFY} WHERE kind IN ('id', 'guid')"

ORDER_BY_KIND = f"""{WITH_VIEWS}
SELECT DISTINCT identifier, kind, list_position(['id', 'guid', 'slug'], kind)::BIGINT AS kind_rank
FROM lines ORDER BY kind_rank, identifier
"""

PARTITION = f"{WITH_VIEWS} SELECT identifier, kind FROM undeclared"

LIVE_ADDONS = f"{WITH_VIEWS} SELECT * FROM live"

MATCH_KEYS = f"{WITH_VIEWS} SELECT * FROM addons SEMI JOIN by_shape USING (id)"

PRIMARY_OWNER = f"{WITH_VIEWS} SELECT * FROM addons LEFT JOIN primary_owners USING (id)"

WEBEXTENSION_FILTER = (
    f"{WITH_VIEWS} SELECT * FROM addons SEMI JOIN wx_addons USING (id)"
)

OWNER_EDGES = f"{WITH_VIEWS} SELECT id, user_id, position FROM addons_users JOIN by_guid ON id = addon_id"

OWNED_BY = f"""{WITH_VIEWS}
SELECT id, user_id, guid, slug FROM addons_users JOIN addons ON id = addon_id
WHERE user_id IN (SELECT user_id FROM edges SEMI JOIN by_guid USING (id))
"""

ONE_PER_ADDON = (
    "SELECT addon_id AS id, min(user_id) AS user_id FROM addons_users GROUP BY 1"
)

EXPAND = f"{WITH_VIEWS} SELECT * FROM {owner_expansion_sql('by_slug')}"

EXPAND_WX = f"{EXPAND} SEMI JOIN wx_addons USING (id)"

EXPORT_PLAIN = (
    f"""{WITH_VIEWS} SELECT {split_lines_sql("coalesce(slug, '')")} AS line FROM live"""
)

EXPORT_DELIMITED = f"""{WITH_VIEWS}
SELECT DISTINCT 'id,guid,slug,user_id' AS line FROM records
UNION ALL SELECT {split_lines_sql(delimited_line_sql("id", "guid", "slug", "user_id"))} FROM records
"""

EXPORT_BY_KIND = f"{WITH_VIEWS} SELECT DISTINCT identifier AS line, kind FROM lines"
