"""DuckDB reference queries for the conversion jobs."""

from addonkeys.plans.inputs_sql import WITH_VIEWS, owner_expansion_sql

TRANSLATE_GUID = f"{WITH_VIEWS} SELECT * FROM records SEMI JOIN by_guid USING (id)"

TRANSLATE_ID = f"{WITH_VIEWS} SELECT guid FROM live SEMI JOIN by_id USING (id)"

TRANSLATE_SLUG = f"{WITH_VIEWS} SELECT id FROM live SEMI JOIN by_slug USING (id)"

TRANSLATE_USER_ID = (
    f"{WITH_VIEWS} SELECT * FROM records SEMI JOIN by_user_id USING (id)"
)

TRANSLATE_WX = f"{TRANSLATE_GUID} SEMI JOIN wx_addons USING (id)"

LIST_OWNERS = (
    f"{WITH_VIEWS} SELECT user_id FROM addons_users JOIN by_id ON id = addon_id"
)

EXPAND_BY_OWNER = f"{WITH_VIEWS} SELECT * FROM {owner_expansion_sql('by_guid')}"

EXPAND_BY_OWNER_WX = f"""{WITH_VIEWS}
SELECT id, slug, user_id FROM {owner_expansion_sql("by_id")} SEMI JOIN wx_addons USING (id)
"""

EXPAND_USER_IDS = f"{WITH_VIEWS} SELECT * FROM {owner_expansion_sql('by_user_id')}"

EXPAND_MIXED_TO_GUIDS = f"""{WITH_VIEWS}
SELECT DISTINCT guid FROM {owner_expansion_sql("by_shape")} SEMI JOIN wx_addons USING (id)
"""

TRANSLATE_IGNORE_CASE = f"""{WITH_VIEWS},
names AS (
    SELECT 'guid' AS input_kind, guid AS name, * FROM live
    UNION ALL SELECT 'slug', slug, * FROM live
)
SELECT n.input_kind, id, guid, slug, bool_or(identifier = name) AS exact_match
FROM lines l JOIN names n ON l.input_kind = n.input_kind AND lower(identifier) = lower(name)
GROUP BY ALL
"""
