"""DuckDB reference queries for the catalog jobs."""

from addonkeys.plans.inputs_sql import WITH_VIEWS
from addonkeys.sources.catalog import CATALOG_TABLES
from addonkeys.sources.tables import COLUMNS

CATALOG_SCAN = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_distinct_rows,
        count(DISTINCT {next(iter(COLUMNS[table]))}) AS n_keys,
        count(*) FILTER ({" IS NULL OR ".join(COLUMNS[table])} IS NULL) AS n_rows_with_null
    FROM {table}
    """ for table in CATALOG_TABLES)

CATALOG_LOAD = CATALOG_SCAN

_WITH_NAMES = f"""{WITH_VIEWS},
names AS (
    SELECT 'id' AS kind, id::VARCHAR AS identifier, * FROM records
    UNION ALL SELECT 'guid', guid, * FROM records WHERE guid <> ''
    UNION ALL SELECT 'slug', slug, * FROM records WHERE slug <> ''
)
"""

CROSSWALK_TABLE = f"""{_WITH_NAMES}
SELECT *, id IN (SELECT id FROM wx_addons) AS has_webextension FROM names
"""

AMBIGUOUS_IDENTIFIERS = f"""{_WITH_NAMES}
SELECT identifier, count(DISTINCT id) AS n_addons, count(*) FILTER (kind = 'id') AS n_as_id,
    count(*) FILTER (kind = 'guid') AS n_as_guid, count(*) FILTER (kind = 'slug') AS n_as_slug,
    min(id) AS min_id, max(id) AS max_id
FROM names GROUP BY 1 HAVING n_addons > 1
"""

CATALOG_AUDIT = """
WITH owned AS (SELECT * FROM addons JOIN addons_users ON addon_id = id)
SELECT 'no_guid' AS fault, id AS subject_id FROM addons WHERE guid IS NULL
UNION SELECT 'no_owner', id FROM addons ANTI JOIN owned USING (id)
UNION SELECT 'no_primary_owner', id FROM owned GROUP BY id HAVING NOT bool_or(position = 0)
UNION SELECT 'several_primary_owners', id FROM owned WHERE position = 0
    GROUP BY id HAVING count(DISTINCT user_id) > 1
UNION SELECT 'repeated_owner', id FROM owned GROUP BY id, user_id HAVING count(*) > 1
UNION SELECT 'no_version', id FROM addons WHERE id NOT IN (SELECT addon_id FROM addon_versions)
UNION SELECT 'orphan_version', id FROM addon_versions WHERE addon_id NOT IN (SELECT id FROM addons)
UNION SELECT 'no_file', id FROM addon_versions WHERE id NOT IN (SELECT version_id FROM version_files)
UNION SELECT 'orphan_ownership', addon_id FROM addons_users
    WHERE addon_id NOT IN (SELECT id FROM addons)
UNION SELECT 'orphan_file', version_id FROM version_files
    WHERE version_id NOT IN (SELECT id FROM addon_versions)
"""

WEBEXTENSION_COVERAGE = f"""{WITH_VIEWS},
versions AS (
    SELECT v.id AS version_id, addon_id, count(f.version_id) AS n_files,
        count(*) FILTER (is_webextension = 1) > 0 AS is_wx
    FROM addon_versions v LEFT JOIN version_files f ON f.version_id = v.id GROUP BY 1, 2
)
SELECT id, count(version_id) AS n_versions, coalesce(sum(n_files), 0)::BIGINT AS n_files,
    count(*) FILTER (is_wx) AS n_wx_versions, min(version_id) FILTER (is_wx) AS first_wx_version_id,
    arg_max(is_wx, version_id) AS latest_is_wx
FROM live LEFT JOIN versions ON addon_id = id GROUP BY id
"""
