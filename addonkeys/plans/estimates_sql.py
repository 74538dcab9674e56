"""DuckDB reference queries for the exact values that the estimation jobs approximate."""

from addonkeys.plans.inputs_sql import WITH_VIEWS

EXACT_DISTINCT_IDENTIFIERS = f"""{WITH_VIEWS}
SELECT input_kind, strftime(make_timestamp(epoch_us(sent_at)), '%Y-%m-%d') AS period,
    count(DISTINCT identifier) AS n_distinct
FROM lines GROUP BY ALL
UNION ALL SELECT input_kind, 'all', count(DISTINCT identifier) FROM lines GROUP BY 1
"""

EXACT_IDENTIFIER_COUNTS = """
SELECT identifier, count(*) AS n_rows FROM identifier_lines WHERE identifier <> '' GROUP BY 1
"""

EXACT_LIVE_GUIDS = f"""{WITH_VIEWS}
SELECT DISTINCT identifier, identifier IN (SELECT guid FROM live) AS is_live FROM lines
"""

EXACT_EXPANSION_SIZES = f"""{WITH_VIEWS},
involved AS (SELECT DISTINCT list_id, user_id FROM hits JOIN edges USING (id)),
reached AS (SELECT list_id, id FROM involved JOIN edges USING (user_id) SEMI JOIN live USING (id))
SELECT list_id, count(DISTINCT id) AS n_reached
FROM (SELECT DISTINCT list_id FROM declared) LEFT JOIN reached USING (list_id) GROUP BY 1
"""
