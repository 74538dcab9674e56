"""DuckDB reference queries for the jobs that partition lines by identifier format."""

from addonkeys.plans.inputs_sql import COUNTS_BY_KIND, DETECTED_KIND, WITH_VIEWS

PARTITION_LISTS = f"{WITH_VIEWS} SELECT list_id, line_no, identifier, kind FROM lines"

PARTITION_FLAT = f"""{WITH_VIEWS}
SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY kind = 'guid', line_no) AS place,
    kind, identifier
FROM lines WHERE kind <> 'slug'
"""

KIND_COUNTS = f"""{WITH_VIEWS}
SELECT {COUNTS_BY_KIND}, count(*) FILTER (kind IS NULL) AS n_blank FROM all_lines
"""

DETECT_KIND = f"""{WITH_VIEWS}
SELECT list_id, {DETECTED_KIND} AS detected_kind, {COUNTS_BY_KIND} FROM all_lines GROUP BY 1
"""
