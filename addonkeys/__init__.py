"""Resolve add-on identifiers in bulk with Spark: classify, convert, expand by owner and export."""

from addonkeys.functions.identifiers import FORMATS, KINDS
from addonkeys.operators.conversion import (
    MixedListError,
    convert,
    expand,
    list_owners,
    translate,
)
from addonkeys.operators.misses import shortfall, unmatched
from addonkeys.operators.partitioning import (
    classify,
    detect_kind,
    kind_counts,
    partition,
)
from addonkeys.session import build_session
from addonkeys.sinks.exports import write_by_kind, write_lines
from addonkeys.sources.catalog import Catalog
from addonkeys.sources.lists import identifiers_from, read_identifiers

__all__ = [
    "FORMATS",
    "KINDS",
    "Catalog",
    "MixedListError",
    "build_session",
    "classify",
    "convert",
    "detect_kind",
    "expand",
    "identifiers_from",
    "kind_counts",
    "list_owners",
    "partition",
    "read_identifiers",
    "shortfall",
    "translate",
    "unmatched",
    "write_by_kind",
    "write_lines",
]
