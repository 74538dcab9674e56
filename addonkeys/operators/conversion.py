"""Conversion of a single identifier list, in one of three modes.

====================  ==================  ==================  ==========================
..                    :func:`translate`   :func:`list_owners` :func:`expand`
====================  ==================  ==================  ==========================
one row per           matched add-on      ownership row       reachable add-on
``user_id`` is        the primary owner   each owner          smallest involved owner
non-live add-ons      dropped             kept                used only as seeds
WebExtension filter   applied             ignored             on results, not on seeds
====================  ==================  ==================  ==========================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from addonkeys.functions.identifiers import FORMATS
from addonkeys.operators.matching import live, match
from addonkeys.operators.ownership import (
    involved_users,
    deduplicate_addons,
    get_ownership_by_users,
    get_ownership_by_addons,
    with_primary_owner,
)
from addonkeys.operators.partitioning import detect_kind
from addonkeys.operators.webextensions import filter_webextensions
from addonkeys.runtime.sizes import materialize_for_size_stats
from addonkeys.sources.catalog import Catalog


class MixedListError(ValueError):
    """Raised when a list with no declared kind mixes guids with ids or slugs."""


def convert(
    ids: DataFrame,
    catalog: Catalog,
    kind: str = "auto",
    outputs: Sequence[str] = FORMATS,
    by_owner: bool = False,
    wx: bool = False,
    ignore_case: bool = False,
) -> DataFrame:
    """Convert an identifier list, choosing the mode from the options.

    Uses :func:`expand` if ``by_owner`` is set, :func:`list_owners` if ``user_id`` is the only output, and
    :func:`translate` otherwise. ``kind="auto"`` requires an extra pass over the list to detect its kind.
    """
    _validate_outputs(outputs)
    if kind == "auto":
        kind = detect_kind(ids).first().detected_kind
        if kind == "mixed":
            raise MixedListError(
                "The list mixes kinds. Partition it, or pass the kind 'mixed'."
            )
    if by_owner:
        return expand(ids, catalog, kind, outputs, wx, ignore_case)
    if list(outputs) == ["user_id"]:
        return list_owners(ids, catalog, kind, ignore_case)
    return translate(ids, catalog, kind, outputs, wx, ignore_case)


def translate(
    ids: DataFrame,
    catalog: Catalog,
    kind: str,
    outputs: Sequence[str] = FORMATS,
    wx: bool = False,
    ignore_case: bool = False,
) -> DataFrame:
    """Return the live add-ons matching ``ids`` in the requested output formats."""
    addons = match(catalog, ids, kind, ignore_case, outputs, only_live=True)
    if wx:
        addons = filter_webextensions(addons, catalog)
    if "user_id" in outputs:
        addons = with_primary_owner(addons, catalog)
    return project(addons, outputs)


def list_owners(
    ids: DataFrame, catalog: Catalog, kind: str, ignore_case: bool = False
) -> DataFrame:
    """Return the ``user_id`` of every ownership row for the add-ons matching ``ids``."""
    return get_ownership_by_addons(
        match(catalog, ids, kind, ignore_case, ["id"]), catalog
    ).select("user_id")


def expand(
    ids: DataFrame,
    catalog: Catalog,
    kind: str,
    outputs: Sequence[str] = FORMATS,
    wx: bool = False,
    ignore_case: bool = False,
) -> DataFrame:
    """Return the live add-ons of all users who own an add-on matching ``ids``. Expands by one hop only."""
    users = involved_users(
        get_ownership_by_addons(match(catalog, ids, kind, ignore_case, ["id"]), catalog)
    )
    owned_addons = materialize_for_size_stats(
        deduplicate_addons(
            get_ownership_by_users(
                materialize_for_size_stats(users, picked_by=ids), catalog
            )
        ),
        picked_by=ids,
    )
    addons = live(catalog.addons).drop(*{"guid", "slug"} - set(outputs))
    reachable_addons = materialize_for_size_stats(
        addons.join(owned_addons, "id"), picked_by=owned_addons
    )
    return project(
        filter_webextensions(reachable_addons, catalog) if wx else reachable_addons,
        outputs,
        expanded=True,
    )


def project(
    addons: DataFrame, outputs: Sequence[str], expanded: bool = False
) -> DataFrame:
    """Select ``outputs`` in order, keeping duplicates. Expansions with multiple outputs always include ``user_id``."""
    _validate_outputs(outputs)
    append_owner = expanded and len(outputs) > 1 and "user_id" not in outputs
    return (
        addons.select(*outputs, "user_id") if append_owner else addons.select(*outputs)
    )


def _validate_outputs(outputs: Sequence[str]) -> None:
    if not outputs or not set(outputs) <= set(FORMATS):
        raise ValueError(f"Outputs must be one or more of {FORMATS}, not {outputs!r}.")
