"""A stored table of list conversions that can be populated incrementally over several runs."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, struct

from addonkeys.functions.identifiers import KINDS
from addonkeys.operators.lists import convert_declared_lists
from addonkeys.runtime.scratch import materialize, scratch_scope
from addonkeys.runtime.skew import salted_lookup_join
from addonkeys.sinks.stored import StoredTable
from addonkeys.sources.catalog import Catalog


class ConvertedListStore:
    """Stores conversions in ``results``, keyed by ``list_id, id``, and completed list IDs in ``finished``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        schema = "list_id bigint, id bigint, commit bigint, guid string, slug string, user_id bigint"
        self.results = StoredTable(spark, f"{folder}/results", schema, self._newest)
        self.finished = StoredTable(spark, f"{folder}/finished", "list_id bigint")

    def read(self) -> DataFrame:
        """``list_id, id, guid, slug, user_id`` for the lists converted so far."""
        return self.results.read().drop("commit")

    def convert(
        self,
        lines: DataFrame,
        catalog: Catalog,
        n_waves: int = 1,
        max_waves: int | None = None,
    ) -> None:
        """Convert the pending lists that declare their input kind.

        Lists are processed in ``n_waves`` batches. Each batch scans the catalog once, and an
        interruption loses at most one batch. ``max_waves`` limits the batches per run to fit a time
        budget. A batch's results are committed before its lists are marked as finished, so if the
        job fails between the two writes, the next run upserts them.
        """
        declared_df = lines.filter(col("input_kind").isin(*KINDS)).select(
            "list_id", "input_kind", "identifier"
        )
        finished_ids = self.finished.read()
        with scratch_scope(self.spark):
            pending_ids = materialize(
                declared_df.select("list_id")
                .distinct()
                .join(finished_ids, "list_id", "left_anti")
            )
            for batch_filter in _list_id_range_filters(pending_ids, n_waves)[
                :max_waves
            ]:
                batch_df = declared_df.filter(batch_filter)
                if not finished_ids.filter(batch_filter).isEmpty():
                    batch_df = salted_lookup_join(
                        batch_df,
                        pending_ids.filter(batch_filter),
                        ["list_id"],
                        "left_semi",
                    )
                commit = lit(self.results.next_commit()).cast("bigint")
                self.results.add(
                    convert_declared_lists(batch_df, catalog).withColumn(
                        "commit", commit
                    )
                )
                self.finished.add(pending_ids.filter(batch_filter))

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        latest_record = F.max(struct("commit", "guid", "slug", "user_id")).alias(
            "newest"
        )
        return (
            df.groupBy("list_id", "id")
            .agg(latest_record)
            .select("list_id", "id", "newest.*")
        )


def _list_id_range_filters(list_ids: DataFrame, n_waves: int) -> list[Column]:
    """Build ``list_id`` range filters with roughly equal list counts. Range filters allow file skipping."""
    fractions = [i / n_waves for i in range(n_waves)]
    min_id, quantiles = list_ids.agg(
        F.min("list_id"), percentile_approx("list_id", fractions)
    ).first()
    if min_id is None:
        return []
    list_id = col("list_id")
    cumulative_filters = [
        list_id < min_id,
        *[list_id <= bound for bound in sorted(set(quantiles[1:]))],
        lit(True),
    ]
    return [current & ~previous for previous, current in pairwise(cumulative_filters)]
