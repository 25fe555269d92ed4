"""Build the fixed-asset warehouse tables from the replicated holdings and write-downs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.functions.keys import normalize_key
from instep.functions.types import NUMERIC, exact_difference
from instep.model import DELETED, DeltaWindow, Layer, TableSpec
from instep.operators.history import build_version_intervals
from instep.operators.layers import union_with_defaults
from instep.operators.merge import KeySet
from instep.operators.warehouse import INTEGRATION_ID
from instep.plans.marts import Mart, filter_updated_in_window
from instep.plans.transforms import Step
from instep.sources.store import Store

ADDITIONS = "DW_FA_ADDITIONS"
ADJUSTMENTS = "DW_FA_ADJUSTMENTS"
DEPRECIATION = "DW_FA_DEPRECIATION"
RETIREMENTS = "DW_FA_RETIREMENTS"
BOOKS = "DW_FA_BOOKS"


def _asset_no() -> Column:
    return normalize_key(F.col("ASSETNO"), NUMERIC).alias("asset_no")


@dataclass(frozen=True)
class FixedAssets:
    """Four load steps and a post-load step that computes net book value per asset and book."""

    store: Store
    holdings: TableSpec
    write_downs: TableSpec

    @property
    def mart(self) -> Mart:
        return Mart(self.store, "fixed_assets")

    def steps(self) -> dict[str, Step]:
        """Return the steps in execution order for :func:`instep.plans.transforms.run_transform`."""
        return {
            ADDITIONS: self.load_additions,
            ADJUSTMENTS: self.load_adjustments,
            DEPRECIATION: self.load_depreciation,
            RETIREMENTS: self.load_retirements,
            BOOKS: self.value_books,
        }

    def _current(self, spec: TableSpec) -> DataFrame:
        return self.store.layer(spec, Layer.CURRENT).read()

    def load_additions(self, window: DeltaWindow) -> None:
        """Upsert one row per asset ever acquired, with its current cost."""
        additions_df = filter_updated_in_window(
            self._current(self.holdings), window
        ).select(
            _asset_no(),
            F.col("DESCRIPTION").alias("description"),
            F.col("INSERVICEDATE").alias("in_service_date"),
            F.col("COST").alias("cost"),
        )
        self.mart.upsert(ADDITIONS, additions_df, ["asset_no"], window)

    def load_adjustments(self, window: DeltaWindow) -> None:
        """Upsert one row per asset cost change. Only the history layer records these changes."""
        changed_keys = KeySet(
            filter_updated_in_window(self._current(self.holdings), window),
            self.holdings.keys,
        )
        history_df = self.store.layer(self.holdings, Layer.HISTORY).read()
        periods_df = build_version_intervals(
            changed_keys.matching(history_df), self.holdings, ["COST"]
        )
        asset_window = Window.partitionBy(INTEGRATION_ID).orderBy("period_no")
        adjustments_df = periods_df.select(
            F.col(INTEGRATION_ID).cast(NUMERIC).alias("asset_no"),
            (F.col("period_no") - 1).alias("adjustment_no"),
            F.col("valid_from").alias("adjusted_at"),
            F.lag("COST").over(asset_window).alias("old_cost"),
            F.col("COST").alias("new_cost"),
        ).filter(F.col("adjustment_no") > 0)
        self.mart.upsert(
            ADJUSTMENTS, adjustments_df, ["asset_no", "adjustment_no"], window
        )

    def load_depreciation(self, window: DeltaWindow) -> None:
        """Load one row per write-down, soft-deleting those removed from the source."""
        column_mapping = {
            "asset_no": _asset_no(),
            "book_code": F.col("BOOKCODE"),
            "cycle_no": F.col("CYCLENO"),
            "period_no": F.col("PERIODNO"),
            "posted_date": F.col("POSTEDDATE"),
            "amount": F.col("AMOUNT"),
        }
        keys = ["asset_no", "book_code", "cycle_no", "period_no"]
        self.mart.follow(DEPRECIATION, self.write_downs, column_mapping, keys, window)

    def load_retirements(self, window: DeltaWindow) -> None:
        """Load one row per asset deleted from the source, with its last known cost."""
        deleted_df = self._current(self.holdings).filter(F.col(DELETED) == "Y")
        retirements_df = deleted_df.select(
            _asset_no(), F.col("COST").alias("cost_retired")
        )
        self.mart.mirror(RETIREMENTS, retirements_df, ["asset_no"], window)

    def value_books(self, window: DeltaWindow) -> None:
        """Compute cost, accumulated depreciation and net book value per asset and book.

        Retired assets have a net book value of zero. Only assets modified by the load steps since
        the window's start are recomputed.
        """
        changed_keys = window.start and self._assets_touched(window.start)

        def read_active_rows(table_name: str) -> DataFrame:
            df = self.mart.live_rows(table_name)
            return changed_keys.matching(df) if changed_keys else df

        zero = F.lit(0).cast(NUMERIC)
        depreciation_df = (
            read_active_rows(DEPRECIATION)
            .groupBy("asset_no", "book_code")
            .agg(
                F.coalesce(F.sum("amount"), zero).alias("accumulated_depreciation"),
                F.max("posted_date").alias("last_posted_date"),
            )
        )
        adjustments_df = read_active_rows(ADJUSTMENTS).groupBy("asset_no").count()
        retirements_df = read_active_rows(RETIREMENTS).withColumn(
            "retired", F.lit(True)
        )
        is_retired = F.col("retired").isNotNull()
        net_book_value = exact_difference(
            F.col("cost"), F.col("accumulated_depreciation")
        )
        books_df = (
            depreciation_df.join(read_active_rows(ADDITIONS), "asset_no", "left")
            .join(adjustments_df, "asset_no", "left")
            .join(retirements_df, "asset_no", "left")
            .select(
                "asset_no",
                "book_code",
                "cost",
                F.coalesce("count", F.lit(0)).alias("adjustment_count"),
                "accumulated_depreciation",
                "last_posted_date",
                F.when(is_retired, zero)
                .otherwise(net_book_value)
                .alias("net_book_value"),
                is_retired.alias("is_retired"),
            )
        )
        self.mart.mirror(
            BOOKS, books_df, ["asset_no", "book_code"], window, changed_keys
        )

    def _assets_touched(self, since: datetime) -> KeySet:
        tables = (ADDITIONS, ADJUSTMENTS, DEPRECIATION, RETIREMENTS)
        asset_dfs = (
            self.mart.touched_since(name, since).select("asset_no") for name in tables
        )
        return KeySet(union_with_defaults(asset_dfs), ["asset_no"])
