"""The master-data warehouse tables: organisational units, their contacts, and sites."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.model import RECORD_ID, RUN_ID, DeltaWindow, Layer, TableSpec
from instep.operators.graph import connected_components, shortest_paths
from instep.operators.merge import KeySet, get_latest_per_key
from instep.operators.warehouse import DELETE_FLAG
from instep.plans.marts import Mart, filter_inserted_in_window
from instep.plans.transforms import Step
from instep.plans.writes import SOURCE_VERSION, source_version
from instep.sources.store import Store
from instep.sources.table import Table

ORG_LINKS = "DW_MD_ORG_LINKS"
UNITS = "DW_MD_UNITS"
CONTACTS = "DW_MD_CONTACTS"
SITES = "DW_MD_SITES"
REGIONS = "DW_MD_REGIONS"

# Link types for an organisation's branches and contacts, and the sentinel end date of open links.
BRANCH_LINK = "BRANCH_OF"
CONTACT_LINK = "CONTACT_OF"
OPEN_END_DATE = date(4712, 12, 31)

# Source-to-warehouse column mappings for the replicated links and the site report.
LINK_COLUMNS = {
    "LINKID": "link_id",
    "LINKCODE": "link_code",
    "LINKCHILDID": "child_id",
    "LINKPARENTID": "parent_id",
    "LINKSHARE": "share",
    "LINKSTARTDATE": "start_date",
    "LINKENDDATE": "end_date",
}
SITE_COLUMNS = {
    "SITE_CODE": "site_code",
    "SITE_NAME": "site_name",
    "REGION_NAME": "region_name",
    "FLOOR_AREA": "floor_area",
}


def select_org_links(current_df: DataFrame) -> DataFrame:
    """Select the replicated link columns and rename them to their warehouse names."""
    return current_df.select(*LINK_COLUMNS).toDF(*LINK_COLUMNS.values())


def find_org_ancestors(links_df: DataFrame) -> DataFrame:
    """Return each organisation's ancestors along open branch links, with the distance to each."""
    paths_df = shortest_paths(_open_branch_edges(links_df))
    return paths_df.withColumnsRenamed({"src": "org_id", "dst": "ancestor_id"})


def _open_branch_edges(links_df: DataFrame) -> DataFrame:
    branches_df = links_df.filter(
        (F.col("link_code") == BRANCH_LINK) & (F.col("end_date") == OPEN_END_DATE)
    )
    return branches_df.select("child_id", "parent_id").toDF("src", "dst").dropna()


def _find_changed_hierarchies(links_table: Table, since_version: int) -> KeySet:
    """Return the endpoints of added or removed branch edges and all units now connected to them."""
    link_dfs = (
        links_table.read(),
        *links_table.changes_between(since_version, links_table.version().number),
    )
    is_active = F.col(DELETE_FLAG) == "N"
    active_df, added_df, removed_df = (
        _open_branch_edges(df.filter(is_active)) for df in link_dfs
    )
    changed_edges_df = added_df.subtract(removed_df).union(
        removed_df.subtract(added_df)
    )
    endpoints_df = changed_edges_df.select(
        F.explode(F.array("src", "dst")).alias("node")
    )
    components_df = connected_components(active_df)
    roots_df = endpoints_df.join(components_df, "node", "left").select(
        F.coalesce("root", "node").alias("root")
    )
    members_df = components_df.join(roots_df.distinct(), "root").select("node")
    return KeySet(roots_df.union(members_df).toDF("org_id"), ["org_id"])


@dataclass(frozen=True)
class MasterData:
    """The master-data transform: two load steps, each followed by its dependent post-load steps."""

    store: Store
    links: TableSpec
    sites: TableSpec

    @property
    def mart(self) -> Mart:
        return Mart(self.store, "master_data")

    def steps(self) -> dict[str, Step]:
        """Return the steps in execution order for :func:`instep.plans.transforms.run_transform`."""
        return {
            ORG_LINKS: self.load_links,
            UNITS: self.place_units,
            CONTACTS: self.list_contacts,
            SITES: self.load_sites,
            REGIONS: self.total_regions,
        }

    def load_links(self, window: DeltaWindow) -> None:
        """Load one row per link between two parties, soft-deleting links deleted at the source."""
        projection = {
            target_col: F.col(source_col)
            for source_col, target_col in LINK_COLUMNS.items()
        }
        self.mart.follow(ORG_LINKS, self.links, projection, ["link_id"], window)

    def place_units(self, window: DeltaWindow) -> None:
        """Compute each unit's farthest ancestor, depth and descendant count.

        After the initial load, only hierarchies whose links have changed are recomputed.
        """
        links_table, units_table = (
            self.store.table(self.mart.dataset, name) for name in (ORG_LINKS, UNITS)
        )
        links_df = self.mart.live_rows(ORG_LINKS)
        scope = None
        if since_version := source_version(units_table):
            scope = _find_changed_hierarchies(links_table, since_version)
            links_df = scope.matching(links_df.withColumn("org_id", F.col("child_id")))
        paths_df = find_org_ancestors(links_df)
        ancestors_df = paths_df.select(
            "org_id", F.struct("distance", "ancestor_id").alias("above")
        )
        descendants_df = paths_df.select("ancestor_id", "org_id").toDF(
            "org_id", "below"
        )
        units_df = (
            ancestors_df.unionByName(descendants_df, allowMissingColumns=True)
            .groupBy("org_id")
            .agg(
                F.coalesce(F.max("above")["ancestor_id"], "org_id").alias("top_org_id"),
                F.coalesce(F.max("above")["distance"], F.lit(0)).alias("depth"),
                F.count("below").alias("branch_count"),
            )
        )
        properties = {SOURCE_VERSION: links_table.version().number}
        self.mart.mirror(UNITS, units_df, ["org_id"], window, scope, **properties)

    def list_contacts(self, window: DeltaWindow) -> None:
        """Compute the start date, active flag and top-level unit per organisation and contact."""
        links_df = self.mart.live_rows(ORG_LINKS).filter(
            F.col("link_code") == CONTACT_LINK
        )
        key_mapping = {"parent_id": "org_id", "child_id": "contact_id"}
        contacts_df = (
            links_df.dropna(subset=list(key_mapping))
            .withColumnsRenamed(key_mapping)
            .join(self.mart.live_rows(UNITS), "org_id", "left")
            .groupBy(*key_mapping.values())
            .agg(
                F.coalesce(F.max("top_org_id"), "org_id").alias("top_org_id"),
                F.min("start_date").alias("contact_since"),
                F.bool_or(F.col("end_date").eqNullSafe(OPEN_END_DATE)).alias(
                    "is_active"
                ),
            )
        )
        self.mart.mirror(CONTACTS, contacts_df, list(key_mapping.values()), window)

    def load_sites(self, window: DeltaWindow) -> None:
        """Upsert the latest row per site, read from history because the report has no key."""
        history_df = (
            self.store.layer(self.sites, Layer.HISTORY)
            .read()
            .dropna(subset=["SITE_CODE"])
        )
        versions_df = KeySet(
            filter_inserted_in_window(history_df, window), ["SITE_CODE"]
        ).matching(history_df)
        order_cols = [RUN_ID, RECORD_ID]
        latest_df = get_latest_per_key(
            versions_df.select(*SITE_COLUMNS, *order_cols), ["SITE_CODE"], order_cols
        )
        sites_df = latest_df.select(*SITE_COLUMNS).toDF(*SITE_COLUMNS.values())
        self.mart.upsert(SITES, sites_df, ["site_code"], window)

    def total_regions(self, window: DeltaWindow) -> None:
        """Aggregate the site count and total floor area by region."""
        aggregations = [
            F.count("*").alias("site_count"),
            F.sum("floor_area").alias("floor_area"),
        ]
        regions_df = (
            self.mart.live_rows(SITES).groupBy("region_name").agg(*aggregations)
        )
        self.mart.mirror(REGIONS, regions_df, ["region_name"], window)
