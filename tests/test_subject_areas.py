"""Tests for the fixed-asset and master-data tables across multiple loads, snapshots and windows."""

from datetime import date, datetime, timezone

import pytest

from instep.operators.registry import get_table_specs
from instep.plans import fixed_assets, master_data
from instep.plans.deletes import reconcile_tables
from instep.plans.module_load import ModuleLoad
from instep.plans.transforms import get_next_window, raise_first_failure, run_transform
from tests.support import (
    make_raw_records,
    make_registry,
    make_registry_row,
    collect_rows,
)

HOLDINGS = make_registry_row(
    "FA_001",
    "Holding",
    "ASSETNO NUMERIC, COST NUMERIC, DESCRIPTION STRING, INSERVICEDATE DATE",
    key="ASSETNO",
)
WRITE_DOWNS = make_registry_row(
    "FA_002",
    "Down",
    "ASSETNO NUMERIC, BOOKCODE STRING, CYCLENO BIGNUMERIC, PERIODNO NUMERIC, AMOUNT NUMERIC, "
    "POSTEDDATE DATE",
    key="ASSETNO,BOOKCODE,CYCLENO,PERIODNO",
)
LINKS = make_registry_row(
    "MD_001",
    "Link",
    "LINKID NUMERIC, LINKCHILDID NUMERIC, LINKCODE STRING, LINKPARENTID NUMERIC, "
    "LINKSTARTDATE DATE, LINKENDDATE DATE, LINKSHARE NUMERIC",
    key="LINKID",
)
SITES = make_registry_row(
    "MD_002",
    "Site",
    "SITE_CODE STRING, SITE_NAME STRING, REGION_NAME STRING, FLOOR_AREA NUMERIC",
)


@pytest.fixture
def deliver(spark, store):
    """Return a function that loads records, runs a subject area's steps and returns the run ID.

    Data and key snapshots are both passed as ``{table: records}``.
    """

    def build_raw_records(run_id, records_by_table, extension):
        file_names = {
            table: f"file_erp_{table}-batch.{extension}" for table in records_by_table
        }
        return make_raw_records(
            spark,
            {
                (run_id, file_names[table]): ["h", *records_by_table[table]]
                for table in records_by_table
            },
        )

    def load_and_transform(area, registry, run_id, data, keys=None):
        ModuleLoad(store, registry).run(build_raw_records(run_id, data, "csv"))
        if keys:
            reconcile_tables(store, registry, build_raw_records(run_id, keys, "pecsv"))
        window = get_next_window(store.ledger("AREA"), datetime.now(timezone.utc))
        raise_first_failure(run_transform(store.ledger("AREA"), area.steps(), [window]))
        return window.run_id

    return load_and_transform


def test_only_changed_assets_are_revalued(spark, store, deliver):
    registry = make_registry(spark, HOLDINGS, WRITE_DOWNS)
    area = fixed_assets.FixedAssets(store, *get_table_specs(registry))
    initial_data = {
        "holding": [f"{asset},100,," for asset in range(1, 6)],
        "down": [f"{asset},CORP,,1,10," for asset in range(1, 6)] + ["4,TAX,,1,30,"],
    }
    first_run_id = deliver(
        area, registry, 1, initial_data, {"holding": ["1", "2", "3", "4"]}
    )
    key_snapshot = {
        "holding": ["1", "2", "4", "5"],
        "down": [f"{n},CORP,,1" for n in range(1, 6)],
    }
    second_run_id = deliver(area, registry, 2, {"holding": ["2,150,,"]}, key_snapshot)

    books_df = store.table(area.mart.dataset, fixed_assets.BOOKS).read()
    columns = [
        "asset_no",
        "book_code",
        "adjustment_count",
        "net_book_value",
        "is_retired",
    ]
    assert collect_rows(books_df, *columns, "delete_flag", "etl_proc_wid") == [
        (1, "CORP", 0, 90, False, "N", first_run_id),
        (2, "CORP", 1, 140, False, "N", second_run_id),
        (3, "CORP", 0, 0, True, "N", second_run_id),
        (4, "CORP", 0, 90, False, "N", first_run_id),
        (4, "TAX", 0, 70, False, "Y", first_run_id),
        (5, "CORP", 0, 90, False, "N", second_run_id),
    ]


def test_units_contacts_and_regions_reflect_updates_and_deletes(spark, store, deliver):
    registry = make_registry(spark, LINKS, SITES)
    area = master_data.MasterData(store, *get_table_specs(registry))
    links = [
        "1,30,BRANCH_OF,20,,4712-12-31,",
        "2,20,BRANCH_OF,10,,4712-12-31,",
        "3,7,CONTACT_OF,30,2020-01-01,2021-01-01,",
        "4,7,CONTACT_OF,30,2022-01-01,4712-12-31,",
        "5,8,CONTACT_OF,99,,,",
    ]
    deliver(
        area,
        registry,
        1,
        {"link": links, "site": ["a,,North,1", "b,,South,2", ",,North,9"]},
    )
    units_df = area.mart.live_rows(master_data.UNITS)
    assert collect_rows(units_df) == [(10, 10, 0, 2), (20, 10, 1, 1), (30, 10, 2, 0)]

    deliver(area, registry, 2, {"site": ["b,,North,4"]}, {"link": ["1", "3", "4", "5"]})
    assert collect_rows(area.mart.live_rows(master_data.UNITS)) == [
        (20, 20, 0, 1),
        (30, 20, 1, 0),
    ]
    assert collect_rows(area.mart.live_rows(master_data.CONTACTS)) == [
        (30, 7, 20, date(2020, 1, 1), True),
        (99, 8, 99, None, False),
    ]
    assert collect_rows(area.mart.live_rows(master_data.REGIONS)) == [("North", 2, 5)]
