"""End-to-end loads from a directory of source tables into an empty scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.mart.report import REPORT_KEY
from strongroom.ods.payments import copy_payments
from strongroom.plans.backout import roll_back_year
from strongroom.plans.erasure import get_deleted_users, erase_phones
from strongroom.plans.reload import (
    filter_on_time_deliveries,
    reload_years,
    count_rows_by_year,
)
from strongroom.runs import (
    LAST_RUN_YEAR,
    PAYMENT_YEARS,
    USER_YEARS,
    payment_years_until,
    user_years_until,
)
from strongroom.sources.tables import read_source, read_sources
from strongroom.storage.scratch import as_table
from strongroom.storage.warehouse import Warehouse
from strongroom.vault.inherited import INHERITED_SAT_USER, overwrite_sharded_table
from strongroom.vault.model import LEGACY_VAULT, PAYMENT_VAULT, REPORT_VAULT, Vault


def user_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load payments and the user satellite, then erase deleted users' phone numbers from both."""
    feed, satellite, changes = read_sources(
        spark, source_dir, "stg_payment", "sat_user_stored", "mdm_user_change"
    )
    warehouse = Warehouse.in_scratch(spark)
    copy_payments(warehouse, feed)
    overwrite_sharded_table(warehouse, INHERITED_SAT_USER, satellite)
    return erase_phones(warehouse, get_deleted_users(changes))
