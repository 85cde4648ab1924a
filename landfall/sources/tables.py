"""Reading the lake's input tables.

A lake root holds one Parquet dataset per table, ``<root>/<name>.parquet``:
the landing-zone listing and file contents, the parameter registries, the
four stored ``ASSETREF`` tables and the code lists of the data mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_FILES = "landing_files"
FILE_LINES = "file_lines"
REGISTRY_LINES = "registry_lines"
EQUIPMENT = "equipment"
ASSET_MODELS = "asset_models"
COMPANIES = "companies"
LOCATIONS = "locations"
CODE_LISTS = "code_lists"

# Stored tables of the ASSETREF application: table token -> (table, key column).
STORED_TABLES = {
    "EQPHYS": (EQUIPMENT, "own_resource_uuid"),
    "MODELDEF": (ASSET_MODELS, "model_uuid"),
    "COMPANY": (COMPANIES, "company_uuid"),
    "CALOCATION": (LOCATIONS, "location_uuid"),
}
STORED_APP = "ASSETREF"

# Column order and types of the stored tables, as declared to readers.
LOCATIONS_SCHEMA = (
    "location_uuid string, location_name string, address_1 string, city string, "
    "z_id_tririga string, z_usage int, site_id int, country int, "
    "last_update_user string, last_update_date int"
)
COMPANIES_SCHEMA = (
    "company_uuid string, parent_company_uuid string, company_name string, inactive int, "
    "description string, company_type int, alias string, month_fiscal_year_ends int, "
    "web_address string, creation_user string, creation_date int, last_update_user string, "
    "location_uuid string, version_number int, last_update_date int, delete_time int, "
    "source_type_id int, auto_rep_version string, tenant string, employee_count int, "
    "asset_count int, duplicate_with_uuid string, division_id int"
)
ASSET_MODELS_SCHEMA = (
    "model_uuid string, manufacturer_uuid string, name string, description string, "
    "inactive int, z_code string, z_autre_code string, z_com_flag int, z_cryptable int, "
    "z_inventoriable int, z_lot int, z_prd_stock_sec int, z_famille_hw int, class_id int, "
    "z_typologie int, z_val_obso int, z_date_maj_score int, z_model_asset string, "
    "z_type_asset string, last_update_user string, last_update_date int"
)


def table_path(root: str, name: str) -> str:
    """Location of a table under a lake root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of a lake root."""
    return spark.read.parquet(table_path(root, name))


def stored_table(spark: SparkSession, root: str, token: str) -> DataFrame:
    """The stored ASSETREF table behind a delivery table token."""
    name, _ = STORED_TABLES[token]
    return read_table(spark, root, name)
