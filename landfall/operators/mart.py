"""Data-mart dimensions built from the stored tables and the code lists.

Every lookup is a left equi-join on the code's ``id`` against one list of
``code_lists``; retired codes (``del = 1``) still match and an id listed twice
multiplies rows, as plain join semantics say. Flags go through the boolean
list and default to 0. Epochs become UTC date-time text.

``code_lists`` does not grow with the data (a few hundred rows), so lookups
are broadcast; the stored tables are never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.time import epoch_to_text

BOOL_LIST = "booltab"
MANUFACTURER_TYPE = 1000011

# The eight code dimensions: dimension name -> code list it publishes.
CODE_DIMENSIONS = {
    "dim_environment": "zenv",
    "dim_family": "caresourcefamily",
    "dim_business_level_1": "zproputil1",
    "dim_business_level_2": "zproputil2",
    "dim_country": "zsalle",
    "dim_upm": "zupm",
    "dim_usage": "zusage",
    "dim_status": "caresourcestatus",
}

# Model lookup codes: column -> code list.
MODEL_LOOKUPS = {
    "z_famille_hw": "zfamillehw",
    "class_id": "caresourceclass",
    "z_typologie": "ztypologie",
    "z_val_obso": "zvalobso",
}
MODEL_FLAGS = ["z_com_flag", "z_cryptable", "z_inventoriable", "z_lot", "z_prd_stock_sec"]

# Location lookup codes: column -> code list.
LOCATION_LOOKUPS = {"site_id": "casite", "country": "cacountry", "z_usage": "zusage"}

# Equipment lookup codes: column -> code list (the column's name without '_').
EQUIPMENT_LOOKUPS = {
    "z_lot_ferraillage": "zferraillage",
    "z_metier_util_assoc": "zmetier",
    "z_meo": "zmeo",
    "z_nature_decom": "znatdecom",
    "z_perim_oper": "zperimoper",
    "z_proprietaire_1": "zproputil1",
    "z_proprietaire_2": "zproputil2",
    "z_statut_validite": "zstatutvalidite",
    "z_type_utilisation": "ztypeutilisation",
    "z_type_maintenance": "ztypemaintenance",
    "z_type_achat": "ztypeachat",
    "z_entite_juridique": "zentitejuridique",
    "z_destination": "zdestination",
}
EQUIPMENT_FLAGS = [
    "z_a_controler_rma", "z_a_sauvegarder", "z_a_superviser", "z_auth_acs",
    "z_heberge_sec", "z_inventoriable", "z_mise_en_production",
]
EPOCH_COLUMNS = [
    "z_date_prem_tension", "z_date_der_detect", "z_date_livraison", "z_date_mes",
    "z_date_integ_maint", "z_date_etape1", "z_date_etape2", "z_date_etape3",
    "z_date_etape4", "z_date_etape5", "z_date_etape6", "z_date_etape7",
    "z_date_etape8", "z_date_etape9", "z_date_fin_amorti", "z_date_sortie_ierp",
]

# The equipment dimension's columns by how they are made, as output name -> equipment column.
# Values taken over as they are:
EQUIPMENT_VALUES = {
    "equipment_uuid": "own_resource_uuid", "alternate_code": "z_autre_code", "criticality": "z_criticite",
    "primary_dns_name": "z_dns_principal", "project": "z_nom_projet", "project_code": "z_code_projet",
    "hardware_architecture": "z_architecture", "cpu_model": "z_modele_proc", "cpu_count": "z_nb_cpu",
    "cores_per_cpu": "z_nb_core_cpu", "cpu_frequency": "z_frequence_proc", "memory_size": "z_memoire",
    "processing_power": "z_tpmc_mips", "first_management_card": "z_carte_mngt1",
    "second_management_card": "z_carte_mngt2", "inventory_no": "z_num_inventaire",
    "tracking_no": "z_num_tracking", "smtb_no": "z_num_smtb", "bsd_no": "z_reference_bsd",
    "pallet_no": "z_reference_palette", "maintenance_no": "z_ref_maintenance", "order_no": "z_ref_commande",
    "order_line_no": "z_num_ligne_commande", "depreciation_period": "z_duree_amortissement",
    "erp_exit_comment": "z_comment_sortie_ierp",
}
# Epochs as date text:
EQUIPMENT_DATES = {
    "delivered_at": "z_date_livraison", "powered_on_at": "z_date_prem_tension",
    "in_service_at": "z_date_mes", "maintained_from": "z_date_integ_maint", "last_seen_at": "z_date_der_detect",
    **{f"disposal_step_{n}_at": f"z_date_etape{n}" for n in range(1, 10)},
    "depreciated_at": "z_date_fin_amorti", "erp_exit_at": "z_date_sortie_ierp",
}
# Value of the boolean list, or 0:
EQUIPMENT_SWITCHES = {
    "needs_return_check": "z_a_controler_rma", "needs_backup": "z_a_sauvegarder",
    "needs_monitoring": "z_a_superviser", "uses_acs_login": "z_auth_acs", "is_hosted_only": "z_heberge_sec",
    "is_inventoried": "z_inventoriable", "is_in_production": "z_mise_en_production",
}
# Codes: the id under ``<name>_id`` and the label under the name, null when the list lacks the code.
EQUIPMENT_CODES = {
    "scrap_batch": "z_lot_ferraillage", "disposal_kind": "z_nature_decom", "acquired_by": "z_type_achat",
    "maintenance_plan": "z_type_maintenance", "used_for": "z_type_utilisation",
    "validity": "z_statut_validite", "bound_for": "z_destination", "main_owner": "z_proprietaire_1",
    "second_owner": "z_proprietaire_2", "company_entity": "z_entite_juridique",
    "user_business": "z_metier_util_assoc", "operating_scope": "z_perim_oper", "works_by": "z_meo",
}


def code_list(code_lists: DataFrame, name: str) -> DataFrame:
    """One lookup list: ``id`` and ``sym``, retired and repeated ids kept."""
    return code_lists.filter(F.col("list_name") == F.lit(name)).select("id", "sym")


def with_lookup(df: DataFrame, code_lists: DataFrame, code_col: str, list_name: str,
                prefix: str) -> DataFrame:
    """Left-join a list on a code column, adding ``<prefix>_id`` and ``<prefix>_sym``."""
    lk = code_list(code_lists, list_name).select(
        F.col("id").alias(f"{prefix}_id"), F.col("sym").alias(f"{prefix}_sym")
    )
    return df.join(lk, F.col(f"`{code_col}`") == F.col(f"{prefix}_id"), "left")


def flag_value(prefix: str) -> Column:
    """A flag's value when the boolean list has it, else 0."""
    return F.coalesce(F.col(f"{prefix}_id"), F.lit(0)).cast("int")


def class_part(label: Column, which: int) -> Column:
    """First (1) or last (-1) dot-separated part of a label; null without a dot."""
    return F.when(F.locate(".", label) != 0, F.substring_index(label, ".", which))


def join_required_lookup(models: DataFrame, companies: DataFrame) -> DataFrame:
    """Models with their manufacturer's name; models with no matching company drop out."""
    comp = companies.select(F.col("company_uuid"), F.col("company_name").alias("manufacturer_name"))
    return models.join(comp, models["manufacturer_uuid"] == comp["company_uuid"], "inner").select(
        "model_uuid", "manufacturer_uuid", "manufacturer_name"
    )


def join_optional_lookups(models: DataFrame, code_lists: DataFrame) -> DataFrame:
    """The four model codes with their labels; unknown codes give null labels."""
    df = models
    for col, name in MODEL_LOOKUPS.items():
        df = with_lookup(df, code_lists, col, name, f"_{col}")
    return df.select(
        "model_uuid",
        "z_famille_hw", F.col("_z_famille_hw_sym").alias("hw_family"),
        "class_id", F.col("_class_id_sym").alias("class_name"),
        "z_typologie", F.col("_z_typologie_sym").alias("typology"),
        "z_val_obso", F.col("_z_val_obso_sym").alias("scoring"),
    )


def join_flag_lookups(models: DataFrame, code_lists: DataFrame) -> DataFrame:
    """The five model flags through the boolean list: unknown or null flags become 0."""
    df = models
    for col in MODEL_FLAGS:
        df = with_lookup(df, code_lists, col, BOOL_LIST, f"_{col}")
    return df.select("model_uuid", *[flag_value(f"_{c}").alias(c) for c in MODEL_FLAGS])


def class_path_split(code_lists: DataFrame) -> DataFrame:
    """Resource class labels split into class (first part) and category (last part)."""
    return code_list(code_lists, "caresourceclass").select(
        "id", "sym",
        class_part(F.col("sym"), 1).alias("class"),
        class_part(F.col("sym"), -1).alias("category"),
    )


def epochs_as_text(equipment: DataFrame) -> DataFrame:
    """Equipment epoch columns rendered as UTC date-time text."""
    return equipment.select(
        "own_resource_uuid", *[epoch_to_text(F.col(c)).alias(c) for c in EPOCH_COLUMNS]
    )


def dim_catalog(models: DataFrame, companies: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Model catalog: models with manufacturer, defaulted flags, class parts and labels."""
    comp = companies.select(
        F.col("company_uuid").alias("_company_uuid"), F.col("company_name").alias("_company_name")
    )
    df = models.join(comp, F.col("manufacturer_uuid") == F.col("_company_uuid"), "inner")
    for col in MODEL_FLAGS:
        df = with_lookup(df, code_lists, col, BOOL_LIST, f"_{col}")
    for col, name in MODEL_LOOKUPS.items():
        df = with_lookup(df, code_lists, col, name, f"_{col}")
    return df.select(
        F.col("model_uuid").alias("id"),
        F.col("_company_name").alias("manufacturer_name"),
        "description",
        "inactive",
        F.col("name").alias("model_name"),
        F.col("z_autre_code").alias("other_code"),
        F.col("z_code").alias("code"),
        flag_value("_z_com_flag").alias("marketed"),
        flag_value("_z_cryptable").alias("cryptable"),
        epoch_to_text(F.col("z_date_maj_score")).alias("score_modified_date"),
        F.col("_z_famille_hw_sym").alias("hw_family"),
        flag_value("_z_inventoriable").alias("inventorible"),
        flag_value("_z_lot").alias("lot"),
        F.col("z_model_asset").alias("asset_model"),
        flag_value("_z_prd_stock_sec").alias("secondary_storage_product"),
        F.col("z_type_asset").alias("asset_type"),
        class_part(F.col("_class_id_sym"), -1).alias("category"),
        class_part(F.col("_class_id_sym"), 1).alias("class"),
        F.col("_z_typologie_sym").alias("typology"),
        F.col("_z_val_obso_sym").alias("scoring"),
        "last_update_user",
        epoch_to_text(F.col("last_update_date")).alias("last_update_datetime"),
        F.col("last_update_date").alias("last_update_epoch"),
    )


def dim_equipment(equipment: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Physical-equipment dimension: plain values, date text, flags, and code ids with labels."""
    df = equipment
    for col in EQUIPMENT_FLAGS:
        df = with_lookup(df, code_lists, col, BOOL_LIST, f"_f_{col}")
    for col, name in EQUIPMENT_LOOKUPS.items():
        df = with_lookup(df, code_lists, col, name, f"_l_{col}")
    out = [F.col(col).alias(name) for name, col in EQUIPMENT_VALUES.items()]
    out += [epoch_to_text(F.col(col)).alias(name) for name, col in EQUIPMENT_DATES.items()]
    out += [flag_value(f"_f_{col}").alias(name) for name, col in EQUIPMENT_SWITCHES.items()]
    for name, col in EQUIPMENT_CODES.items():
        out += [F.col(f"_l_{col}_id").alias(f"{name}_id"), F.col(f"_l_{col}_sym").alias(name)]
    return df.select(*out)


def dim_location(locations: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Locations with their site and country names."""
    df = with_lookup(locations, code_lists, "site_id", "casite", "_site")
    df = with_lookup(df, code_lists, "country", "cacountry", "_country")
    return df.select(
        F.col("location_uuid").alias("id"), "location_name", "address_1", "city",
        "z_id_tririga", "z_usage", "site_id", F.col("_site_sym").alias("site"),
        F.col("country").alias("country_id"), F.col("_country_sym").alias("country"),
    )


def dim_manufacturer(companies: DataFrame) -> DataFrame:
    """Companies of the manufacturer type."""
    return companies.filter(F.col("company_type") == F.lit(MANUFACTURER_TYPE)).select(
        F.col("company_uuid").alias("id"), "company_name"
    )


def dim_code_label(code_lists: DataFrame, dim_name: str) -> DataFrame:
    """One code dimension: id and label of its list."""
    return code_list(code_lists, CODE_DIMENSIONS[dim_name]).select(
        "id", F.col("sym").alias("label")
    )


def dim_code_labels(code_lists: DataFrame) -> DataFrame:
    """All eight code dimensions, tagged with their dimension name."""
    lists = code_lists.sparkSession.createDataFrame(
        list(CODE_DIMENSIONS.items()), "dim_name string, list_name string"
    )
    return code_lists.join(lists, "list_name").select(
        "dim_name", "id", F.col("sym").alias("label")
    )


def dimensions(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every dimension of the ASSETREF mart, by name."""
    code_lists = tables["code_lists"]
    dims = {
        "dim_catalog": dim_catalog(tables["asset_models"], tables["companies"], code_lists),
        "dim_equipment": dim_equipment(tables["equipment"], code_lists),
        "dim_location": dim_location(tables["locations"], code_lists),
        "dim_manufacturer": dim_manufacturer(tables["companies"]),
    }
    for name in CODE_DIMENSIONS:
        dims[name] = dim_code_label(code_lists, name)
    return dict(sorted(dims.items()))


# Reference SQL (DuckDB) over the input tables, as views under their names.
def _epoch_text_sql(col: str) -> str:
    return f"strftime(make_timestamp(CAST({col} AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')"


def _lookup_sql(list_name: str, alias: str, code: str) -> str:
    return (f"LEFT JOIN (SELECT id, sym FROM code_lists WHERE list_name = '{list_name}') {alias} "
            f"ON {alias}.id = {code}")


JOIN_REQUIRED_LOOKUP_SQL = """
SELECT m.model_uuid, m.manufacturer_uuid, c.company_name AS manufacturer_name
FROM asset_models m JOIN companies c ON m.manufacturer_uuid = c.company_uuid
"""

JOIN_OPTIONAL_LOOKUPS_SQL = f"""
SELECT m.model_uuid, m.z_famille_hw, a.sym AS hw_family, m.class_id, b.sym AS class_name,
       m.z_typologie, c.sym AS typology, m.z_val_obso, d.sym AS scoring
FROM asset_models m
{_lookup_sql('zfamillehw', 'a', 'm.z_famille_hw')}
{_lookup_sql('caresourceclass', 'b', 'm.class_id')}
{_lookup_sql('ztypologie', 'c', 'm.z_typologie')}
{_lookup_sql('zvalobso', 'd', 'm.z_val_obso')}
"""

JOIN_FLAG_LOOKUPS_SQL = f"""
SELECT m.model_uuid,
       coalesce(a.id, 0) AS z_com_flag, coalesce(b.id, 0) AS z_cryptable,
       coalesce(c.id, 0) AS z_inventoriable, coalesce(d.id, 0) AS z_lot,
       coalesce(e.id, 0) AS z_prd_stock_sec
FROM asset_models m
{_lookup_sql('booltab', 'a', 'm.z_com_flag')}
{_lookup_sql('booltab', 'b', 'm.z_cryptable')}
{_lookup_sql('booltab', 'c', 'm.z_inventoriable')}
{_lookup_sql('booltab', 'd', 'm.z_lot')}
{_lookup_sql('booltab', 'e', 'm.z_prd_stock_sec')}
"""

CLASS_PATH_SPLIT_SQL = """
SELECT id, sym,
       CASE WHEN strpos(sym, '.') > 0 THEN string_split(sym, '.')[1] END AS class,
       CASE WHEN strpos(sym, '.') > 0 THEN string_split(sym, '.')[-1] END AS category
FROM code_lists WHERE list_name = 'caresourceclass'
"""

EPOCH_TO_DATETIME_SQL = (
    "SELECT own_resource_uuid, "
    + ", ".join(f"{_epoch_text_sql(c)} AS {c}" for c in EPOCH_COLUMNS)
    + " FROM equipment"
)

DIM_CATALOG_SQL = f"""
SELECT m.model_uuid AS id, c.company_name AS manufacturer_name, m.description, m.inactive,
       m.name AS model_name, m.z_autre_code AS other_code, m.z_code AS code,
       coalesce(f1.id, 0) AS marketed, coalesce(f2.id, 0) AS cryptable,
       {_epoch_text_sql('m.z_date_maj_score')} AS score_modified_date,
       hw.sym AS hw_family, coalesce(f3.id, 0) AS inventorible, coalesce(f4.id, 0) AS lot,
       m.z_model_asset AS asset_model, coalesce(f5.id, 0) AS secondary_storage_product,
       m.z_type_asset AS asset_type,
       CASE WHEN strpos(cl.sym, '.') > 0 THEN string_split(cl.sym, '.')[-1] END AS category,
       CASE WHEN strpos(cl.sym, '.') > 0 THEN string_split(cl.sym, '.')[1] END AS class,
       ty.sym AS typology, sc.sym AS scoring, m.last_update_user,
       {_epoch_text_sql('m.last_update_date')} AS last_update_datetime,
       m.last_update_date AS last_update_epoch
FROM asset_models m JOIN companies c ON m.manufacturer_uuid = c.company_uuid
{_lookup_sql('booltab', 'f1', 'm.z_com_flag')}
{_lookup_sql('booltab', 'f2', 'm.z_cryptable')}
{_lookup_sql('booltab', 'f3', 'm.z_inventoriable')}
{_lookup_sql('booltab', 'f4', 'm.z_lot')}
{_lookup_sql('booltab', 'f5', 'm.z_prd_stock_sec')}
{_lookup_sql('zfamillehw', 'hw', 'm.z_famille_hw')}
{_lookup_sql('caresourceclass', 'cl', 'm.class_id')}
{_lookup_sql('ztypologie', 'ty', 'm.z_typologie')}
{_lookup_sql('zvalobso', 'sc', 'm.z_val_obso')}
"""

DIM_LOCATION_SQL = f"""
SELECT l.location_uuid AS id, l.location_name, l.address_1, l.city, l.z_id_tririga, l.z_usage,
       l.site_id, s.sym AS site, l.country AS country_id, c.sym AS country
FROM locations l
{_lookup_sql('casite', 's', 'l.site_id')}
{_lookup_sql('cacountry', 'c', 'l.country')}
"""

DIM_MANUFACTURER_SQL = f"""
SELECT company_uuid AS id, company_name FROM companies WHERE company_type = {MANUFACTURER_TYPE}
"""

DIM_CODE_LABELS_SQL = (
    "SELECT d.dim_name, c.id, c.sym AS label FROM code_lists c JOIN (VALUES "
    + ", ".join(f"('{k}', '{v}')" for k, v in CODE_DIMENSIONS.items())
    + ") d(dim_name, list_name) USING (list_name)"
)
