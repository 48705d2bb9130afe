"""Names and defaults that decide how source-catalog entities map onto the target catalog.

The source catalog describes dedicated SQL pool objects with these entity type names; the
values must match the source exports exactly (case-sensitive).
"""

from __future__ import annotations

# Entity type names of the source catalog: database, schema, table, column and view.
TYPE_PREFIX = "azure_synapse_dedicated_sql_"
DB_TYPE = TYPE_PREFIX + "db"
SCHEMA_TYPE = TYPE_PREFIX + "schema"
TABLE_TYPE = TYPE_PREFIX + "table"
COLUMN_TYPE = TYPE_PREFIX + "column"
VIEW_TYPE = TYPE_PREFIX + "view"

# Target level for each routable entity type. Everything else has no level.
LEVEL_BY_TYPE = {DB_TYPE: "catalog", SCHEMA_TYPE: "schema", TABLE_TYPE: "table"}

# Default entity-type allowlist of a run: the routable types plus views, which pass the
# allowlist but cannot be migrated and are reported as unsupported.
DEFAULT_ALLOWLIST = (DB_TYPE, SCHEMA_TYPE, TABLE_TYPE, VIEW_TYPE)

# The classification that marks an endorsement rather than an ordinary classification.
ENDORSEMENT_TYPE = "MICROSOFT.POWERBI.ENDORSEMENT"

# Tag key written for every column endorsement, whatever the endorsement says.
COLUMN_ENDORSEMENT_TAG = "Certified"

# Tag key under which an object's classification display names are stored.
CLASSIFICATIONS_TAG = "classifications"

# Typedef category holding classification definitions.
CLASSIFICATION_CATEGORY = "CLASSIFICATION"

# Column type renames applied when generating CREATE TABLE statements; other names pass through.
COLUMN_TYPE_MAP = {"varchar": "string"}

# Type with which a column is created in the target, by its source type; any other is a string.
TARGET_TYPES = {
    "bigint": "bigint", "int": "int", "smallint": "smallint", "tinyint": "tinyint", "decimal": "decimal",
    "float": "float", "date": "date", "bit": "boolean", "datetime2": "timestamp", "datetimeoffset": "timestamp",
    "money": "decimal(19,4)", "varbinary": "binary",
}

# Reasons for withholding a hit from the plan.
MISSING_ENTITY = "MISSING_ENTITY"
MISSING_NAME = "MISSING_NAME"
BAD_QUALIFIED_NAME = "BAD_QUALIFIED_NAME"
DANGLING_COLUMN = "DANGLING_COLUMN"
UNKNOWN_CLASSIFICATION = "UNKNOWN_CLASSIFICATION"
MISSING_DISPLAY_NAME = "MISSING_DISPLAY_NAME"
MISSING_ENDORSEMENT = "MISSING_ENDORSEMENT"

# Column order of an object name, from the top of the hierarchy down.
NAME_COLUMNS = ("level", "catalog_name", "schema_name", "table_name", "column_name")

# Total order of planned actions; see catalogsync.operators.entities.
SORT_KEY = ("phase", "hit_pos", "step", "column_pos", "item_pos")
