"""A small hand-written catalog export covering every statement form.

All names, descriptions and ids are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from catalogsync import schemas

DB = "azure_synapse_dedicated_sql_db"
SC = "azure_synapse_dedicated_sql_schema"
TB = "azure_synapse_dedicated_sql_table"
VW = "azure_synapse_dedicated_sql_view"
COL = "azure_synapse_dedicated_sql_column"
END = "MICROSOFT.POWERBI.ENDORSEMENT"

TYPEDEFS = [
    (0, "CLASSIFICATION", "PII.EMAIL", {"displayName": "Email Address"}, "unused"),
    (1, "CLASSIFICATION", "PII.DL", {"displayName": "Driver's License"}, "unused"),
    (2, "CLASSIFICATION", "CUSTOM.FIN", None, "Finance"),
    (3, "ENTITY", "SOMETHING.ELSE", None, "not a classification"),
]

HITS = [
    (0, "g-db", "mssql://host/sales", DB),
    (1, "g-tb", "mssql://host/sales/dbo/customer", TB),
    (2, "g-sc", "mssql://host/sales/dbo", SC),
    (3, "g-vw", "mssql://host/sales/dbo/v", VW),
]


def documents() -> dict:
    return {
        "g-db": {"entities": [{
            "typeName": DB,
            "attributes": {"name": "sales", "userDescription": "<p>Sales <b>DW</b></p>"},
            "labels": ["gold", "emea"],
            "classifications": [
                {"typeName": END, "attributes": {"endorsement": "Promoted"}},
                {"typeName": "CUSTOM.FIN"}]}]},
        "g-sc": {"entities": [{
            "typeName": SC,
            "attributes": {"name": "dbo", "userDescription": "Main &amp; only"},
            "labels": ["curated"],
            "classifications": [{"typeName": END, "attributes": {"endorsement": "Certified"}}],
            "relationshipAttributes": {"db": {"displayText": "sales"}}}]},
        "g-tb": {
            "entities": [{
                "typeName": TB,
                "attributes": {"name": "customer", "qualifiedName": "mssql://host/sales/dbo/customer",
                               "userDescription": None},
                "labels": ["core"],
                "classifications": [
                    {"typeName": "PII.DL"},
                    {"typeName": END, "attributes": {"endorsement": "Certified"}},
                    {"typeName": "PII.EMAIL"}],
                "relationshipAttributes": {"columns": [{"guid": "c1"}, {"guid": "c2"}, {"guid": "c3"},
                                                       {"guid": "c4"}]}}],
            "referredEntities": {
                "c4": {"guid": "c4", "typeName": COL,
                       "attributes": {"name": "tier", "data_type": "nvarchar", "length": 10,
                                      "userDescription": None},
                       "classifications": [{"typeName": END}]},
                "c1": {"guid": "c1", "typeName": COL,
                       "attributes": {"name": "email", "data_type": "varchar", "length": 80,
                                      "userDescription": "<i>Buyer's</i> email"},
                       "classifications": [
                           {"typeName": END, "attributes": {"endorsement": "Promoted"}},
                           {"typeName": "PII.EMAIL"}]},
                "c2": {"guid": "c2", "typeName": COL,
                       "attributes": {"name": "id", "data_type": "int", "length": 4,
                                      "userDescription": "<p></p>"}},
                "c3": {"guid": "c3", "typeName": "azure_synapse_dedicated_sql_index"}}},
    }


EXPECTED_COMPAT = [
    'COMMENT ON SCHEMA sales.dbo IS "Main &amp; only";',
    "ALTER SCHEMA sales.dbo SET TAGS ('curated')",
    "ALTER CATALOG sales SET TAGS ('gold','emea');",
    "COMMENT ON CATALOG sales IS 'Sales DW';",
    "ALTER CATALOG sales SET TAGS ('Promoted');",
    "ALTER CATALOG sales SET TAGS ('classifications' = 'Finance');",
    "ALTER TABLE sales.dbo.customer SET TAGS ('core');",
    "ALTER TABLE sales.dbo.customer SET TAGS ('Certified');",
    "ALTER TABLE sales.dbo.customer SET TAGS ('classifications' = 'Driver\\'s License, Email Address');",
    'COMMENT ON TABLE sales.dbo.customer IS "";',
    "ALTER TABLE sales.dbo.customer ALTER COLUMN email SET TAGS ('Certified');",
    "ALTER TABLE sales.dbo.customer ALTER COLUMN  email SET TAGS ('classifications' = 'Email Address');",
    "ALTER TABLE sales.dbo.customer ALTER COLUMN tier SET TAGS ('Certified');",
    "ALTER TABLE sales.dbo.customer ALTER COLUMN  tier SET TAGS ('classifications' = '');",
    "ALTER TABLE sales.dbo.customer ALTER COLUMN email COMMENT 'Buyer's email';",
    "ALTER SCHEMA sales.dbo SET TAGS ('Certified');",
    "ALTER SCHEMA sales.dbo SET TAGS ('classifications' = '')",
]

EXPECTED_FORMS = "S1 S2 D1 D2 D3 D4 T1 T2 T3 T4 C1 C2 C1 C2 C3 S3 S4".split()


def frames(spark: SparkSession, docs: dict | None = None, typedefs: list | None = None,
           hits: list | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    docs = documents() if docs is None else docs
    body = [(k, v if isinstance(v, str) else json.dumps(v), None) for k, v in docs.items()]
    return (spark.createDataFrame(HITS if hits is None else hits, schemas.HITS),
            spark.createDataFrame(body, schemas.DUMPS),
            spark.createDataFrame(TYPEDEFS if typedefs is None else typedefs, schemas.TYPEDEFS))
