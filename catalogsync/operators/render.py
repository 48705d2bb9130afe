"""Rendering planned actions as SQL text.

``safe`` (the default) quotes every name part with backticks and every literal with single
quotes, escaping backslash, quote, line breaks and ``${``; the S1, T4 and C3 statements run on
stock Spark SQL and set exactly the raw value. ``compat`` is the classic statement
text byte for byte -- raw values, mixed quote marks, no closing ';' on two schema forms -- for
parity checks against scripts produced in that format.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogsync.functions import text
from catalogsync.functions.reuse import per_application

# The classic (compat) statement text per form. {c}, {s}, {t}, {col} are names, {L} the quoted
# label list, {e} the endorsement, {K} the escaped classification list, {d} the description.
COMPAT_TEMPLATES = {
    "D1": "ALTER CATALOG {c} SET TAGS ({L});",
    "D2": "COMMENT ON CATALOG {c} IS '{d}';",
    "D3": "ALTER CATALOG {c} SET TAGS ('{e}');",
    "D4": "ALTER CATALOG {c} SET TAGS ('classifications' = '{K}');",
    "S1": 'COMMENT ON SCHEMA {c}.{s} IS "{d}";',
    "S2": "ALTER SCHEMA {c}.{s} SET TAGS ({L})",
    "S3": "ALTER SCHEMA {c}.{s} SET TAGS ('{e}');",
    "S4": "ALTER SCHEMA {c}.{s} SET TAGS ('classifications' = '{K}')",
    "T1": "ALTER TABLE {c}.{s}.{t} SET TAGS ({L});",
    "T2": "ALTER TABLE {c}.{s}.{t} SET TAGS ('{e}');",
    "T3": "ALTER TABLE {c}.{s}.{t} SET TAGS ('classifications' = '{K}');",
    "T4": 'COMMENT ON TABLE {c}.{s}.{t} IS "{d}";',
    "C1": "ALTER TABLE {c}.{s}.{t} ALTER COLUMN {col} SET TAGS ('Certified');",
    "C2": "ALTER TABLE {c}.{s}.{t} ALTER COLUMN  {col} SET TAGS ('classifications' = '{K}');",
    "C3": "ALTER TABLE {c}.{s}.{t} ALTER COLUMN {col} COMMENT '{d}';",
}

# The safe dialect: the same statements with quoted names ({c}, {s}, {t}, {col}), quoted and
# escaped literals ({L}, {e}, {K}, {d}), single spaces and a closing ';'.
SAFE_TEMPLATES = {
    "D1": "ALTER CATALOG {c} SET TAGS ({L});",
    "D2": "COMMENT ON CATALOG {c} IS {d};",
    "D3": "ALTER CATALOG {c} SET TAGS ({e});",
    "D4": "ALTER CATALOG {c} SET TAGS ('classifications' = {K});",
    "S1": "COMMENT ON SCHEMA {c}.{s} IS {d};",
    "S2": "ALTER SCHEMA {c}.{s} SET TAGS ({L});",
    "S3": "ALTER SCHEMA {c}.{s} SET TAGS ({e});",
    "S4": "ALTER SCHEMA {c}.{s} SET TAGS ('classifications' = {K});",
    "T1": "ALTER TABLE {c}.{s}.{t} SET TAGS ({L});",
    "T2": "ALTER TABLE {c}.{s}.{t} SET TAGS ({e});",
    "T3": "ALTER TABLE {c}.{s}.{t} SET TAGS ('classifications' = {K});",
    "T4": "COMMENT ON TABLE {c}.{s}.{t} IS {d};",
    "C1": "ALTER TABLE {c}.{s}.{t} ALTER COLUMN {col} SET TAGS ({e});",
    "C2": "ALTER TABLE {c}.{s}.{t} ALTER COLUMN {col} SET TAGS ('classifications' = {K});",
    "C3": "ALTER TABLE {c}.{s}.{t} ALTER COLUMN {col} COMMENT {d};",
}

TAG_FORMS = ("D1", "D3", "D4", "S2", "S3", "S4", "T1", "T2", "T3", "C1", "C2")
ENDORSEMENT_FORMS = ("D3", "S3", "T2", "C1")
CLASSIFICATION_FORMS = ("D4", "S4", "T3", "C2")
COMMENT_FORMS = ("D2", "S1", "T4", "C3")

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def _fill(template: str, fields: dict[str, Column]) -> Column:
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(fields[m.group(1)])
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def _by_form(templates: dict[str, str], fields: dict[str, Column]) -> Column:
    form = F.col("form")
    expr = None
    for code, template in templates.items():
        rendered = _fill(template, fields)
        expr = F.when(form == code, rendered) if expr is None else expr.when(form == code, rendered)
    return expr


@per_application
def safe_statement() -> Column:
    """Statement of each action row in the safe dialect."""
    keys = F.col("tag_keys")
    fields = {
        "c": text.quote_identifier("catalog_name"),
        "s": text.quote_identifier("schema_name"),
        "t": text.quote_identifier("table_name"),
        "col": text.quote_identifier("column_name"),
        "L": F.array_join(F.transform(keys, text.quote_literal), ","),
        "e": text.quote_literal(F.get(keys, 0)),
        "K": text.quote_literal("value"),
        "d": text.quote_literal("value"),
    }
    return _by_form(SAFE_TEMPLATES, fields)


@per_application
def compat_statement() -> Column:
    """Statement of each action row in the classic (compat) text."""
    keys = F.col("tag_keys")
    fields = {
        "c": F.col("catalog_name"), "s": F.col("schema_name"), "t": F.col("table_name"),
        "col": F.col("column_name"),
        "L": text.quoted_label_list(keys),
        "e": F.get(keys, 0),
        "K": text.escape_compat("value"),
        "d": F.col("value"),
    }
    return _by_form(COMPAT_TEMPLATES, fields)


def render_statements(actions: DataFrame, dialect: str = "safe") -> DataFrame:
    """Add ``statement`` to every action row."""
    if dialect == "safe":
        return actions.withColumn("statement", safe_statement())
    if dialect == "compat":
        return actions.withColumn("statement", compat_statement())
    raise ValueError(f"unknown dialect: {dialect}")


def undo_statement() -> Column:
    """The statement that sets or unsets (``undo``) one tag or comment (``kind``) of an object again."""
    level, column = F.col("level"), F.col("level") == "column"
    names = [text.quote_identifier(c) for c in ("catalog_name", "schema_name", "table_name")]
    depth = F.when(level == "catalog", 1).when(level == "schema", 2).otherwise(3)
    name = F.array_join(F.slice(F.array(*names), F.lit(1), depth), ".")
    kind = F.when(column, "TABLE").otherwise(F.upper(level))
    alter = F.concat(F.lit("ALTER "), kind, F.lit(" "), name,
                     F.when(column, F.concat(F.lit(" ALTER COLUMN "), text.quote_identifier("column_name"))).otherwise(""))
    comment = text.quote_literal(F.coalesce("value", F.lit("")))
    key = text.quote_literal("tag_key")
    pair = F.when(F.col("value").isNull(), key).otherwise(F.concat(key, F.lit(" = "), text.quote_literal("value")))
    return (F.when((F.col("kind") == "comment") & column, F.concat(alter, F.lit(" COMMENT "), comment, F.lit(";")))
            .when(F.col("kind") == "comment", F.concat(F.lit("COMMENT ON "), kind, F.lit(" "), name, F.lit(" IS "), comment, F.lit(";")))
            .when(F.col("undo") == "set", F.concat(alter, F.lit(" SET TAGS ("), pair, F.lit(");")))
            .otherwise(F.concat(alter, F.lit(" UNSET TAGS ("), key, F.lit(");"))))


def unsafe_flags(actions: DataFrame) -> DataFrame:
    """Actions whose names, tag keys or value hold characters that break or alter raw SQL."""
    fields = F.concat_ws("\u0000", F.col("catalog_name"), F.col("schema_name"), F.col("table_name"),
                         F.col("column_name"), F.array_join(F.col("tag_keys"), "\u0000"), F.col("value"))
    flags = {
        "has_single_quote": fields.contains("'"),
        "has_double_quote": fields.contains('"'),
        "has_backslash": fields.contains("\\"),
        "has_line_break": fields.contains("\n") | fields.contains("\r"),
        "has_placeholder": fields.contains("${"),
    }
    out = actions.select("hit_pos", "phase", "step", "column_pos", "item_pos", "form",
                         *[v.alias(k) for k, v in flags.items()])
    any_flag = None
    for k in flags:
        any_flag = F.col(k) if any_flag is None else any_flag | F.col(k)
    return out.where(any_flag)


def is_form(forms: tuple[str, ...]) -> Column:
    return F.col("form").isin(list(forms))


def create_table_statement(table_name: Column, columns: Column) -> Column:
    """``CREATE TABLE IF NOT EXISTS t (a type, b type);`` from ordered (name, type) structs,
    with the bare table name."""
    return _create_table(table_name, columns, lambda name: name)


def safe_create_table_statement(catalog: Column, schema: Column, table: Column, columns: Column) -> Column:
    """The same statement with the table's full name and every name quoted."""
    name = F.concat_ws(".", *(text.quote_identifier(part) for part in (catalog, schema, table)))
    return _create_table(name, columns, text.quote_identifier)


def _create_table(name: Column, columns: Column, quote: Callable[[Column], Column]) -> Column:
    """Only exactly 'varchar' is renamed (to 'string'), and a column without a type is a string."""
    cols = F.array_join(F.transform(columns, lambda c: F.concat(
        quote(c["column_name"]), F.lit(" "), F.coalesce(text.map_column_type(c["data_type"]), F.lit("string")))), ", ")
    return F.concat(F.lit("CREATE TABLE IF NOT EXISTS "), name, F.lit(" ("), cols, F.lit(");"))
