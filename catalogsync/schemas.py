"""Declared schemas of the exported tables and of the entity documents inside them."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TYPEDEFS = _struct(
    ("def_pos", L), ("category", S), ("name", S),
    ("options", T.MapType(S, S, True)), ("description", S),
)

HITS = _struct(("hit_pos", L), ("id", S), ("qualifiedName", S), ("entityType", S))

DUMPS = _struct(("id", S), ("body", S), ("fetched_at", TS))

ENTITY_EVENTS = _struct(
    ("event_id", S), ("guid", S), ("entity_type", S), ("operation", S),
    ("event_time", TS), ("received_at", TS), ("body", S),
)

TARGET_TAGS = _struct(
    ("level", S), ("catalog_name", S), ("schema_name", S), ("table_name", S),
    ("column_name", S), ("tag_key", S), ("tag_value", S), ("set_at", TS),
)

TARGET_COMMENTS = _struct(
    ("level", S), ("catalog_name", S), ("schema_name", S), ("table_name", S),
    ("column_name", S), ("comment", S), ("set_at", TS),
)

TARGET_OBJECTS = _struct(
    ("level", S), ("catalog_name", S), ("schema_name", S), ("table_name", S),
    ("column_name", S), ("data_type", S),
)

# One entity of a fetched document: only the fields the migration reads are declared, so
# the JSON parser skips everything else.
ENTITY = _struct(
    ("typeName", S),
    ("attributes", _struct(("name", S), ("qualifiedName", S), ("userDescription", S))),
    ("labels", T.ArrayType(S)),
    ("classifications", T.ArrayType(_struct(
        ("typeName", S), ("attributes", _struct(("endorsement", S)))))),
    ("relationshipAttributes", _struct(
        ("db", _struct(("displayText", S))),
        ("columns", T.ArrayType(_struct(("guid", S)))))),
)

REFERRED_ENTITY = _struct(
    ("guid", S),
    ("typeName", S),
    ("attributes", _struct(("name", S), ("userDescription", S), ("data_type", S), ("length", L))),
    ("classifications", T.ArrayType(_struct(("typeName", S)))),
)

# A fetched document: {"entities": [entity], "referredEntities": {guid: entity}}.
DOCUMENT = _struct(
    ("entities", T.ArrayType(ENTITY)),
    ("referredEntities", T.MapType(S, REFERRED_ENTITY)),
)

# A change notification body carries the new version without referred entities.
EVENT_DOCUMENT = _struct(("entities", T.ArrayType(ENTITY)))

# Classification definitions as exported in a typedef document.
TYPEDEF_DOCUMENT = _struct(("classificationDefs", T.ArrayType(_struct(
    ("name", S), ("options", T.MapType(S, S, True)), ("description", S)))))

# A planned action; see catalogsync.operators.entities.
ACTION = _struct(
    ("phase", T.IntegerType()), ("step", T.IntegerType()), ("column_pos", T.IntegerType()),
    ("item_pos", T.IntegerType()), ("form", S), ("guid", S), ("level", S),
    ("catalog_name", S), ("schema_name", S), ("table_name", S), ("column_name", S),
    ("tag_keys", T.ArrayType(S)), ("value", S),
)
