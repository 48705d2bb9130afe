"""A row-by-row model of the migration in plain Python, used only to check the Spark jobs.

It walks the hits one at a time and applies the migration rules to each document directly,
the slow and obvious way; the tests compare its output with the distributed jobs.
"""

from __future__ import annotations

import json
import re
from collections import Counter

DB = "azure_synapse_dedicated_sql_db"
SC = "azure_synapse_dedicated_sql_schema"
TB = "azure_synapse_dedicated_sql_table"
VW = "azure_synapse_dedicated_sql_view"
COL = "azure_synapse_dedicated_sql_column"
END = "MICROSOFT.POWERBI.ENDORSEMENT"
LEVEL = {DB: "catalog", SC: "schema", TB: "table"}
ALLOW = (DB, SC, TB, VW)
TAG = re.compile(r"<[^>]+>")


def strip(s):
    return "" if s is None else TAG.sub("", s)


def dictionary(typedefs):
    """name -> (def_pos, display_name) from (def_pos, category, name, options, description)."""
    out = {}
    for def_pos, category, name, options, description in sorted(typedefs, key=lambda r: r[0]):
        if category != "CLASSIFICATION":
            continue
        if options is not None:
            display = dict(options).get("displayName")
        else:
            display = description
        out[name] = (def_pos, display)
    return out


def fold(names):
    value = ""
    for n in names:
        value = n if value == "" else value + ", " + n
    return value


def esc(s):
    for a, b in (("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r"), ("${", "$\\{")):
        s = s.replace(a, b)
    return "'" + s + "'"


def ident(s):
    return "`" + s.replace("`", "``") + "`"


def parse(body):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None
    ents = doc.get("entities")
    if not isinstance(ents, list) or not ents or not isinstance(ents[0], dict):
        return None
    ref = doc.get("referredEntities")
    return ents[0], (ref if isinstance(ref, dict) else {})


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def migrate(hits, dumps, typedefs, objects=None, check_dangling=True):
    """Returns (actions, rejects, unsupported) for hits (hit_pos, id, qualifiedName, entityType),
    dumps (id, body) and typedefs rows. An action is a dict with the plan columns. When
    ``objects`` is a list, every extracted object (rejected hits included) is appended to it."""
    d = dictionary(typedefs)
    bodies = {}
    for i, body in dumps:
        bodies.setdefault(i, body)
    actions, rejects, unsupported = [], [], []
    for hit_pos, hid, _qn, etype in hits:
        if etype not in ALLOW:
            continue
        level = LEVEL.get(etype)
        if level is None:
            unsupported.append(hit_pos)
            continue
        parsed = parse(bodies[hid]) if hid in bodies else None
        if parsed is None:
            rejects.append((hit_pos, hid, "MISSING_ENTITY"))
            continue
        e, referred = parsed
        if level == "table" and e.get("typeName") != TB:
            continue
        name = _get(e, "attributes", "name")
        qn = _get(e, "attributes", "qualifiedName")
        desc = strip(_get(e, "attributes", "userDescription"))
        labels = e.get("labels") or []
        cls = [(c.get("typeName"), _get(c, "attributes", "endorsement")) for c in (e.get("classifications") or [])]
        parent = _get(e, "relationshipAttributes", "db", "displayText")
        refs = [(c or {}).get("guid") for c in (_get(e, "relationshipAttributes", "columns") or [])]
        if level == "catalog":
            cat, sch, tab = name, None, None
        elif level == "schema":
            cat, sch, tab = parent, name, None
        else:
            parts = qn.split("/") if qn is not None else []
            cat, sch = (parts[-3], parts[-2]) if len(parts) >= 3 else (None, None)
            tab = name
        columns = []
        if level == "table":
            for pos, g in enumerate(refs):
                ent = referred.get(g) if g is not None else None
                if isinstance(ent, dict) and ent.get("typeName") == COL and ent.get("guid") == g:
                    ccls = [c.get("typeName") for c in (ent.get("classifications") or [])]
                    columns.append((pos, g, _get(ent, "attributes", "name"),
                                    strip(_get(ent, "attributes", "userDescription")), ccls,
                                    _get(ent, "attributes", "data_type"), _get(ent, "attributes", "length"),
                                    _get(ent, "attributes", "userDescription")))
        n_refs = len(refs)
        reasons = set()
        if name is None or (level == "schema" and parent is None):
            reasons.add("MISSING_NAME")
        if level == "table" and (qn is None or len(qn.split("/")) < 3):
            reasons.add("BAD_QUALIFIED_NAME")
        if check_dangling and level == "table" and any(g is None or g not in referred for g in refs):
            reasons.add("DANGLING_COLUMN")
        used = [t for t, _ in cls if t != END] + [t for c in columns for t in c[4] if t != END]
        if objects is not None:
            base = dict(hit_pos=hit_pos, catalog_name=cat, schema_name=sch, table_name=tab)
            objects.append(dict(base, column_pos=-1, guid=hid, level=level, column_name=None, description=desc,
                                labels=tuple(labels), cls=tuple(cls), data_type=None, length=None, n_refs=n_refs,
                                user_description=_get(e, "attributes", "userDescription"), reasons=None))
            for pos, g, cname, cdesc, ccls, dtype, length, raw in columns:
                objects.append(dict(base, column_pos=pos, guid=g, level="column", column_name=cname,
                                    description=cdesc, labels=(), cls=tuple((t, "Certified" if t == END else None)
                                                                           for t in ccls),
                                    data_type=dtype, length=length, n_refs=None, user_description=raw, reasons=None))
            first_new = len(objects) - len(columns) - 1
        else:
            first_new = None
        if any(t not in d for t in used):
            reasons.add("UNKNOWN_CLASSIFICATION")
        if any(t in d and d[t][1] is None for t in used):
            reasons.add("MISSING_DISPLAY_NAME")
        if any(t == END and v is None for t, v in cls):
            reasons.add("MISSING_ENDORSEMENT")
        if objects is not None:
            for o in objects[first_new:]:
                o["planned"] = not reasons
        if reasons:
            rejects.extend((hit_pos, hid, r) for r in reasons)
            continue

        def act(phase, step, cpos, ipos, form, guid, lvl, col, keys, value):
            actions.append(dict(phase=phase, hit_pos=hit_pos, step=step, column_pos=cpos, item_pos=ipos,
                                form=form, guid=guid, level=lvl, catalog_name=cat, schema_name=sch,
                                table_name=tab, column_name=col, tag_keys=tuple(keys), value=value))

        value = fold([d[t][1] for t, _ in cls if t != END])
        slots = {"catalog": dict(L=(1, 1, "D1"), C=(1, 2, "D2"), E=(1, 3, "D3"), K=(1, 4, "D4")),
                 "schema": dict(C=(0, 1, "S1"), L=(0, 2, "S2"), E=(1, 3, "S3"), K=(1, 4, "S4")),
                 "table": dict(L=(1, 1, "T1"), E=(1, 2, "T2"), K=(1, 3, "T3"), C=(1, 4, "T4"))}[level]
        if labels:
            p, s, f = slots["L"]
            act(p, s, -1, 0, f, hid, level, None, labels, None)
        p, s, f = slots["C"]
        act(p, s, -1, 0, f, hid, level, None, [], desc)
        for i, (t, v) in enumerate(cls):
            if t == END:
                p, s, f = slots["E"]
                act(p, s, -1, i, f, hid, level, None, [v], None)
        p, s, f = slots["K"]
        act(p, s, -1, 0, f, hid, level, None, ["classifications"], value)
        for pos, g, cname, cdesc, ccls, *_ in columns:
            if ccls:
                for i, t in enumerate(ccls):
                    if t == END:
                        act(1, 5, pos, i, "C1", g, "column", cname, ["Certified"], None)
                act(1, 5, pos, len(ccls), "C2", g, "column", cname, ["classifications"],
                    fold([d[t][1] for t in ccls if t != END]))
            if cdesc != "":
                act(1, 6, pos, 0, "C3", g, "column", cname, [], cdesc)
    for a in actions:
        a["statement"] = safe(a)
    return actions, rejects, unsupported


def safe(a):
    lvl = a["level"]
    if lvl == "catalog":
        target = "CATALOG " + ident(a["catalog_name"])
    elif lvl == "schema":
        target = "SCHEMA " + ident(a["catalog_name"]) + "." + ident(a["schema_name"])
    else:
        target = "TABLE " + ".".join(ident(a[k]) for k in ("catalog_name", "schema_name", "table_name"))
    col = (" ALTER COLUMN " + ident(a["column_name"])) if lvl == "column" else ""
    f = a["form"]
    if f in ("D2", "S1", "T4"):
        return "COMMENT ON " + target + " IS " + esc(a["value"]) + ";"
    if f == "C3":
        return "ALTER " + target + col + " COMMENT " + esc(a["value"]) + ";"
    if f in ("D4", "S4", "T3", "C2"):
        tags = "'classifications' = " + esc(a["value"])
    else:
        tags = ",".join(esc(k) for k in a["tag_keys"])
    return "ALTER " + target + col + " SET TAGS (" + tags + ");"


def tag_state(actions):
    state = {}
    for a in sorted(actions, key=lambda a: (a["phase"], a["hit_pos"], a["step"], a["column_pos"], a["item_pos"])):
        if a["form"] in ("D2", "S1", "T4", "C3"):
            continue
        names = (a["level"], a["catalog_name"], a["schema_name"], a["table_name"], a["column_name"])
        for k in a["tag_keys"]:
            state[names + (k,)] = a["value"] if a["form"] in ("D4", "S4", "T3", "C2") else None
    return state


def as_counter(rows, cols):
    return Counter(tuple(tuple(r[c]) if isinstance(r[c], (list, tuple)) else r[c] for c in cols) for r in rows)
