"""A plain-Python replay of change deliveries, used as the brute-force answer.

It reads the tables with DuckDB, applies each delivery row by row with the
survivor rule written out directly, and keeps the whole table in a dict.
"""

from __future__ import annotations

import datetime as dt
import functools
import re

import numpy as np

from landfall.operators.gate import GATE_FILES_SQL

_INT = re.compile(r"^[ \t\n\r\f\x0B]*([+-]?[0-9]+)[ \t\n\r\f\x0B]*$")
_DEC = re.compile(r"^[ \t\n\r\f\x0B]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\r\f\x0B]*$")
_RANGES = {"INT": 2**31, "SMALLINT": 2**15, "BIGINT": 2**63}
_STRING_TYPES = {"char", "nchar", "varchar", "nvarchar", "ntext", "datetime", "timestamp",
                 "image", "binary", "varbinary", "text"}


def lake_type(source_type):
    if source_type is None:
        return None
    if source_type in _STRING_TYPES:
        return "STRING"
    if source_type == "money":
        return "DOUBLE"
    return source_type.upper()


def parse(text, lake):
    if text is None:
        return None
    if lake in _RANGES:
        m = _INT.match(text)
        if not m:
            return None
        v = int(m.group(1))
        return v if -_RANGES[lake] <= v < _RANGES[lake] else None
    if lake in ("FLOAT", "DOUBLE"):
        m = _DEC.match(text)
        if not m:
            return None
        v = float(m.group(1))
        return float(np.float32(v)) if lake == "FLOAT" else v
    return text


def convert(value, lake):
    """A stored value under a (possibly different) lake type."""
    if value is None:
        return None
    if isinstance(value, str) and (lake in _RANGES or lake in ("FLOAT", "DOUBLE")):
        return parse(value, lake)
    if lake == "FLOAT" and isinstance(value, float):
        return float(np.float32(value))
    return value


def _cmp_values(a, b):
    """Ascending with nulls last."""
    if a is None and b is None:
        return 0
    if a is None:
        return 1
    if b is None:
        return -1
    return (a > b) - (a < b)


def _compare(x, y, names):
    """Survivor order: D first, action descending (nulls last), lines first,
    values ascending with nulls last, then (file_id, line_no)."""
    dx, dy = x["action"] == "D", y["action"] == "D"
    if dx != dy:
        return -1 if dx else 1
    ax, ay = x["action"], y["action"]
    if ax != ay:
        if ax is None:
            return 1
        if ay is None:
            return -1
        return -1 if ax > ay else 1
    if x["is_line"] != y["is_line"]:
        return -1 if x["is_line"] else 1
    for n in names:
        c = _cmp_values(x["values"].get(n), y["values"].get(n))
        if c:
            return c
    return _cmp_values((x["line_file"], x["line_no"]), (y["line_file"], y["line_no"]))


def _number(token):
    return int(token) if token and token.isdigit() else None


def good_equipment_deliveries(con):
    rows = con.execute(f"""
        WITH {GATE_FILES_SQL},
        good AS (SELECT DISTINCT app, delivery FROM gate WHERE delivery_good),
        chosen AS (
            SELECT f.app, f.delivery, f.file_id, f.file_name FROM files f JOIN good USING (app, delivery)
            WHERE f.extension = 'des'
            QUALIFY row_number() OVER (PARTITION BY f.app, f.delivery
                                       ORDER BY f.modified_at DESC, f.file_id DESC) = 1
        )
        SELECT app, delivery, file_id, file_name FROM chosen""").fetchall()
    out = []
    for app, delivery, des_id, des_name in rows:
        stem = re.sub(r"\.[^.]*$", "", des_name).replace("-", "")
        tokens = stem.split("_")
        if app != "ASSETREF" or "_" not in stem or tokens[1] != "EQPHYS":
            continue
        date = tokens[2] if len(tokens) > 2 else None
        hour = tokens[3] if len(tokens) > 3 else None
        version = tokens[-1]
        try:
            day = dt.datetime.strptime(date, "%d%m%Y").date() if date and len(date) == 8 and date.isdigit() else None
        except ValueError:
            day = None
        out.append(((day is None, day or dt.date.min, _number(hour) is None, _number(hour) or 0,
                     _number(version) is None, _number(version) or 0, delivery), app, delivery, des_id))
    return [(app, delivery, des_id) for _, app, delivery, des_id in sorted(out)]


def descriptor(con, des_id):
    lines = con.execute("SELECT line_no, line FROM file_lines WHERE file_id = ? ORDER BY line_no",
                        [des_id]).fetchall()
    kept = []
    for no, line in lines:
        text = line[1:] if no == 1 and line.startswith("\ufeff") else line
        text = text[:-1] if text.endswith("\r") else text
        if text:
            kept.append(text)
    if not kept:
        return []
    header = kept[0].split(";")
    pos = header.index("DATA_TYPE") if "DATA_TYPE" in header else 1
    cols = []
    for text in kept[1:]:
        f = text.split(";")
        cols.append((f[0], lake_type(f[pos] if pos < len(f) else None)))
    return cols


def stamp(delivery):
    tokens = delivery.split("_")
    try:
        return dt.datetime.strptime(tokens[2] + tokens[3], "%d%m%Y%H%M")
    except (IndexError, ValueError):
        return None


def delivery_lines(con, app, delivery):
    """(file_id, line_no, line) of a delivery's data files."""
    return con.execute("""
        SELECT l.file_id, l.line_no, l.line FROM file_lines l JOIN landing_files f USING (file_id)
        WHERE f.zone = 'landing' AND string_split(f.path, '/')[-2] = ? AND string_split(f.path, '/')[-3] = ?
          AND regexp_extract(string_split(f.path, '/')[-1], '\\.([^.]*)$', 1) = 'dat'""",
                       [delivery, app]).fetchall()


def replay(con, key="own_resource_uuid", cutoff=None, log=None, deliveries=None):
    """Final table: key -> (source_file_id, source_line_no).

    ``deliveries`` gives another order than delivery order.

    ``log``, when given, receives one dict per applied delivery with its
    counts and the outcome of every key its lines touch.
    """
    stored = con.execute("SELECT * FROM equipment").fetchall()
    names = [d[0] for d in con.execute("SELECT * FROM equipment LIMIT 0").description]
    table = [{"values": dict(zip(names, r)), "source": (None, None)} for r in stored]
    for app, delivery, des_id in deliveries or good_equipment_deliveries(con):
        if cutoff is not None and (stamp(delivery) is None or stamp(delivery) > cutoff):
            continue
        rows_before = len(table)
        cols = descriptor(con, des_id)
        seen, uniq = set(), []
        for n, t in cols:
            if n not in seen:
                seen.add(n)
                uniq.append((n, t))
        col_names = [n for n, _ in uniq]
        lines = delivery_lines(con, app, delivery)
        rows = []
        actions = []
        for r in table:
            vals = {n: convert(r["values"].get(n), t) for n, t in uniq}
            rows.append({"values": vals, "action": None, "is_line": False, "line_file": None,
                         "line_no": None, "source": r["source"]})
        for file_id, line_no, line in lines:
            text = line[:-1] if line.endswith("\r") else line
            fields = text.split(";")
            actions.append(fields[0])

            def get(i, fields=fields):
                return fields[i] if i < len(fields) and fields[i] != "\\N" else None

            vals = {}
            for i, (n, t) in enumerate(cols, start=1):
                if n not in vals:
                    vals[n] = parse(get(i), t)
            if vals.get(key) is None:
                continue
            rows.append({"values": vals, "action": get(0), "is_line": True, "line_file": file_id,
                         "line_no": line_no, "source": (file_id, line_no)})
        groups = {}
        for r in rows:
            groups.setdefault(r["values"].get(key), []).append(r)
        order = functools.cmp_to_key(lambda x, y: _compare(x, y, col_names))
        table = []
        touched = {}
        for k, rs in groups.items():
            best = sorted(rs, key=order)[0]
            if best["action"] != "D":
                table.append({"values": best["values"], "source": best["source"]})
            if any(r["is_line"] for r in rs):
                touched[k] = None if best["action"] == "D" else best["source"]
        if log is not None:
            log.append({
                "delivery": delivery, "rows_read": len(actions),
                "inserts": actions.count("I"), "updates": actions.count("U"),
                "deletes": actions.count("D"),
                "errors": len([a for a in actions if a not in ("I", "U", "D")]),
                "rows_before": rows_before, "rows_after": len(table),
                "touched": touched, "stamp": stamp(delivery),
            })
    return {r["values"].get(key): r["source"] for r in table}
