"""A direct, single-process statement of the credit rules, used only to check
the Spark pipeline on small inputs.  It walks each document with
ElementTree and applies the typing rules one value at a time."""

from __future__ import annotations

import datetime as dt
import math
import re
import xml.etree.ElementTree as ET

INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
NONFINITE_RE = re.compile(r"^[+-]?(nan|inf|infinity)$", re.I)


def _strip(s):
    return s.strip(" \t\n\r\x0b\x0c")


def parse_int(s):
    if s is None:
        return 0
    t = _strip(s)
    if INT_RE.match(t):
        v = int(t)
        return v if -2**63 <= v < 2**63 else 0
    return 0


def parse_amount(s):
    if s is None:
        return 0.0
    t = _strip(s)
    if DEC_RE.match(t):
        v = float(t)
        return None if math.isinf(v) else v
    if NONFINITE_RE.match(t):
        return None
    return 0.0


def valid_date(t):
    if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d")
    except ValueError:
        return None


def parse_file(name, content, fallbacks=False):
    """(status, rows) for one document."""
    if not name.endswith(".xml"):
        return "skipped", []
    try:
        root = ET.fromstring(content.encode("utf-8") if content.lstrip().startswith("<?xml") else content)
    except ET.ParseError:
        return "malformed", []
    deals = root.findall(".//crdeal")
    rows = []
    for dp, deal in enumerate(deals):
        loan = deal.get("dlref")
        if loan is None and fallbacks:
            child = deal.find("dlref")
            text = _strip(child.text or "") if child is not None else ""
            loan = text or None
        loan = "unknown" if loan is None else loan
        for sp, st in enumerate(deal.findall("deallife")):
            d = st.get("dldateclc")
            if d is not None and _strip(d) != "" and valid_date(_strip(d)) is None:
                return "bad_date", []
            if d is None:
                date = dt.datetime(1900, 1, 1)
                if fallbacks:
                    y, m = st.get("dlyear"), st.get("dlmonth")
                    if (y is not None and m is not None and INT_RE.match(_strip(y)) and INT_RE.match(_strip(m))
                            and 1 <= int(_strip(y)) <= 9999 and 1 <= int(_strip(m)) <= 12):
                        yy, mm = int(_strip(y)), int(_strip(m))
                        nxt = dt.datetime(yy + (mm == 12), mm % 12 + 1, 1) if yy < 9999 or mm < 12 else None
                        date = (nxt - dt.timedelta(days=1)) if nxt else dt.datetime(9999, 12, 31)
            elif _strip(d) == "":
                date = None
            else:
                date = valid_date(_strip(d))
            status = parse_int(st.get("dlflstat"))
            if fallbacks and st.get("dlflstat") is None:
                lab = _strip(st.get("dlflstatref") or "").lower()
                status = 2 if lab == "closed" else 1 if lab == "open" else 0
            rows.append((name, loan, date, status, parse_int(st.get("dldayexp")),
                         parse_amount(st.get("dlamtexp")), dp, sp))
    return "ok", rows


def current_files(files):
    """Latest delivery per .xml name (greatest content on a tie)."""
    best = {}
    for name, received, content in files:
        if not name.endswith(".xml"):
            continue
        key = (received, content)
        if name not in best or key > best[name]:
            best[name] = key
    return [(n, r, c) for n, (r, c) in best.items()]


def loan_states(files, fallbacks=False):
    out = []
    for name, _, content in current_files(files):
        status, rows = parse_file(name, content, fallbacks)
        if status == "ok":
            out.extend(rows)
    return out


def latest(states):
    best = {}
    for r in states:
        key = (r[0], r[1])
        rank = (r[2] is None, r[2] or dt.datetime.min, r[6], r[7])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return [v[1] for v in best.values()]


def report(snapshot):
    per = {}
    for c, _, _, status, days, amount, _, _ in snapshot:
        p = per.setdefault(c, [0, 0, 0.0])
        p[0] += 1
        p[1] += status == 2
        if days > 30 and amount is not None:
            p[2] += amount
    out = []
    for c, (n, closed, s) in per.items():
        out.append((c, n, round(closed * 100 / n, 2), s))
    return out
