"""A plain-Python reading of the bundle rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json

import xxhash

FOLDER = "fhir/"


def selected(path: str) -> bool:
    return path.startswith(FOLDER) and path.endswith(".json") and "/" not in path[len(FOLDER):]


def one_object(body: str):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else str(v)


def resources(doc):
    entries = doc.get("entry")
    if not isinstance(entries, list):
        return []
    out = []
    for e in entries:
        r = e.get("resource") if isinstance(e, dict) else None
        out.append(r if isinstance(r, dict) else None)
    return out


def rtype(r):
    return r.get("resourceType") if r is not None else None


def first_patient(doc):
    res = resources(doc)
    pats = [(i, r) for i, r in enumerate(res) if rtype(r) == "Patient"]
    return (pats[0] if pats else (None, None)), len(pats)


def patient_id(p):
    if p is None:
        return None
    return _text(p.get("id"))


def address_field(p, key):
    addr = p.get("address")
    if not isinstance(addr, list) or not addr or not isinstance(addr[0], dict) or key not in addr[0]:
        return "Unknown"
    return _text(addr[0][key])


def reason(r):
    rc = r.get("reasonCode")
    if isinstance(rc, list) and rc and isinstance(rc[0], dict):
        coding = rc[0].get("coding")
        if isinstance(coding, list) and coding and isinstance(coding[0], dict):
            c0 = coding[0]
            code = _text(c0["code"]) if "code" in c0 else "No Code"
            display = _text(c0["display"]) if "display" in c0 else "Unknown Reason"
            return code, display
    return "No Code", "Unknown Reason"


def class_code(r):
    c = r.get("class")
    return _text(c.get("code")) if isinstance(c, dict) else None


def start(r):
    p = r.get("period")
    return _text(p.get("start")) if isinstance(p, dict) else None


def year_of(s):
    return s[:4] if s is not None and len(s) >= 4 else "Unknown"


def body_hash(body: str) -> int:
    """Spark's xxhash64 of a string: XXH64 of its UTF-8 bytes with seed 42, as a signed long."""
    h = xxhash.xxh64_intdigest(body.encode("utf-8"), seed=42)
    return h - (1 << 64) if h >= (1 << 63) else h


def latest_rows(rows, keep=lambda path: True):
    """{path: row}: the latest received copy of each listed path, ties to the larger body hash, then a named sender."""
    out = {}
    for row in rows:
        if not keep(row["path"]):
            continue
        key = (row["received_at"], body_hash(row["body"]), row["sender"] is not None, row["sender"] or "")
        cur = out.get(row["path"])
        if cur is None or key > cur[0]:
            out[row["path"]] = (key, row)
    return {p: r for p, (_, r) in out.items()}


def readable_files(rows):
    """{path: (row, doc)} for distinct selected paths whose latest body is one JSON object."""
    out = {}
    for path, row in latest_rows(rows, selected).items():
        doc = one_object(row["body"])
        if doc is not None:
            out[path] = (row, doc)
    return out


def encounters(rows):
    """Encounter dicts of usable bundles, keyed by (path, position)."""
    out = {}
    for path, (row, doc) in readable_files(rows).items():
        (_, pat), _ = first_patient(doc)
        pid = patient_id(pat)
        if not pid:
            continue
        for i, r in enumerate(resources(doc)):
            if rtype(r) != "Encounter":
                continue
            code, display = reason(r)
            out[(path, i)] = dict(
                path=path, position=i, encounter_id=_text(r.get("id")), patient_id=pid, class_code=class_code(r),
                start=start(r), reason_code=code, reason_text=display, city=address_field(pat, "city"),
                state=address_field(pat, "state"), zip=address_field(pat, "postalCode"),
                received_at=row["received_at"])
    return out


def er_visits(rows):
    visits = []
    for e in encounters(rows).values():
        if e["class_code"] == "EMER":
            visits.append((e["patient_id"], year_of(e["start"]), e["city"], e["state"], e["zip"],
                           e["reason_code"], e["reason_text"]))
    return visits
