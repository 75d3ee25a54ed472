"""Plain-Python versions of record splitting, customer-record validation and payload
decoding, written straight from the rules, for checking the Spark jobs on small data."""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET

CUSTOMER_CHILDREN = ["CompanyName", "ContactName", "ContactTitle", "Phone", "FullAddress"]
ADDRESS_CHILDREN = ["Address", "City", "Region", "PostalCode", "Country"]
RAW_FIELDS = ["CompanyName", "ContactName", "ContactTitle", "FullAddress", "Phone", "_CustomerID"]
ADDRESS_FIELDS = ["Address", "City", "Country", "PostalCode", "Region"]


def split_records(body: str) -> list[str]:
    out = []
    for piece in re.split(r"(?=<Customer[\s/>])", "\n" + body)[1:]:
        end = piece.find("</Customer>")
        out.append(piece[: end + len("</Customer>")] if end >= 0 else piece)
    return out


def _leaf_text(e) -> str | None:
    if len(e):
        return None
    return e.text or ""


def _only_whitespace_between(e) -> bool:
    if e.text and e.text.strip():
        return False
    return all(not (c.tail and c.tail.strip()) for c in e)


def _unsigned_int(text: str) -> int | None:
    t = text.strip()
    if not re.fullmatch(r"\+?[0-9]+", t):
        return None
    v = int(t)
    return v if v <= 4294967295 else None


def validate_customer(rec: str, allow_fax: bool = False):
    """(valid, record dict or None) for one Customer element text."""
    try:
        root = ET.fromstring(rec)
    except ET.ParseError:
        return False, None
    if root.tag != "Customer" or set(root.attrib) != {"CustomerID"} or not _only_whitespace_between(root):
        return False, None
    kids = [c.tag for c in root]
    expected = list(CUSTOMER_CHILDREN)
    if allow_fax and "Fax" in kids:
        expected.insert(4, "Fax")
    if kids != expected:
        return False, None
    values = {}
    for c in root:
        if c.attrib:
            return False, None
        if c.tag == "FullAddress":
            if [a.tag for a in c] != ADDRESS_CHILDREN or not _only_whitespace_between(c):
                return False, None
            addr = {}
            for a in c:
                if a.attrib or _leaf_text(a) is None:
                    return False, None
                addr[a.tag] = a.text or ""
            pc = _unsigned_int(addr["PostalCode"])
            if pc is None:
                return False, None
            addr["PostalCode"] = pc
            values["FullAddress"] = tuple(addr[f] for f in ADDRESS_FIELDS)
        else:
            if _leaf_text(c) is None:
                return False, None
            values[c.tag] = c.text or ""
    values["_CustomerID"] = root.attrib["CustomerID"]
    return True, tuple(values.get(f) for f in RAW_FIELDS)


def decode_payload(value: bytes | None):
    """(format, record tuple or None) for one message value."""
    if value is None:
        return "invalid", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid", None

    def no_dups(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    try:
        obj = json.loads(text, object_pairs_hook=no_dups)
    except ValueError:
        obj = None
    if isinstance(obj, dict):
        return _json_record(obj)
    if text.lstrip().startswith("<"):
        ok, rec = validate_customer(text.strip()) if text.strip().endswith("</Customer>") else (False, None)
        if ok and len(re.findall(r"<Customer[\s/>]", text)) == 1:
            return "xml", rec
    return "invalid", None


def _json_record(obj: dict):
    if not set(obj) <= set(RAW_FIELDS):
        return "invalid", None
    for f in ("CompanyName", "ContactName", "ContactTitle", "Phone"):
        if obj.get(f) is not None and not isinstance(obj[f], str):
            return "invalid", None
    cid = obj.get("_CustomerID")
    if not isinstance(cid, str) or cid == "":
        return "invalid", None
    addr = obj.get("FullAddress")
    addr_t = None
    if addr is not None:
        if not isinstance(addr, dict) or not set(addr) <= set(ADDRESS_FIELDS):
            return "invalid", None
        for f in ("Address", "City", "Country", "Region"):
            if addr.get(f) is not None and not isinstance(addr[f], str):
                return "invalid", None
        pc = addr.get("PostalCode")
        if pc is not None and (isinstance(pc, bool) or not isinstance(pc, int) or pc < 0 or pc >= 2**63):
            return "invalid", None
        addr_t = tuple(addr.get(f) for f in ADDRESS_FIELDS)
    return "json", tuple(addr_t if f == "FullAddress" else obj.get(f) for f in RAW_FIELDS)


SCAN_FIELDS = ["CompanyName", "ContactName", "ContactTitle", "Fax", "FullAddress", "Phone", "_CustomerID"]


def scan_customer(rec: str):
    """Fields of a well-formed record read as text (None when ill-formed)."""
    try:
        root = ET.fromstring(rec)
    except ET.ParseError:
        return None
    values = {c.tag: c for c in root}

    def text(e):
        return None if e is None else (e.text or "")

    addr = values.get("FullAddress")
    addr_t = None
    if addr is not None:
        sub = {a.tag: a for a in addr}
        addr_t = tuple(text(sub.get(f)) for f in ADDRESS_FIELDS)
    out = {f: text(values.get(f)) for f in ("CompanyName", "ContactName", "ContactTitle", "Fax", "Phone")}
    out["FullAddress"] = addr_t
    out["_CustomerID"] = root.attrib.get("CustomerID")
    return tuple(out[f] for f in SCAN_FIELDS)


def drift_fields(value: bytes | None) -> set[str]:
    """Undeclared field names of a JSON object payload (empty for other payloads)."""
    if value is None:
        return set()
    try:
        obj = json.loads(value.decode("utf-8"), object_pairs_hook=_no_dup_pairs)
    except (ValueError, UnicodeDecodeError):
        return set()
    if not isinstance(obj, dict):
        return set()
    names = {k for k in obj if k not in RAW_FIELDS}
    addr = obj.get("FullAddress")
    if isinstance(addr, dict):
        names |= {f"FullAddress.{k}" for k in addr if k not in ADDRESS_FIELDS}
    return names


def _no_dup_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)
