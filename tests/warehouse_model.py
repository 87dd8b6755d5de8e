"""A plain-Python model of the run-by-run warehouse load, for checking the Spark jobs on small tables.

It follows the load rules literally, one run and one row at a time.
"""

from __future__ import annotations

import datetime as dt

LOW = dt.datetime(1900, 1, 1)
HIGH = dt.datetime(9999, 1, 1)
SUP_COLS = ["id", "name", "contact_person", "phone", "email", "postcode", "country", "region", "city",
            "street_address", "last_update"]
PROD_COLS = ["id", "supplier_id", "name", "price", "quantity", "last_update"]


def run_warehouse(sup_rows: list[dict], prod_rows: list[dict]) -> dict:
    runs = sorted({r["snapshot_at"] for r in sup_rows} | {r["snapshot_at"] for r in prod_rows})
    ods, smap, pmap, integ, dds = {}, {}, {}, {}, {}
    dim: list[dict] = []
    staging, rejected = [], []
    prev = None
    integ_sup = {}
    for run in runs:
        snap_s = {tuple(r[c] for c in SUP_COLS) for r in sup_rows if r["snapshot_at"] == run}
        snap_p = {tuple(r[c] for c in PROD_COLS) for r in prod_rows if r["snapshot_at"] == run}
        mark = prev or LOW
        delta = [dict(zip(PROD_COLS, t)) for t in snap_p if t[-1] > mark]
        staging += [dict(run_at=run, **d) for d in delta]
        for d in delta:
            ods[d["id"]] = d
        for nk in sorted({t[0] for t in snap_s} - set(smap)):
            smap[nk] = len(smap) + 1
        for nk in sorted(set(ods) - set(pmap)):
            pmap[nk] = len(pmap) + 1
        integ_sup = {smap[t[0]]: dict(zip(SUP_COLS, t), id=smap[t[0]]) for t in snap_s}
        mark_i = max((r["last_update"] for r in integ.values()), default=LOW)
        batch = [r for r in ods.values() if r["last_update"] > mark_i]
        new_integ = {}
        for r in batch:
            if r["supplier_id"] in smap:
                new_integ[pmap[r["id"]]] = dict(r, id=pmap[r["id"]], supplier_id=smap[r["supplier_id"]])
            else:
                rejected.append(dict(run_at=run, **r))
        integ.update(new_integ)
        # type-2 supplier dimension
        known = {v["id"] for v in dim}
        for v in dim:
            if not v["is_active"]:
                continue
            row = integ_sup.get(v["id"])
            if row is None:
                v["date_effective_to"], v["is_active"] = run, False
        for key, row in integ_sup.items():
            compared = tuple(row[c] for c in SUP_COLS[1:])
            active = [v for v in dim if v["id"] == key and v["is_active"]]
            business = {c: row[c] for c in SUP_COLS[:-1]}
            if key not in known:
                dim.append(dict(business, date_effective_from=LOW, date_effective_to=HIGH, is_active=True,
                                _cmp=compared))
            elif active and active[0]["_cmp"] != compared:
                active[0]["date_effective_to"], active[0]["is_active"] = row["last_update"], False
                dim.append(dict(business, date_effective_from=row["last_update"], date_effective_to=HIGH,
                                is_active=True, _cmp=compared))
        mark_d = max((r["last_update"] for r in dds.values()), default=LOW)
        for k, r in integ.items():
            if r["last_update"] > mark_d:
                dds[k] = dict(r)
        prev = run
    return {
        "ods_products": list(ods.values()),
        "supplier_key_map": [{"supplier_sk": v, "supplier_nk": k} for k, v in smap.items()],
        "product_key_map": [{"product_sk": v, "product_nk": k} for k, v in pmap.items()],
        "integration_products": list(integ.values()),
        "integration_suppliers": list(integ_sup.values()),
        "dds_products": list(dds.values()),
        "dds_suppliers": [{k: v for k, v in d.items() if k != "_cmp"} for d in dim],
        "staging_products": staging,
        "rejected_products": rejected,
    }


def apply_edits(target: list[dict], edits: list[dict], pmap: dict, smap: dict,
                actions=("add", "update", "delete")) -> list[dict]:
    """Apply product edits one by one in edit_id order."""
    table = {r["id"]: dict(r) for r in target}
    original = set(table)
    next_id = max(table, default=0) + 1
    for e in sorted(edits, key=lambda e: e["edit_id"]):
        if e["action"] not in actions:
            continue
        if e["action"] == "add":
            sid = smap.get(e["supplier_id"], e["supplier_id"])
            table[next_id] = {"id": next_id, "supplier_id": sid, "name": e["product_name"], "price": e["price"],
                              "quantity": e["quantity"], "last_update": e["requested_at"]}
            next_id += 1
            continue
        sk = pmap.get(e["product_id"])
        if sk is None or sk not in table or sk not in original:
            continue
        if e["action"] == "delete":
            del table[sk]
        else:
            table[sk].update(name=e["product_name"], price=e["price"], quantity=e["quantity"],
                             last_update=e["requested_at"])
    return list(table.values())
