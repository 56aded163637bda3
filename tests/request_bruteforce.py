"""Brute-force version of request decoding, written independently of the
Spark jobs: plain json.loads and Python lists."""

from __future__ import annotations

import json
import math
import re

import duckdb
import numpy as np

PIXEL_NAME = re.compile(r"^pixel_([0-9]+)$")


def _flatten(v, out) -> bool:
    if isinstance(v, list):
        return all(_flatten(x, out) for x in v)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return False
    out.append(float(v))
    return True


def _numbers(v):
    out: list = []
    ok = _flatten(v, out) if v is not None else True
    return out if ok else None


def decode_body(body: str):
    """(status, images): status None, 'bad_json' or 'bad_shape'."""
    try:
        j = json.loads(body)
    except ValueError:
        return "bad_json", None
    if not isinstance(j, dict):
        return "bad_json", None
    images = None
    recs = j.get("dataframe_records")
    split = j.get("dataframe_split")
    if isinstance(recs, list) and all(isinstance(r, dict) for r in recs):
        images = [_numbers(r.get("pixels")) for r in recs]
    elif isinstance(split, dict) and isinstance(split.get("data"), list):
        cols = split.get("columns") or []
        order = None
        if len(cols) == 784 and all(isinstance(c, str) and PIXEL_NAME.match(c) for c in cols):
            order = sorted(range(784), key=lambda i: (int(PIXEL_NAME.match(cols[i]).group(1)), i))
        images = []
        for row in split["data"]:
            vals = _numbers(row)
            if vals is not None and order is not None and len(vals) == 784:
                vals = [vals[i] for i in order]
            images.append(vals)
    if images is None:
        return "bad_json", None
    if any(im is None or len(im) != 784 for im in images):
        return "bad_shape", None
    return None, images


def first_deliveries(root: str) -> list[dict]:
    con = duckdb.connect()
    rows = con.execute(f"""SELECT request_id, arg_min(model_id, received_at) AS model_id,
                                  arg_min(sent_at, received_at) AS sent_at, arg_min(body, received_at) AS body
                           FROM read_parquet('{root}/score_requests.parquet') GROUP BY request_id""").fetchall()
    return [dict(request_id=r[0], model_id=r[1], sent_at=r[2], body=r[3]) for r in rows]


def load_models(root: str) -> dict:
    con = duckdb.connect()
    out: dict = {}
    for mid, names, tensor, shape, values in con.execute(
            f"SELECT DISTINCT model_id, class_names, tensor, shape, values FROM read_parquet('{root}/linear_models.parquet')").fetchall():
        d = out.setdefault(mid, {"names": names})
        d[tensor] = np.asarray(values, dtype=np.float32).astype(np.float64).reshape(shape)
    return out


def predict(images, model):
    """Per image: (label, class, confidence, probabilities) with request scaling."""
    flat = [v for im in images for v in im if not math.isnan(v)]
    scale = bool(flat) and max(flat) > 1
    out = []
    for im in images:
        x = np.asarray(im, dtype=np.float64) / (255.0 if scale else 1.0)
        z = np.array([sum(float(w) * float(v) for w, v in zip(model["weight"][k], x)) for k in range(len(model["bias"]))]) + model["bias"]
        if np.isnan(z).any():
            label = int(np.argmax(np.isnan(z)))
            p = np.full(len(z), np.nan)
        else:
            label = int(np.argmax(z))
            e = np.exp(z - z.max())
            p = e / e.sum()
        out.append((label, model["names"][label], float(np.nanmax(p)) if not np.isnan(p).all() else float("nan"), p.tolist()))
    return out
