"""The matcher's rules in plain Python over whole tables, to hold the Spark jobs against."""

import datetime as dt
import json
import os
from urllib.parse import unquote_plus

import numpy as np
import pyarrow.dataset as ds

from tilewatch.functions.wkb import intersects, plain_wkb, try_decode

RUN = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)
TILE_AREAS = ("prod/compare/", "staging/compare/")


def table(sf, name):
    return ds.dataset(os.path.join(os.environ["TEST_DATA_DIR"], sf, f"{name}.parquet")).to_table().to_pylist()


def _boxes(rows):
    fields = ("xmin", "ymin", "xmax", "ymax")
    boxes = np.array([[np.nan if (r["geometry_bbox"] or {}).get(f) is None else r["geometry_bbox"][f] for f in fields]
                      for r in rows], float).reshape(-1, 4)
    boxes[~((boxes[:, 0] <= boxes[:, 2]) & (boxes[:, 1] <= boxes[:, 3]))] = np.nan
    return boxes


def touching(aois, tiles):
    """(subscription row, tile row) of every touching pair."""
    a, t = _boxes(aois), _boxes(tiles)
    for i, box in enumerate(a):
        near = (box[0] <= t[:, 2]) & (box[2] >= t[:, 0]) & (box[1] <= t[:, 3]) & (box[3] >= t[:, 1])
        for j in np.flatnonzero(near):
            if intersects(aois[i]["geometry"], tiles[j]["geometry"]):
                yield aois[i], tiles[j]


def decodable(row):
    return row["geometry"] is None or try_decode(row["geometry"]) is not None


def nulls_first(ids):
    return sorted(ids, key=lambda x: (x is not None, x or ""))


def shape(row):
    return None if row["geometry"] is None else plain_wkb(row["geometry"])


def read_notices(rows):
    """(received_at, status, files, output path) of each readable notice, by its earliest copy."""
    first = {}
    for r in rows:
        copy = (r["received_at"], r["body"])
        first[r["notice_id"]] = min(first.get(r["notice_id"], copy), copy)
    for received_at, body in first.values():
        try:
            values = {k: v.get("Value", v.get("StringValue")) for k, v in json.loads(body)["MessageAttributes"].items()}
            yield received_at, values.get("status"), [unquote_plus(f) for f in json.loads(values["source_files"])], values.get("s3_output_path")
        except (ValueError, KeyError, TypeError, AttributeError):
            continue


def read_message(body):
    """(path, landing time) of each tile file that a message announces, or None if it can't be read."""
    try:
        message = json.loads(json.loads(body)["Message"])
        if message.get("Event") == "s3:TestEvent":
            return []
        records = message["Records"]
        assert isinstance(records, list)
    except (ValueError, KeyError, TypeError, AttributeError, AssertionError):
        return None
    files = []
    for r in records:
        key = unquote_plus(r["s3"]["object"]["key"])
        if r["eventName"].startswith("ObjectCreated") and key.startswith(TILE_AREAS):
            files.append((f"s3://{r['s3']['bucket']['name']}/{key}", dt.datetime.fromisoformat(r["eventTime"].replace("Z", "+00:00"))))
    return files


def messages(sf):
    """Per message: the tile rows that it announces, or None if it fails."""
    versions, first = {}, {}
    for t in table(sf, "tiles"):
        versions.setdefault((t["source_file"], t["landed_at"]), []).append(t)
    for a in table(sf, "arrivals"):
        at = (a["batch_id"], a["record_pos"], a["body"])
        first[a["message_id"]] = min(first.get(a["message_id"], at), at)
    out = {}
    for name, (_, _, body) in first.items():
        files = read_message(body)
        parts = None if files is None else [versions.get(f, []) for f in files]
        good = parts is not None and all(part and all(map(decodable, part)) for part in parts)
        out[name] = [t for part in parts for t in part] if good else None
    return out
