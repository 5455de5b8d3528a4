"""Topic-message classification and field profiles against Python's own JSON reading."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from bondlake.plans import landing_jobs
from bondlake.schemas import PRICE_COLUMNS
from helpers import normalise

DATE_FIELDS = ("Data_Vencimento", "Data_Base", "dt_update")
NUMBER_FIELDS = tuple(PRICE_COLUMNS) + ("TaxaBaseManha",)


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def compatible(field, v):
    if v is None:
        return True
    if field in NUMBER_FIELDS:
        return (isinstance(v, (int, float)) and not isinstance(v, bool)) or v == "NaN"
    if field in DATE_FIELDS:
        return isinstance(v, int) and not isinstance(v, bool)
    if field == "Tipo":
        return isinstance(v, str)
    return True


def strict_loads(text):
    def no_constants(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=no_constants)


def classify(root):
    rows = pq.read_table(os.path.join(root, "topic_messages.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["kafka_partition"], r["msg_offset"]), r)
    out = {}
    for key, r in seen.items():
        text = r["msg_value"]
        if text is None:
            out[key] = ("null_value", None, r)
            continue
        try:
            obj = strict_loads(text)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            out[key] = ("malformed", None, r)
        elif not all(compatible(f, v) for f, v in obj.items()):
            out[key] = ("type_mismatch", obj, r)
        else:
            out[key] = (None, obj, r)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, classify(root)


def test_quarantine_reasons(spark, case):
    root, expected = case
    want = [(*k, reason, r["msg_value"]) for k, (reason, _, r) in expected.items() if reason]
    got = [tuple(x) for x in landing_jobs.message_quarantine_job(spark, root).collect()]
    assert normalise(got) == normalise(want)


def test_accepted_values(spark, case):
    root, expected = case
    got = {(r["topic"], r["kafka_partition"], r["msg_offset"]): r for r in landing_jobs.schema_evolution_job(spark, root).collect()}
    accepted = {k: obj for k, (reason, obj, _) in expected.items() if reason is None}
    assert set(got) == set(accepted)
    for k, obj in accepted.items():
        for f in NUMBER_FIELDS:
            v, g = obj.get(f), got[k][f]
            if v == "NaN":
                assert math.isnan(g)
            else:
                assert g == (None if v is None else float(v))
        for f in DATE_FIELDS:
            assert got[k][f] == obj.get(f)
        assert got[k]["Tipo"] == obj.get("Tipo")


def test_field_profile(spark, case):
    root, expected = case
    prof = {}
    for (topic, _, _), (reason, obj, r) in expected.items():
        if obj is None and reason != "type_mismatch":
            continue
        for f, v in obj.items():
            p = prof.setdefault((topic, f), [0, 0, set(), None, None])
            p[0] += 1
            p[1] += v is None
            p[2].add(json_type(v))
            ts = r["msg_ts"]
            p[3] = ts if p[3] is None or ts < p[3] else p[3]
            p[4] = ts if p[4] is None or ts > p[4] else p[4]
    want = [(t, f, n, nn, sorted(types), lo, hi) for (t, f), (n, nn, types, lo, hi) in prof.items()]
    got = [tuple(x) for x in landing_jobs.message_field_profile_job(spark, root).collect()]
    assert normalise(got) == normalise(want)


def test_capture_latency(spark, case):
    import datetime as dt

    from bondlake.plans import report_jobs

    root, expected = case
    groups = {}
    for (topic, _, _), (reason, obj, r) in expected.items():
        if reason is not None:
            continue
        arrived = int(r["msg_ts"].timestamp() * 1000)
        day = dt.datetime.fromtimestamp(arrived / 1000, dt.timezone.utc).date()
        g = groups.setdefault((topic, day), [0, 0, 0, [], None])
        g[0] += 1
        stamp = obj.get("dt_update")
        if stamp is None:
            g[1] += 1
            continue
        delay = arrived - stamp
        g[2] += delay > 86_400_000
        g[3].append(delay)
    got = {(r["topic"], r["day"]): r for r in report_jobs.capture_latency_job(spark, root).collect()}
    assert set(got) == set(groups)
    for k, (n, unstamped, late, delays, _) in groups.items():
        r = got[k]
        assert (r["n_records"], r["n_unstamped"], r["n_late"]) == (n, unstamped, late)
        assert r["max_delay_ms"] == (max(delays) if delays else None)
        if delays:
            assert abs(r["mean_delay_s"] - sum(delays) / len(delays) / 1000) < 0.001
