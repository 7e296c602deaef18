"""Plain-Python reference versions of the payload, timestamp and ledger rules.

They read the Parquet tables with pyarrow and apply each rule row by row, so they are slow and
simple on purpose: the Spark reports are checked against them on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _reject_constant(name):
    raise ValueError(name)


def decode(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", "replace")


def parse_user(value: bytes | None):
    """(good, user) where user is (id, followers_count) or None."""
    text = decode(value)
    if text is None:
        return False, None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    user = obj.get("user")
    if user is None:
        return True, None
    if not isinstance(user, dict):
        return False, None
    uid, cnt = user.get("id"), user.get("followers_count")
    if uid is not None and (type(uid) is not int or not -2**63 <= uid < 2**63):
        return False, None
    if cnt is not None and (type(cnt) is not int or not -2**31 <= cnt < 2**31):
        return False, None
    return True, (uid, cnt)


def payload_kind(value: bytes | None) -> str:
    text = decode(value)
    if not text:
        return "invalid"
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "invalid"
    if not isinstance(obj, dict):
        return "invalid"
    if "delete" in obj:
        return "delete"
    if "limit" in obj:
        return "limit"
    if obj.get("event") == "user_update":
        return "user_update"
    if "text" in obj and "user" in obj:
        return "status"
    return "other"


def user_records(root: str):
    """Good records with a user id: (topic, partition, offset, timestamp, id, count)."""
    out = []
    for r in table(root, "log_records"):
        good, user = parse_user(r["value"])
        if good and user is not None and user[0] is not None:
            out.append((r["topic"], r["partition"], r["offset"], r["timestamp"], user[0], user[1]))
    return out


def latest_counts(records, as_of=None) -> dict[int, tuple]:
    """id -> (count, order) of the greatest record by (timestamp, topic, partition, offset)."""
    best: dict[int, tuple] = {}
    for topic, part, off, ts, uid, cnt in records:
        if as_of is not None and ts > as_of:
            continue
        order = (ts, topic, part, off)
        if uid not in best or order > best[uid][1]:
            best[uid] = (cnt, order)
    return best


ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)")


def parse_iso(text: str | None):
    if text is None or not ISO.fullmatch(text):
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d{1,9}))?)?(.*)", text)
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micro = int(((frac or "") + "000000")[:6])
        if zone == "Z":
            tz = UTC
        else:
            sign = 1 if zone[0] == "+" else -1
            digits = zone[1:].replace(":", "")
            hh, mm = int(digits[:2]), int(digits[2:4] or 0)
            if hh > 18 or mm > 59:
                return None
            tz = dt.timezone(sign * dt.timedelta(hours=hh, minutes=mm))
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), micro, tzinfo=tz)
    except ValueError:
        return None
    value = value.astimezone(UTC)
    return value.replace(microsecond=value.microsecond // 1000 * 1000)


def ledger_audit(rows: list[dict]) -> set[tuple]:
    """Replay each (group, topic) history in commit order and list its findings."""
    seen, uniq = set(), []
    for r in rows:
        k = tuple(sorted(r.items()))
        if k not in seen:
            seen.add(k)
            uniq.append(r)
    by_gt: dict[tuple, dict[int, list]] = {}
    for r in uniq:
        by_gt.setdefault((r["group_id"], r["topic"]), {}).setdefault(r["commit_seq"], []).append(r)
    findings = set()
    for (g, t), commits in by_gt.items():
        live: dict[int, int | None] = {}
        for seq in sorted(commits):
            rows_c = commits[seq]
            for r in rows_c:
                pos = live.get(r["partition"])
                # A row is a tombstone when next_offset is null; an unknown from_offset
                # compares as unknown and gives no finding.
                if (r["next_offset"] is not None and pos is not None and r["from_offset"] is not None
                        and r["from_offset"] != pos):
                    kind = "gap" if r["from_offset"] > pos else "overlap"
                    findings.add((g, t, r["partition"], seq, kind, pos, r["from_offset"]))
            if any(r["next_offset"] is not None for r in rows_c):
                present = {r["partition"] for r in rows_c}
                for p, pos in live.items():
                    if pos is not None and p not in present:
                        findings.add((g, t, p, seq, "missing", pos, None))
            for p in {r["partition"] for r in rows_c}:
                group_rows = [r for r in rows_c if r["partition"] == p]
                non_null = [r["next_offset"] for r in group_rows if r["next_offset"] is not None]
                live[p] = max(non_null) if non_null else None
    return findings
